-- Completion after the echoed prompt of each distinct response.
WITH prompts AS (SELECT question_id, 'Below is a tech support question. Write a clear and helpful response.' || chr(10) || chr(10) || '### Question:' || chr(10) || question || chr(10) || chr(10) || '### Answer:' AS prompt FROM eval_questions),
r AS (SELECT DISTINCT * FROM responses)
SELECT r.question_id, r.model, r.sample_no, r.generated_at, substr(r.response, length(p.prompt) + 1, 200) AS completion
FROM r LEFT JOIN prompts p ON r.question_id = p.question_id
