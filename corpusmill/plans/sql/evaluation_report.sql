-- Blank answers, answers that ask a further question, and mean length per category and model.
WITH prompts AS (SELECT question_id, category, 'Below is a tech support question. Write a clear and helpful response.' || chr(10) || chr(10) || '### Question:' || chr(10) || question || chr(10) || chr(10) || '### Answer:' AS prompt FROM eval_questions),
answers AS (
    SELECT p.question_id, p.category, r.model, substr(r.response, length(p.prompt) + 1) AS completion
    FROM (SELECT DISTINCT * FROM responses) r JOIN prompts p ON r.question_id = p.question_id
)
SELECT category, model, count(DISTINCT question_id) AS questions, count(*) AS responses,
       count(*) FILTER (completion IS NULL OR regexp_matches(completion, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank,
       count(*) FILTER (contains(completion, '### Question:')) AS run_on,
       avg(length(completion)) AS mean_chars
FROM answers GROUP BY category, model
