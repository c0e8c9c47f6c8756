-- Base and tuned completions side by side.
WITH prompts AS (SELECT question_id, 'Below is a tech support question. Write a clear and helpful response.' || chr(10) || chr(10) || '### Question:' || chr(10) || question || chr(10) || chr(10) || '### Answer:' AS prompt FROM eval_questions),
r AS (SELECT DISTINCT * FROM responses WHERE model IN ('base', 'tuned')),
latest AS (
    SELECT question_id, model, sample_no, response FROM (
        SELECT *, row_number() OVER (PARTITION BY question_id, model, sample_no ORDER BY generated_at DESC, response DESC NULLS LAST) AS rn FROM r
    ) WHERE rn = 1
)
SELECT l.question_id, l.sample_no, any_value(p.prompt) AS prompt,
       max(CASE WHEN l.model = 'base' THEN substr(l.response, length(p.prompt) + 1, 200) END) AS base_completion,
       max(CASE WHEN l.model = 'tuned' THEN substr(l.response, length(p.prompt) + 1, 200) END) AS tuned_completion
FROM latest l JOIN prompts p ON l.question_id = p.question_id
GROUP BY l.question_id, l.sample_no
