-- Evaluation prompt per question.
SELECT question_id, 'Below is a tech support question. Write a clear and helpful response.' || chr(10) || chr(10) || '### Question:' || chr(10) || question || chr(10) || chr(10) || '### Answer:' AS prompt FROM eval_questions
