-- Stored text inside the training template.
SELECT seq, 'Below is a tech support question. Write a helpful response.' || chr(10) || chr(10) || '### Question:' || chr(10) || text || chr(10) || chr(10) || '### Answer:' || chr(10) AS formatted_text FROM posts
