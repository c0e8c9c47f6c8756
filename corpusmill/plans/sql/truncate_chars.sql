-- First 600 code points.
SELECT seq, substr(text, 1, 600) AS text FROM posts
