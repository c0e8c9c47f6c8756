-- Posts with non-null text.
SELECT seq, id, text FROM posts WHERE text IS NOT NULL
