-- Trimmed posts with 10 <= estimated tokens <= 512.
SELECT seq, id, trim(text, ' ') AS text, CAST(floor(len(string_split(trim(text, ' '), ' ')) * 1.3) AS INTEGER) AS total_tokens
FROM posts
WHERE text IS NOT NULL AND CAST(floor(len(string_split(trim(text, ' '), ' ')) * 1.3) AS INTEGER) BETWEEN 10 AND 512
