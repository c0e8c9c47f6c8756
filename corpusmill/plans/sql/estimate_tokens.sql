-- 1.3 tokens per word of the trimmed text, truncated.
SELECT seq, CAST(floor(len(string_split(trim(text, ' '), ' ')) * 1.3) AS INTEGER) AS total_tokens FROM posts
