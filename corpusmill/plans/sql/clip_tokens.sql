-- Token estimate clamped into 10..512.
SELECT seq, CASE WHEN text IS NULL THEN NULL ELSE least(greatest(CAST(floor(len(string_split(trim(text, ' '), ' ')) * 1.3) AS INTEGER), 10), 512) END AS clipped_tokens FROM posts
