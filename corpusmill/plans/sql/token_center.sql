-- Mean and median of kept cluster estimates.
WITH first_rows AS (
    SELECT * FROM (
        SELECT seq, id, text, source, created,
               row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
        FROM posts WHERE (text IS NOT NULL AND trim(text, ' ') <> '')
    ) WHERE rn = 1
),
deduped AS (
    SELECT seq, id, trim(text, ' ') AS text, CAST(floor(len(string_split(trim(text, ' '), ' ')) * 1.3) AS INTEGER) AS total_tokens FROM first_rows
)
SELECT avg(total_tokens)::DOUBLE AS mean_tokens, median(total_tokens)::DOUBLE AS median_tokens FROM deduped WHERE total_tokens BETWEEN 10 AND 512
