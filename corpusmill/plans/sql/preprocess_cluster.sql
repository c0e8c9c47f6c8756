-- Cluster run: first non-blank post per id, trimmed, 10..512 tokens, templated, split by id.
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
SELECT id, text, 'Below is a tech support question. Write a helpful response.' || chr(10) || chr(10) || '### Question:' || chr(10) || text || chr(10) || chr(10) || '### Answer:' || chr(10) AS formatted_text, total_tokens, CASE WHEN ('0x' || substr(md5(CASE WHEN id IS NULL THEN '42|null' ELSE '42:' || id END), 1, 8))::BIGINT % 10000 < 8000 THEN 'train' WHEN ('0x' || substr(md5(CASE WHEN id IS NULL THEN '42|null' ELSE '42:' || id END), 1, 8))::BIGINT % 10000 < 9000 THEN 'val' ELSE 'test' END AS split
FROM deduped WHERE total_tokens BETWEEN 10 AND 512
