-- Rows, characters and seq range per optimizer step.
WITH training AS (
    SELECT seq, substr(text, 1, 600) AS text
    FROM posts WHERE text IS NOT NULL AND length(regexp_replace(text, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 50
    ORDER BY seq LIMIT 500000
),
positioned AS (SELECT seq, text, (row_number() OVER (ORDER BY seq) - 1) // 16 AS step FROM training)
SELECT step, count(*) AS rows, sum(length(text)) AS chars, min(seq) AS first_seq, max(seq) AS last_seq
FROM positioned GROUP BY step
