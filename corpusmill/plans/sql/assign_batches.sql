-- Micro-batch and step of each training row.
WITH training AS (
    SELECT seq, substr(text, 1, 600) AS text
    FROM posts WHERE text IS NOT NULL AND length(regexp_replace(text, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 50
    ORDER BY seq LIMIT 500000
),
positioned AS (SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS pos FROM training)
SELECT seq, pos, pos // 4 AS micro_batch, pos // 16 AS step FROM positioned
