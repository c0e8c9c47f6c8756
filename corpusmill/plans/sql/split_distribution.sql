-- Count and percentage of each split of the local run.
WITH sample AS (
    SELECT * FROM posts ORDER BY seq LIMIT 500000
),
first_rows AS (
    SELECT * FROM (
        SELECT seq, id, text, created, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
        FROM sample WHERE (text IS NOT NULL AND regexp_matches(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))
    ) WHERE rn = 1
),
deduped AS (
    SELECT seq, id, regexp_replace(text, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text, created, CAST(floor(len(regexp_extract_all(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) * 1.3) AS INTEGER) AS total_tokens FROM first_rows
),
c AS (SELECT count(*) FILTER (WHERE total_tokens BETWEEN 10 AND 512) AS n FROM deduped),
s AS (
    SELECT 'train' AS split, (n * 8) // 10 AS records, n FROM c
    UNION ALL SELECT 'val', (n * 9) // 10 - (n * 8) // 10, n FROM c
    UNION ALL SELECT 'test', n - (n * 9) // 10, n FROM c
)
SELECT split, records, CASE WHEN n > 0 THEN ((records * 2000 + n) // (2 * n)) / 10.0 END AS percent FROM s
