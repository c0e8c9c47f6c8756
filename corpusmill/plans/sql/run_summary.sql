-- The local run's one-row statistics.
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
c AS (
    SELECT (SELECT count(*) FROM sample) AS total_raw,
           (SELECT count(*) FROM sample WHERE (text IS NOT NULL AND regexp_matches(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))) AS after_null_removal,
           (SELECT count(*) FROM deduped) AS after_deduplication,
           (SELECT count(*) FROM deduped WHERE total_tokens BETWEEN 10 AND 512) AS n,
           (SELECT CASE WHEN count(*) > 0 THEN sum(total_tokens) // count(*) END FROM deduped) AS mean_tokens,
           (SELECT min(total_tokens) FROM deduped) AS min_tokens,
           (SELECT max(total_tokens) FROM deduped) AS max_tokens
)
SELECT total_raw, after_null_removal, after_deduplication, n AS after_token_filter,
       (n * 8) // 10 AS train_samples, (n * 9) // 10 - (n * 8) // 10 AS val_samples, n - (n * 9) // 10 AS test_samples,
       mean_tokens, min_tokens, max_tokens
FROM c
