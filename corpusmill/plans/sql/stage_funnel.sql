-- The cluster run's seven stage counts.
WITH first_rows AS (
    SELECT * FROM (
        SELECT seq, id, text, source, created,
               row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
        FROM posts WHERE (text IS NOT NULL AND trim(text, ' ') <> '')
    ) WHERE rn = 1
),
deduped AS (
    SELECT seq, id, trim(text, ' ') AS text, CAST(floor(len(string_split(trim(text, ' '), ' ')) * 1.3) AS INTEGER) AS total_tokens FROM first_rows
),
counts AS (
    SELECT (SELECT count(*) FROM posts) AS raw,
           (SELECT count(*) FROM posts WHERE (text IS NOT NULL AND trim(text, ' ') <> '')) AS non_blank,
           (SELECT count(*) FROM deduped) AS deduplicated,
           (SELECT count(*) FROM deduped WHERE total_tokens BETWEEN 10 AND 512) AS kept,
           (SELECT count(*) FROM deduped WHERE total_tokens BETWEEN 10 AND 512 AND CASE WHEN ('0x' || substr(md5(CASE WHEN id IS NULL THEN '42|null' ELSE '42:' || id END), 1, 8))::BIGINT % 10000 < 8000 THEN 'train' WHEN ('0x' || substr(md5(CASE WHEN id IS NULL THEN '42|null' ELSE '42:' || id END), 1, 8))::BIGINT % 10000 < 9000 THEN 'val' ELSE 'test' END = 'train') AS train,
           (SELECT count(*) FROM deduped WHERE total_tokens BETWEEN 10 AND 512 AND CASE WHEN ('0x' || substr(md5(CASE WHEN id IS NULL THEN '42|null' ELSE '42:' || id END), 1, 8))::BIGINT % 10000 < 8000 THEN 'train' WHEN ('0x' || substr(md5(CASE WHEN id IS NULL THEN '42|null' ELSE '42:' || id END), 1, 8))::BIGINT % 10000 < 9000 THEN 'val' ELSE 'test' END = 'val') AS val,
           (SELECT count(*) FROM deduped WHERE total_tokens BETWEEN 10 AND 512 AND CASE WHEN ('0x' || substr(md5(CASE WHEN id IS NULL THEN '42|null' ELSE '42:' || id END), 1, 8))::BIGINT % 10000 < 8000 THEN 'train' WHEN ('0x' || substr(md5(CASE WHEN id IS NULL THEN '42|null' ELSE '42:' || id END), 1, 8))::BIGINT % 10000 < 9000 THEN 'val' ELSE 'test' END = 'test') AS test
)
SELECT '01_total_raw' AS metric, raw AS value FROM counts
UNION ALL SELECT '02_after_null_removal', non_blank FROM counts
UNION ALL SELECT '03_after_deduplication', deduplicated FROM counts
UNION ALL SELECT '04_after_length_filter', kept FROM counts
UNION ALL SELECT '05_train_samples', train FROM counts
UNION ALL SELECT '06_val_samples', val FROM counts
UNION ALL SELECT '07_test_samples', test FROM counts
