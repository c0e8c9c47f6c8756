-- Local token statistics with the floored mean.
WITH first_rows AS (
    SELECT * FROM (
        SELECT seq, id, text, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
        FROM posts WHERE (text IS NOT NULL AND regexp_matches(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))
    ) WHERE rn = 1
),
deduped AS (SELECT CAST(floor(len(regexp_extract_all(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) * 1.3) AS INTEGER) AS total_tokens FROM first_rows)
SELECT CASE WHEN count(*) > 0 THEN sum(total_tokens) // count(*) END AS mean_tokens,
       min(total_tokens) AS min_tokens, max(total_tokens) AS max_tokens FROM deduped
