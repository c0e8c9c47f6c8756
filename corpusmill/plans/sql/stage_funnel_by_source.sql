-- Cluster stage counts per community.
WITH firsts AS (
    SELECT source, id, text, row_number() OVER (PARTITION BY source, id ORDER BY seq) AS rn
    FROM posts WHERE (text IS NOT NULL AND trim(text, ' ') <> '')
),
per_source AS (
    SELECT source, count(*) AS deduplicated, count(*) FILTER (WHERE CAST(floor(len(string_split(trim(text, ' '), ' ')) * 1.3) AS INTEGER) BETWEEN 10 AND 512) AS kept
    FROM firsts WHERE rn = 1 GROUP BY source
)
SELECT p.source, count(*) AS raw, count(*) FILTER (WHERE (p.text IS NOT NULL AND trim(p.text, ' ') <> '')) AS non_blank,
       coalesce(any_value(s.deduplicated), 0) AS deduplicated, coalesce(any_value(s.kept), 0) AS kept
FROM posts p LEFT JOIN per_source s ON p.source = s.source
GROUP BY p.source
