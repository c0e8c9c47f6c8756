-- Kept cluster estimates in 50 equal-width bins.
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
vals AS (SELECT total_tokens AS t FROM deduped WHERE total_tokens BETWEEN 10 AND 512),
r AS (SELECT min(t) AS lo, max(t) AS hi FROM vals),
b AS (
    SELECT CASE WHEN (SELECT hi FROM r) > (SELECT lo FROM r)
                THEN least(((t - (SELECT lo FROM r)) * 50) // ((SELECT hi FROM r) - (SELECT lo FROM r)), 49)
                ELSE 25 END AS bin,
           count(*) AS rows
    FROM vals GROUP BY 1
),
bins AS (SELECT range AS bin FROM range(50)),
edges AS (
    SELECT bin,
           CASE WHEN (SELECT hi FROM r) > (SELECT lo FROM r) THEN (SELECT lo FROM r) ELSE (SELECT lo FROM r) - 0.5 END AS start,
           CASE WHEN (SELECT hi FROM r) > (SELECT lo FROM r) THEN (SELECT hi FROM r) - (SELECT lo FROM r) ELSE 1 END AS width
    FROM bins
)
SELECT CAST(e.bin AS INTEGER) AS bin,
       e.start + e.bin * e.width / 50.0 AS lower,
       e.start + (e.bin + 1) * e.width / 50.0 AS upper,
       coalesce(b.rows, 0) AS rows
FROM edges e LEFT JOIN b ON b.bin = e.bin
WHERE (SELECT lo FROM r) IS NOT NULL
