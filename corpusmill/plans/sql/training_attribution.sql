-- Origins of a training record: posts with its id and trimmed text.
WITH rows AS (
    SELECT seq, id, trim(text, ' ') AS text, source, metadata.url AS url, metadata.license AS license
    FROM posts WHERE trim(text, ' ') <> ''
), records AS (
    SELECT id, arg_min(text, seq) AS text FROM rows GROUP BY id
), kept AS (
    SELECT * FROM records WHERE (length(text) - length(replace(text, ' ', '')) + 1) * 13 // 10 BETWEEN 10 AND 512
)
SELECT r.id, source, url, license, count(*) AS posts
FROM rows r JOIN kept k ON r.id IS NOT DISTINCT FROM k.id AND r.text = k.text
GROUP BY ALL
