-- Lowest-seq post per (source, id).
SELECT source, id, seq, text, created FROM (
    SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY seq) AS rn FROM posts
) WHERE rn = 1
