-- Lowest-seq post per id.
SELECT seq, id, text, source, created FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM posts
) WHERE rn = 1
