-- One post per id; the lowest-seq one is the survivor this library keeps.
SELECT seq, id, text, source FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM posts
) WHERE rn = 1
