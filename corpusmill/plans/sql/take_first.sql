-- The 500,000 lowest-seq posts.
SELECT seq, id, text, source, created FROM posts ORDER BY seq LIMIT 500000
