-- The exported first 500,000 posts.
SELECT seq, id, text, created FROM posts ORDER BY seq LIMIT 500000
