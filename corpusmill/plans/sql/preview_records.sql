-- First three posts, strings cut to 80 code points.
SELECT seq, substr(id, 1, 80) AS id, substr(text, 1, 80) AS text,
       substr(source, 1, 80) AS source, substr(created, 1, 80) AS created
FROM posts ORDER BY seq LIMIT 3
