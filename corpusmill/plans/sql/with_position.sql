-- Gap-free position in seq order.
SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS pos FROM posts
