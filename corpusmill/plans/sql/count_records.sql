-- Number of posts.
SELECT count(*) AS records FROM posts
