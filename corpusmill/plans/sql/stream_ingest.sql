-- Every post copied once.
SELECT seq, id, text, created FROM posts
