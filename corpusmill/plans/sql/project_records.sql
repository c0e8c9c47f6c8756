-- Posts reduced to seq, id, text, created.
SELECT seq, id, text, created FROM posts
