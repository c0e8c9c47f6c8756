-- Text trimmed of U+0020.
SELECT seq, trim(text, ' ') AS text FROM posts
