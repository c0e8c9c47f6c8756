-- Posts whose text is not null and not empty after trimming U+0020.
SELECT seq, id, text FROM posts WHERE (text IS NOT NULL AND trim(text, ' ') <> '')
