-- Pieces between single spaces.
SELECT seq, len(string_split(text, ' ')) AS words FROM posts
