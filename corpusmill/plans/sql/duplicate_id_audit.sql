-- Ids held by two or more posts.
SELECT id, count(*) AS rows, count(DISTINCT text) AS distinct_texts,
       count(DISTINCT source) AS distinct_sources, min(seq) AS first_seq, max(seq) AS last_seq
FROM posts GROUP BY id HAVING count(*) >= 2
