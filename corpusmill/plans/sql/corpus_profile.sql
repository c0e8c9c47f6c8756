-- Dataset-card figures for the whole corpus.
SELECT count(*) AS records, count(*) FILTER (WHERE (text IS NOT NULL AND trim(text, ' ') <> '')) AS non_blank,
       count(DISTINCT id) AS distinct_ids, count(DISTINCT source) AS distinct_sources,
       min(CASE WHEN (text IS NOT NULL AND trim(text, ' ') <> '') THEN CAST(floor(len(string_split(trim(text, ' '), ' ')) * 1.3) AS INTEGER) END) AS min_tokens,
       max(CASE WHEN (text IS NOT NULL AND trim(text, ' ') <> '') THEN CAST(floor(len(string_split(trim(text, ' '), ' ')) * 1.3) AS INTEGER) END) AS max_tokens,
       avg(CASE WHEN (text IS NOT NULL AND trim(text, ' ') <> '') THEN CAST(floor(len(string_split(trim(text, ' '), ' ')) * 1.3) AS INTEGER) END)::DOUBLE AS avg_tokens
FROM posts
