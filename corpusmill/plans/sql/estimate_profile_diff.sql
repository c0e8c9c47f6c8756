-- Posts whose two token estimates differ.
SELECT seq, cluster_tokens, local_tokens,
       cluster_tokens BETWEEN 10 AND 512 AS kept_cluster, local_tokens BETWEEN 10 AND 512 AS kept_local
FROM (SELECT seq, CAST(floor(len(string_split(trim(text, ' '), ' ')) * 1.3) AS INTEGER) AS cluster_tokens, CAST(floor(len(regexp_extract_all(text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) * 1.3) AS INTEGER) AS local_tokens FROM posts WHERE text IS NOT NULL)
WHERE cluster_tokens <> local_tokens
