SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, source, count(*) AS records,
    count(*) FILTER (text IS NULL OR trim(text, ' ') = '') AS blank, CAST(coalesce(sum(octet_length(encode(text))), 0) AS BIGINT) AS bytes
FROM posts GROUP BY ALL
