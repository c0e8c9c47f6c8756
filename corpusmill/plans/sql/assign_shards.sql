-- Shards that end with the record that brings them to 50 MiB of text bytes, one byte more per record.
WITH RECURSIVE sized AS (
    SELECT seq, coalesce(octet_length(encode(text)), 0) + 1 AS bytes FROM posts
), placed AS (
    SELECT seq, bytes, coalesce(sum(bytes) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM sized
), starts AS (
    SELECT 0 AS shard, CAST(0 AS HUGEINT) AS start
    UNION ALL
    SELECT shard + 1, (SELECT min(before) FROM placed WHERE before >= start + 52428800)
    FROM starts WHERE EXISTS (SELECT 1 FROM placed WHERE before >= start + 52428800)
)
SELECT seq, max(shard) AS shard, any_value(bytes) AS bytes FROM placed JOIN starts ON before >= start GROUP BY seq
