-- Cluster run from raw JSON lines; the first line per id by file and line survives.
WITH parsed AS (
    SELECT file, line_no, line, j, j IS NOT NULL AS ok
    FROM (
        SELECT *, CASE WHEN json_valid(line) THEN (CASE WHEN json_type(line) = 'OBJECT' THEN line END) END AS j
        FROM raw_lines
    ) WHERE (line IS NOT NULL AND regexp_matches(line, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))
),
records AS (
    SELECT file, line_no,
           CASE WHEN ok THEN json_extract_string(j, '$.id') END AS id,
           CASE WHEN ok THEN json_extract_string(j, '$.text') END AS text
    FROM parsed
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY file, line_no) AS rn
        FROM records WHERE (text IS NOT NULL AND trim(text, ' ') <> '')
    ) WHERE rn = 1
),
deduped AS (SELECT id, trim(text, ' ') AS text, CAST(floor(len(string_split(trim(text, ' '), ' ')) * 1.3) AS INTEGER) AS total_tokens FROM firsts)
SELECT id, text, 'Below is a tech support question. Write a helpful response.' || chr(10) || chr(10) || '### Question:' || chr(10) || text || chr(10) || chr(10) || '### Answer:' || chr(10) AS formatted_text, total_tokens, CASE WHEN ('0x' || substr(md5(CASE WHEN id IS NULL THEN '42|null' ELSE '42:' || id END), 1, 8))::BIGINT % 10000 < 8000 THEN 'train' WHEN ('0x' || substr(md5(CASE WHEN id IS NULL THEN '42|null' ELSE '42:' || id END), 1, 8))::BIGINT % 10000 < 9000 THEN 'val' ELSE 'test' END AS split
FROM deduped WHERE total_tokens BETWEEN 10 AND 512
