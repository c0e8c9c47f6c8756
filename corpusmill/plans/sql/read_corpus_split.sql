-- Train records in file and line order with gap-free positions.
WITH parsed AS (
    SELECT file, line_no, line, j, j IS NOT NULL AS ok
    FROM (
        SELECT *, CASE WHEN json_valid(line) THEN (CASE WHEN json_type(line) = 'OBJECT' THEN line END) END AS j
        FROM raw_lines
    ) WHERE (line IS NOT NULL AND regexp_matches(line, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))
)
SELECT row_number() OVER (ORDER BY file, line_no) - 1 AS pos, file, line_no,
       CASE WHEN ok THEN json_extract_string(j, '$.id') END AS id,
       CASE WHEN ok THEN json_extract_string(j, '$.text') END AS text,
       CASE WHEN ok THEN json_extract_string(j, '$.created') END AS created
FROM parsed WHERE split_part(file, '/', 1) = 'train' AND strpos(file, '/') > 0
