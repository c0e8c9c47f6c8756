-- Reason each non-blank raw line cannot feed training.
WITH parsed AS (
    SELECT file, line_no, line, j, j IS NOT NULL AS ok
    FROM (
        SELECT *, CASE WHEN json_valid(line) THEN (CASE WHEN json_type(line) = 'OBJECT' THEN line END) END AS j
        FROM raw_lines
    ) WHERE (line IS NOT NULL AND regexp_matches(line, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'))
)
SELECT file, line_no,
       CASE WHEN NOT ok THEN 'malformed'
            WHEN coalesce(json_type(j, '$.text'), 'NULL') <> 'VARCHAR' THEN 'missing_text'
            WHEN NOT (json_extract_string(j, '$.text') IS NOT NULL AND regexp_matches(json_extract_string(j, '$.text'), '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')) THEN 'blank_text'
       END AS reason
FROM parsed
