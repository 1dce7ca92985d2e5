WITH x AS (
  SELECT date, zone, file_name, line,
         regexp_matches(line, '^\s*$') AS blank,
         NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line::JSON) = 'OBJECT' END, false) AS not_object
  FROM raw_lines
)
SELECT date, zone, count(DISTINCT file_name) AS files, count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank_lines,
       count(*) FILTER (WHERE NOT blank AND not_object) AS unreadable_lines,
       sum(octet_length(encode(line)) + 1) AS bytes
FROM x GROUP BY date, zone
