-- Files where at least half the lines do not have the day's declared field count.
WITH decl AS (
  SELECT conf_day, regexp_extract(prop_name, '^feed\.table\.(.+?)\.?col_schema$', 1) AS table_name,
         len(string_split(regexp_replace(prop_value, '\^+$', ''), '^')) AS expected
  FROM table_props WHERE regexp_matches(prop_name, '^feed\.table\.(account|party|posting)\.col_schema$') AND prop_value IS NOT NULL
), lines AS (
  SELECT DISTINCT file_path, line_no, line FROM cdc_lines UNION SELECT DISTINCT file_path, line_no, line FROM batch_lines
), l AS (
  SELECT file_path, split_part(file_path, '/', 3) AS table_name,
         CAST(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS business_day,
         regexp_replace(line, '\r$', '') AS body
  FROM lines WHERE split_part(file_path, '/', 3) IN ('account', 'party', 'posting')
), c AS (
  SELECT file_path, table_name, business_day,
         CASE WHEN table_name = 'posting' THEN len(string_split(substr(body, 3), '|')) ELSE len(string_split(body, '|')) END AS n
  FROM l WHERE table_name <> 'posting' OR body LIKE 'D|%'
), per AS (
  SELECT c.file_path, c.table_name, c.business_day, d.expected, n, count(*) AS k
  FROM c JOIN decl d ON d.table_name = c.table_name AND d.conf_day = c.business_day GROUP BY ALL
)
SELECT file_path, table_name, business_day, CAST(expected AS INTEGER) AS expected,
  CAST(arg_min(n, (-k, n)) AS INTEGER) AS common_count, CAST(sum(k) FILTER (WHERE n <> expected) AS BIGINT) AS bad_lines,
  CAST(sum(k) AS BIGINT) AS lines
FROM per GROUP BY file_path, table_name, business_day, expected
HAVING coalesce(sum(k) FILTER (WHERE n <> expected), 0) * 2 >= sum(k)
