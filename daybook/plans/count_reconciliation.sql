-- Landed data lines per table and day against the control totals.
WITH names AS (
  SELECT DISTINCT regexp_extract(prop_name, '^feed\.table\.(.+)\.reconfilerename$', 1) AS table_name,
         prop_value AS src_name
  FROM table_props WHERE regexp_matches(prop_name, '^feed\.table\.(.+)\.reconfilerename$')
    AND conf_day = (SELECT max(conf_day) FROM table_props)
), c AS (SELECT DISTINCT * FROM control_totals),
expected AS (
  SELECT n.table_name, c.business_day, sum(c.record_count)::BIGINT AS expected FROM c JOIN names n USING (src_name) GROUP BY 1, 2
), lines AS (
  SELECT DISTINCT file_path, line_no, line FROM cdc_lines
  UNION ALL SELECT DISTINCT file_path, line_no, line FROM batch_lines
), actual AS (
  SELECT split_part(file_path, '/', 3) AS table_name,
         CAST(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS business_day, count(*) AS actual
  FROM lines
  WHERE split_part(file_path, '/', 3) <> 'posting' OR regexp_replace(line, '\r$', '') LIKE 'D|%'
  GROUP BY 1, 2
)
SELECT coalesce(e.table_name, a.table_name) AS table_name, coalesce(e.business_day, a.business_day) AS business_day,
  e.expected, a.actual, a.actual - e.expected AS difference,
  CASE WHEN e.expected IS NULL THEN 'NO_CONTROL' WHEN a.actual IS NULL THEN 'NO_DATA'
       WHEN e.expected = a.actual THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM expected e FULL OUTER JOIN actual a ON e.table_name = a.table_name AND e.business_day = a.business_day
