-- Expected counts per table and day from the control totals, source names mapped to tables.
WITH names AS (
  SELECT DISTINCT regexp_extract(prop_name, '^feed\.table\.(.+)\.reconfilerename$', 1) AS table_name,
         prop_value AS src_name
  FROM table_props WHERE regexp_matches(prop_name, '^feed\.table\.(.+)\.reconfilerename$')
    AND conf_day = (SELECT max(conf_day) FROM table_props)
), c AS (SELECT DISTINCT * FROM control_totals)
SELECT n.table_name, c.business_day, sum(c.record_count)::BIGINT AS expected, count(DISTINCT c.extract_id) AS files
FROM c JOIN names n USING (src_name) GROUP BY 1, 2
