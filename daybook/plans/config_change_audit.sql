-- Properties added, removed or changed from one configuration day to the next.
WITH props AS (
  SELECT conf_day, file_path, prop_name, max(prop_value) AS prop_value FROM table_props GROUP BY ALL
), days AS (
  SELECT conf_day, lag(conf_day) OVER (ORDER BY conf_day) AS prev_day FROM (SELECT DISTINCT conf_day FROM table_props)
), cur AS (
  SELECT t.conf_day, file_path, prop_name, prop_value FROM props t JOIN days d ON d.conf_day = t.conf_day
  WHERE d.prev_day IS NOT NULL
), old AS (
  SELECT d.conf_day, file_path, prop_name, prop_value FROM props t JOIN days d ON d.prev_day = t.conf_day
)
SELECT coalesce(c.conf_day, o.conf_day) AS conf_day, coalesce(c.file_path, o.file_path) AS file_path,
  coalesce(c.prop_name, o.prop_name) AS prop_name,
  CASE WHEN o.prop_name IS NULL THEN 'added' WHEN c.prop_name IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.prop_value AS old_value, c.prop_value AS new_value
FROM cur c FULL OUTER JOIN old o ON c.conf_day = o.conf_day AND c.file_path = o.file_path AND c.prop_name = o.prop_name
WHERE o.prop_name IS NULL OR c.prop_name IS NULL OR c.prop_value IS DISTINCT FROM o.prop_value
