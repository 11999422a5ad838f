-- One row per configuration day, table and declared column.
WITH p AS (
  SELECT conf_day, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS conf_dir, file_path, prop_name, prop_value
  FROM table_props
), r AS (
  SELECT conf_day, conf_dir, prop_name, arg_max_null(prop_value, file_path) AS prop_value, max(file_path) AS file_path
  FROM p GROUP BY conf_day, conf_dir, prop_name
), defs AS (
  SELECT conf_day, regexp_extract(prop_name, '^feed\.table\.(.+?)\.?col_schema$', 1) AS table_name,
         arg_max_null(regexp_extract(file_path, '(?:^|/)conf/([^/]+)/', 1), file_path) AS feed,
         arg_max_null(prop_value, file_path) AS col_schema
  FROM r WHERE regexp_matches(prop_name, '^feed\.table\..+col_schema$')
  GROUP BY 1, 2
), keys AS (
  SELECT conf_day, regexp_extract(prop_name, '^feed\.table\.(.+)\.keycols$', 1) AS table_name,
         arg_max_null(prop_value, file_path) AS keycols
  FROM r WHERE regexp_matches(prop_name, '^feed\.table\.(.+)\.keycols$') GROUP BY 1, 2
), feeds AS (
  SELECT conf_day, regexp_extract(file_path, '(?:^|/)conf/([^/]+)/', 1) AS feed,
         max(prop_value) FILTER (WHERE prop_name = 'feed.config.source') AS source,
         max(prop_value) FILTER (WHERE prop_name = 'feed.config.country') AS country
  FROM r WHERE prop_name LIKE 'feed.config.%' GROUP BY 1, 2
), items AS (
  SELECT d.conf_day, d.table_name, d.feed,
         list_filter(list_transform(string_split(coalesce(k.keycols, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS key_list,
         unnest(CASE WHEN col_schema IS NULL OR trim(col_schema) = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(col_schema, '\^+$', ''), '^') END) AS item,
         generate_subscripts(CASE WHEN col_schema IS NULL OR trim(col_schema) = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(col_schema, '\^+$', ''), '^') END, 1) AS position
  FROM defs d LEFT JOIN keys k USING (conf_day, table_name)
), t AS (
  SELECT *, string_split(item, ' ') AS tok FROM items
)
SELECT t.conf_day, table_name, CAST(position AS INTEGER) AS position, tok[1] AS column_name, tok[2] AS data_type,
  CASE WHEN tok[3] = 'WIDTH' THEN tok[4] END AS width,
  NOT (coalesce(tok[3] = 'NOT', false) OR coalesce(tok[3] = 'WIDTH' AND tok[5] = 'NOT', false)) AS nullable,
  CASE WHEN len(tok) >= 3 AND tok[len(tok) - 1] = 'COMMENT' THEN tok[len(tok)] END AS comment,
  list_contains(key_list, tok[1]) AS is_key, f.source, f.country
FROM t LEFT JOIN feeds f ON f.conf_day = t.conf_day AND f.feed = t.feed
