-- Table dictionary of the latest configuration day, one row per table.
WITH p AS (
  SELECT conf_day, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS conf_dir, file_path, prop_name, prop_value
  FROM table_props
), r AS (
  SELECT conf_day, conf_dir, prop_name, arg_max_null(prop_value, file_path) AS prop_value, max(file_path) AS file_path
  FROM p GROUP BY conf_day, conf_dir, prop_name
), last AS (
  SELECT max(conf_day) AS d FROM table_props
), defs AS (
  SELECT regexp_extract(prop_name, '^feed\.table\.(.+?)\.?col_schema$', 1) AS table_name,
         arg_max_null(regexp_extract(file_path, '(?:^|/)conf/([^/]+)/', 1), file_path) AS feed,
         arg_max_null(prop_value, file_path) AS col_schema
  FROM r JOIN last ON r.conf_day = last.d
  WHERE regexp_matches(prop_name, '^feed\.table\..+col_schema$')
  GROUP BY 1
), s AS (
  SELECT regexp_extract(prop_name, '^feed\.table\.(.+)\.(keycols|sourcetype|query|deletevalue|deleteindex|deletefield|operationaltypecol|insertvalue|beforevalue|aftervalue|runtype|reconfilerename)$', 1) AS table_name,
         regexp_extract(prop_name, '^feed\.table\.(.+)\.(keycols|sourcetype|query|deletevalue|deleteindex|deletefield|operationaltypecol|insertvalue|beforevalue|aftervalue|runtype|reconfilerename)$', 2) AS suffix,
         prop_value, file_path
  FROM r JOIN last ON r.conf_day = last.d
  WHERE regexp_matches(prop_name, '^feed\.table\.(.+)\.(keycols|sourcetype|query|deletevalue|deleteindex|deletefield|operationaltypecol|insertvalue|beforevalue|aftervalue|runtype|reconfilerename)$')
), w AS (
  SELECT table_name,
    arg_max_null(prop_value, file_path) FILTER (WHERE suffix = 'keycols') AS keycols,
    arg_max_null(prop_value, file_path) FILTER (WHERE suffix = 'sourcetype') AS sourcetype,
    arg_max_null(prop_value, file_path) FILTER (WHERE suffix = 'runtype') AS runtype,
    arg_max_null(prop_value, file_path) FILTER (WHERE suffix = 'operationaltypecol') AS operationaltypecol,
    arg_max_null(prop_value, file_path) FILTER (WHERE suffix = 'insertvalue') AS insertvalue,
    arg_max_null(prop_value, file_path) FILTER (WHERE suffix = 'beforevalue') AS beforevalue,
    arg_max_null(prop_value, file_path) FILTER (WHERE suffix = 'aftervalue') AS aftervalue,
    arg_max_null(prop_value, file_path) FILTER (WHERE suffix = 'deletefield') AS deletefield,
    arg_max_null(prop_value, file_path) FILTER (WHERE suffix = 'deletevalue') AS deletevalue,
    arg_max_null(prop_value, file_path) FILTER (WHERE suffix = 'deleteindex') AS deleteindex,
    arg_max_null(prop_value, file_path) FILTER (WHERE suffix = 'query') AS query,
    arg_max_null(prop_value, file_path) FILTER (WHERE suffix = 'reconfilerename') AS reconfilerename
  FROM s GROUP BY table_name
), j AS (
  SELECT d.*, w.* EXCLUDE (table_name),
    CASE WHEN col_schema IS NULL OR trim(col_schema) = '' THEN []::VARCHAR[]
         ELSE list_transform(string_split(regexp_replace(col_schema, '\^+$', ''), '^'), lambda x: string_split(x, ' ')[1]) END AS names
  FROM defs d LEFT JOIN w USING (table_name)
)
SELECT table_name, feed, col_schema,
  list_filter(list_transform(string_split(coalesce(keycols, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS key_cols,
  sourcetype AS source_type, runtype AS run_type, operationaltypecol AS op_column, insertvalue AS insert_value,
  beforevalue AS before_value, aftervalue AS after_value, deletefield AS delete_field, deletevalue AS delete_value,
  CAST(CASE WHEN deletefield IS NOT NULL AND deletefield <> '' THEN coalesce(list_position(names, deletefield), 0)
       WHEN regexp_full_match(deleteindex, '[+-]?[0-9]{1,9}') THEN CAST(deleteindex AS INTEGER) + 1
       ELSE -1 END AS INTEGER) AS delete_position,
  query AS recon_query, reconfilerename AS recon_file_name
FROM j
