-- The tables each request keeps: its rerun list matched exactly, or all tables.
WITH p AS (
  SELECT conf_day, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS conf_dir, file_path, prop_name, prop_value
  FROM table_props
), r AS (
  SELECT conf_day, conf_dir, prop_name, arg_max_null(prop_value, file_path) AS prop_value, max(file_path) AS file_path
  FROM p GROUP BY conf_day, conf_dir, prop_name
), defs AS (
  SELECT conf_day, regexp_extract(prop_name, '^feed\.table\.(.+?)\.?col_schema$', 1) AS table_name,
         arg_max_null(regexp_extract(file_path, '(?:^|/)conf/([^/]+)/', 1), file_path) AS feed
  FROM r WHERE regexp_matches(prop_name, '^feed\.table\..+col_schema$') GROUP BY 1, 2
), feed_tables AS (
  SELECT conf_day, feed, list_sort(list(table_name)) AS tables FROM defs GROUP BY 1, 2
), confdays AS (
  SELECT DISTINCT conf_day FROM defs
), f AS (
  SELECT regexp_extract(file_path, '(?:^|/)conf/([^/]+)/', 1) AS feed, arg_max(prop_value, conf_day) AS fmt
  FROM table_props WHERE prop_name = 'feed.config.timestampcolformat' GROUP BY 1
), x AS (
  SELECT r.*, regexp_full_match(r.submit_time, replace(regexp_replace(f.fmt, '[A-Za-z]', '[0-9]', 'g'), '.', '\.')) AS shape,
    substr(r.submit_time, instr(f.fmt, 'yyyy'), 4) || '-' || substr(r.submit_time, instr(f.fmt, 'MM'), 2) || '-'
      || substr(r.submit_time, instr(f.fmt, 'dd'), 2) AS day_text,
    CASE WHEN instr(f.fmt, 'HH') > 0 THEN substr(r.submit_time, instr(f.fmt, 'HH'), 2) END AS hh,
    CASE WHEN instr(f.fmt, 'mm') > 0 THEN substr(r.submit_time, instr(f.fmt, 'mm'), 2) END AS mi,
    CASE WHEN instr(f.fmt, 'ss') > 0 THEN substr(r.submit_time, instr(f.fmt, 'ss'), 2) END AS ss
  FROM run_requests r LEFT JOIN f USING (feed)
), b AS (
  SELECT *, CASE WHEN shape AND TRY_CAST(day_text AS DATE) IS NOT NULL
            AND coalesce(TRY_CAST(hh AS INTEGER) < 24, true) AND coalesce(TRY_CAST(mi AS INTEGER) < 60, true)
            AND coalesce(TRY_CAST(ss AS INTEGER) < 60, true) THEN CAST(day_text AS DATE) END AS business_day,
    list_filter(list_transform(string_split(coalesce(rerun_tables, ''), ','), lambda s: trim(s)), lambda s: s <> '') AS names,
    CASE WHEN upper(trim(coalesce(run_type, ''))) = '' THEN 'INCREMENTAL'
         WHEN upper(trim(run_type)) IN ('FULLDUMP', 'INCREMENTAL') THEN upper(trim(run_type)) END AS rtype
  FROM x
), c AS (
  SELECT b.run_id, coalesce(max(cd.conf_day) FILTER (WHERE cd.conf_day <= coalesce(b.business_day, DATE '9999-12-31')),
                            min(cd.conf_day)) AS cfg_day
  FROM b, confdays cd GROUP BY b.run_id
), res AS (
  SELECT b.*, coalesce(ft.tables, []::VARCHAR[]) AS feed_tables
  FROM b JOIN c USING (run_id) LEFT JOIN feed_tables ft ON ft.conf_day = c.cfg_day AND ft.feed = b.feed
)
SELECT run_id, unnest(CASE WHEN len(names) = 0 THEN feed_tables
                      ELSE list_sort(list_filter(feed_tables, lambda t: list_contains(names, t))) END) AS table_name
FROM res
