-- Missing, repeated, non-contiguous and inverted end-of-day markers of table-level cut-off feeds.
WITH feeds AS (
  SELECT DISTINCT regexp_extract(file_path, '(?:^|/)conf/([^/]+)/', 1) AS feed FROM table_props
  WHERE prop_name = 'feed.config.eod.marker.strategy' AND lower(prop_value) = 'table_level_eod'
), tabs AS (
  SELECT DISTINCT regexp_extract(prop_name, '^feed\.table\.(.+?)\.?col_schema$', 1) AS table_name,
         regexp_extract(file_path, '(?:^|/)conf/([^/]+)/', 1) AS feed
  FROM table_props WHERE regexp_matches(prop_name, '^feed\.table\..+col_schema$')
), t AS (SELECT table_name, feed FROM tabs WHERE feed IN (SELECT feed FROM feeds)),
span AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT TRY_CAST(substr(submit_time, 1, 10) AS DATE) AS d FROM run_requests
    WHERE feed IN (SELECT feed FROM feeds) AND regexp_full_match(submit_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}'))
), cal AS (
  SELECT t.table_name, CAST(unnest(generate_series(span.lo, span.hi, INTERVAL 1 DAY)) AS DATE) AS business_day FROM t, span
), m AS (
  SELECT table_name, business_day, count(*) AS n, min(previous_cutoff) AS prev, max(cutoff) AS cut,
         max(CASE WHEN cutoff <= previous_cutoff THEN 1 ELSE 0 END) AS inv
  FROM eod_markers WHERE feed IN (SELECT feed FROM feeds) GROUP BY 1, 2
), c AS (
  SELECT cal.table_name, cal.business_day, m.n, m.prev, m.inv, pm.cut AS prev_day_cut
  FROM cal LEFT JOIN m USING (table_name, business_day)
  LEFT JOIN m pm ON pm.table_name = cal.table_name AND pm.business_day = cal.business_day - INTERVAL 1 DAY
)
SELECT table_name, business_day, 'missing' AS issue FROM c WHERE n IS NULL
UNION ALL SELECT table_name, business_day, 'repeated' FROM c WHERE n > 1
UNION ALL SELECT table_name, business_day, 'gap' FROM c WHERE n IS NOT NULL AND prev_day_cut IS NOT NULL AND prev <> prev_day_cut
UNION ALL SELECT table_name, business_day, 'inverted' FROM c WHERE inv = 1
