-- Every accepted posting labelled against the cut-offs of the normal payments runs.
WITH RECURSIVE rq_p AS (
  SELECT conf_day, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS conf_dir, file_path, prop_name, prop_value
  FROM table_props
), rq_r AS (
  SELECT conf_day, conf_dir, prop_name, arg_max_null(prop_value, file_path) AS prop_value, max(file_path) AS file_path
  FROM rq_p GROUP BY conf_day, conf_dir, prop_name
), rq_defs AS (
  SELECT conf_day, regexp_extract(prop_name, '^feed\.table\.(.+?)\.?col_schema$', 1) AS table_name,
         arg_max_null(regexp_extract(file_path, '(?:^|/)conf/([^/]+)/', 1), file_path) AS feed
  FROM rq_r WHERE regexp_matches(prop_name, '^feed\.table\..+col_schema$') GROUP BY 1, 2
), rq_feed_tables AS (
  SELECT conf_day, feed, list_sort(list(table_name)) AS tables FROM rq_defs GROUP BY 1, 2
), rq_confdays AS (
  SELECT DISTINCT conf_day FROM rq_defs
), rq_f AS (
  SELECT regexp_extract(file_path, '(?:^|/)conf/([^/]+)/', 1) AS feed, arg_max(prop_value, conf_day) AS fmt
  FROM table_props WHERE prop_name = 'feed.config.timestampcolformat' GROUP BY 1
), rq_x AS (
  SELECT rq_r.*, regexp_full_match(rq_r.submit_time, replace(regexp_replace(rq_f.fmt, '[A-Za-z]', '[0-9]', 'g'), '.', '\.')) AS shape,
    substr(rq_r.submit_time, instr(rq_f.fmt, 'yyyy'), 4) || '-' || substr(rq_r.submit_time, instr(rq_f.fmt, 'MM'), 2) || '-'
      || substr(rq_r.submit_time, instr(rq_f.fmt, 'dd'), 2) AS day_text,
    CASE WHEN instr(rq_f.fmt, 'HH') > 0 THEN substr(rq_r.submit_time, instr(rq_f.fmt, 'HH'), 2) END AS hh,
    CASE WHEN instr(rq_f.fmt, 'mm') > 0 THEN substr(rq_r.submit_time, instr(rq_f.fmt, 'mm'), 2) END AS mi,
    CASE WHEN instr(rq_f.fmt, 'ss') > 0 THEN substr(rq_r.submit_time, instr(rq_f.fmt, 'ss'), 2) END AS ss
  FROM run_requests rq_r LEFT JOIN rq_f USING (feed)
), rq_b AS (
  SELECT *, CASE WHEN shape AND TRY_CAST(day_text AS DATE) IS NOT NULL
            AND coalesce(TRY_CAST(hh AS INTEGER) < 24, true) AND coalesce(TRY_CAST(mi AS INTEGER) < 60, true)
            AND coalesce(TRY_CAST(ss AS INTEGER) < 60, true) THEN CAST(day_text AS DATE) END AS business_day,
    list_filter(list_transform(string_split(coalesce(rerun_tables, ''), ','), lambda s: trim(s)), lambda s: s <> '') AS names,
    CASE WHEN upper(trim(coalesce(run_type, ''))) = '' THEN 'INCREMENTAL'
         WHEN upper(trim(run_type)) IN ('FULLDUMP', 'INCREMENTAL') THEN upper(trim(run_type)) END AS rtype
  FROM rq_x
), rq_c AS (
  SELECT rq_b.run_id, coalesce(max(cd.conf_day) FILTER (WHERE cd.conf_day <= coalesce(rq_b.business_day, DATE '9999-12-31')),
                            min(cd.conf_day)) AS cfg_day
  FROM rq_b, rq_confdays cd GROUP BY rq_b.run_id
), rq_res AS (
  SELECT rq_b.*, coalesce(ft.tables, []::VARCHAR[]) AS rq_feed_tables
  FROM rq_b JOIN rq_c USING (run_id) LEFT JOIN rq_feed_tables ft ON ft.conf_day = rq_c.cfg_day AND ft.feed = rq_b.feed
),
po_l AS (
  SELECT DISTINCT file_path, line_no, line FROM batch_lines WHERE file_path LIKE 'in/payments/posting/%'
), po_f AS (
  SELECT CAST(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS business_day, file_path, line_no,
         string_split(substr(regexp_replace(line, '\r$', ''), 3), '|') AS po_f
  FROM po_l WHERE string_split(regexp_replace(line, '\r$', ''), '|')[1] = 'D'
), po_v AS (
  SELECT business_day, file_path, line_no, len(po_f) AS n,
    nullif(po_f[1], '') AS c_id, nullif(po_f[2], '') AS c_acct, nullif(po_f[3], '') AS c_vd, nullif(po_f[4], '') AS c_pa,
    nullif(po_f[5], '') AS c_amt, nullif(po_f[6], '') AS currency, nullif(po_f[7], '') AS channel, nullif(po_f[8], '') AS narrative
  FROM po_f
), po_t AS (
  SELECT *,
    CASE WHEN regexp_full_match(c_id, '-?[0-9]{1,19}') THEN TRY_CAST(c_id AS BIGINT) END AS posting_id,
    CASE WHEN regexp_full_match(c_acct, '-?[0-9]{1,19}') THEN TRY_CAST(c_acct AS BIGINT) END AS acct_id,
    CASE WHEN regexp_full_match(c_vd, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN TRY_CAST(substr(c_vd, 7, 4) || '-' || substr(c_vd, 4, 2) || '-' || substr(c_vd, 1, 2) AS DATE) END AS value_date,
    CASE WHEN regexp_full_match(c_pa, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(c_pa, '%d/%m/%Y %H:%M:%S') END AS posted_at,
    CASE WHEN regexp_full_match(c_amt, '-?[0-9]+(\.[0-9]{1,2})?') AND length(regexp_replace(c_amt, '[^0-9]', '', 'g')) <= 18
         THEN TRY_CAST(c_amt AS DECIMAL(18, 2)) END AS amount
  FROM po_v
),
post AS (
SELECT business_day, file_path, line_no, posting_id, acct_id, value_date, posted_at, amount, currency, channel, narrative
FROM po_t
WHERE n = 8 AND posting_id IS NOT NULL AND acct_id IS NOT NULL AND amount IS NOT NULL AND channel IS NOT NULL
  AND (c_vd IS NULL OR value_date IS NOT NULL) AND (c_pa IS NULL OR posted_at IS NOT NULL)
  AND coalesce(length(currency) <= 3, true) AND coalesce(length(channel) <= 10, true)
  AND coalesce(length(narrative) <= 140, true)

),
normal AS (
  SELECT feed, business_day, arg_min(eod_marker, (requested_at, run_id)) AS marker
  FROM rq_res
  WHERE len(names) = 0 AND business_day IS NOT NULL AND rtype IS NOT NULL
    AND len(list_filter(names, lambda n: NOT list_contains(rq_feed_tables, n))) = 0
  GROUP BY feed, business_day
),
pm AS (
  SELECT business_day, CASE WHEN regexp_full_match(marker, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                            THEN try_strptime(marker, '%Y-%m-%d %H:%M:%S') END AS cut
  FROM normal WHERE feed = 'payments'
),
pmk AS (
  SELECT business_day, lag(cut) OVER (ORDER BY business_day) AS prev, cut FROM pm WHERE cut IS NOT NULL
),
pcal AS (SELECT max(business_day) AS hi FROM pmk),
pwalk(file_path, line_no, business_day, ts, day) AS (
  SELECT file_path, line_no, business_day, posted_at, business_day FROM post WHERE posted_at IS NOT NULL
  UNION ALL
  SELECT w.file_path, w.line_no, w.business_day, w.ts, CAST(w.day + INTERVAL 1 DAY AS DATE)
  FROM pwalk w JOIN pmk m ON m.business_day = w.day, pcal c
  WHERE NOT (m.prev IS NOT NULL AND w.ts <= m.prev) AND w.ts > m.cut AND w.day < c.hi
),
pfinal AS (SELECT file_path, line_no, business_day, ts, max(day) AS label_day FROM pwalk GROUP BY ALL),
plabels AS (
  SELECT f.file_path, f.line_no, f.business_day, f.label_day, f.label_day <> f.business_day AS carried_in,
    CASE WHEN m.cut IS NULL THEN 'no_marker' WHEN m.prev IS NOT NULL AND f.ts <= m.prev THEN 'late'
         WHEN f.ts <= m.cut THEN 'current' ELSE 'deferred' END AS label
  FROM pfinal f LEFT JOIN pmk m ON m.business_day = f.label_day
  UNION ALL
  SELECT file_path, line_no, business_day, business_day, false,
         CASE WHEN business_day IN (SELECT business_day FROM pmk) THEN 'late' ELSE 'no_marker' END
  FROM post WHERE posted_at IS NULL
),
papplied AS (
  SELECT l.label_day AS ods, p.* FROM post p JOIN plabels l USING (file_path, line_no) WHERE l.label = 'current'
)
SELECT file_path, line_no, business_day, label_day, carried_in, label FROM plabels
