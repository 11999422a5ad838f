-- Business timestamp of each request's business day text: a full timestamp, or a date at midnight.
WITH f AS (
  SELECT regexp_extract(file_path, '(?:^|/)conf/([^/]+)/', 1) AS feed, arg_max(prop_value, conf_day) AS fmt
  FROM table_props WHERE prop_name = 'feed.config.timestampcolformat' GROUP BY 1
), x AS (
  SELECT r.run_id, regexp_full_match(r.submit_time, replace(regexp_replace(f.fmt, '[A-Za-z]', '[0-9]', 'g'), '.', '\.')) AS shape,
    substr(r.submit_time, instr(f.fmt, 'yyyy'), 4) || '-' || substr(r.submit_time, instr(f.fmt, 'MM'), 2) || '-'
      || substr(r.submit_time, instr(f.fmt, 'dd'), 2) AS day_text,
    CASE WHEN instr(f.fmt, 'HH') > 0 THEN substr(r.submit_time, instr(f.fmt, 'HH'), 2) END AS hh,
    CASE WHEN instr(f.fmt, 'mm') > 0 THEN substr(r.submit_time, instr(f.fmt, 'mm'), 2) END AS mi,
    CASE WHEN instr(f.fmt, 'ss') > 0 THEN substr(r.submit_time, instr(f.fmt, 'ss'), 2) END AS ss
  FROM run_requests r LEFT JOIN f USING (feed)
), b AS (
  SELECT run_id, CASE WHEN shape AND TRY_CAST(day_text AS DATE) IS NOT NULL
            AND coalesce(TRY_CAST(hh AS INTEGER) < 24, true) AND coalesce(TRY_CAST(mi AS INTEGER) < 60, true)
            AND coalesce(TRY_CAST(ss AS INTEGER) < 60, true) THEN day_text END AS bd
  FROM x
)
SELECT run_id,
  coalesce(CASE WHEN regexp_full_match(bd, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(bd, '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(bd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_CAST(bd AS DATE) AS TIMESTAMP) END)
  AS business_time
FROM b
