-- Business day text of each request's submit time, parsed with its feed's pattern.
-- Every configured pattern has fixed-width fields, so each letter stands for one digit.
WITH f AS (
  SELECT regexp_extract(file_path, '(?:^|/)conf/([^/]+)/', 1) AS feed, arg_max(prop_value, conf_day) AS fmt
  FROM table_props WHERE prop_name = 'feed.config.timestampcolformat' GROUP BY 1
), x AS (
  SELECT r.run_id, r.submit_time, f.fmt,
    regexp_full_match(r.submit_time, replace(regexp_replace(f.fmt, '[A-Za-z]', '[0-9]', 'g'), '.', '\.')) AS shape,
    substr(r.submit_time, instr(f.fmt, 'yyyy'), 4) AS y, substr(r.submit_time, instr(f.fmt, 'MM'), 2) AS m,
    substr(r.submit_time, instr(f.fmt, 'dd'), 2) AS d,
    CASE WHEN instr(f.fmt, 'HH') > 0 THEN substr(r.submit_time, instr(f.fmt, 'HH'), 2) END AS hh,
    CASE WHEN instr(f.fmt, 'mm') > 0 THEN substr(r.submit_time, instr(f.fmt, 'mm'), 2) END AS mi,
    CASE WHEN instr(f.fmt, 'ss') > 0 THEN substr(r.submit_time, instr(f.fmt, 'ss'), 2) END AS ss
  FROM run_requests r LEFT JOIN f USING (feed)
)
SELECT run_id, submit_time,
  CASE WHEN shape AND TRY_CAST(y || '-' || m || '-' || d AS DATE) IS NOT NULL
            AND coalesce(TRY_CAST(hh AS INTEGER) < 24, true) AND coalesce(TRY_CAST(mi AS INTEGER) < 60, true)
            AND coalesce(TRY_CAST(ss AS INTEGER) < 60, true)
       THEN y || '-' || m || '-' || d END AS business_day
FROM x
