-- Accepted party change lines, typed under the column list in force on each file's day.
WITH p AS (
  SELECT conf_day, prop_value AS col_schema FROM table_props WHERE prop_name = 'feed.table.party.col_schema'
), days AS (
  SELECT conf_day, len(string_split(regexp_replace(col_schema, '\^+$', ''), '^')) AS n_cols FROM p
), l AS (
  SELECT DISTINCT file_path, line_no, line FROM cdc_lines WHERE file_path LIKE 'in/corebank/party/%'
), f AS (
  SELECT CAST(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS business_day, file_path, line_no,
         string_split(regexp_replace(line, '\r$', ''), '|') AS f
  FROM l
), v AS (
  SELECT f.business_day, file_path, line_no, len(f) AS n, d.n_cols,
    nullif(f[1], '') AS c_seq, nullif(f[2], '') AS c_op, nullif(f[3], '') AS c_ts, nullif(f[4], '') AS c_party,
    nullif(f[5], '') AS full_name, nullif(f[6], '') AS c_birth, nullif(f[7], '') AS email, nullif(f[8], '') AS tax_ref,
    nullif(f[9], '') AS segment, nullif(f[10], '') AS del_flag, CASE WHEN d.n_cols = 11 THEN nullif(f[11], '') END AS risk_band
  FROM f JOIN days d ON d.conf_day = f.business_day
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(c_seq, '-?[0-9]{1,19}') THEN TRY_CAST(c_seq AS BIGINT) END AS change_seq,
    CASE WHEN regexp_full_match(c_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}')
         THEN try_strptime(c_ts, '%Y-%m-%d %H:%M:%S.%f') END AS change_ts,
    CASE WHEN regexp_full_match(c_party, '-?[0-9]{1,19}') THEN TRY_CAST(c_party AS BIGINT) END AS party_id,
    CASE WHEN regexp_full_match(c_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(c_birth AS DATE) END AS birth_date
  FROM v
)
SELECT business_day, file_path, line_no, change_seq,
  CASE WHEN del_flag = 'Y' THEN 'D' WHEN c_op = 'INS' THEN 'I' WHEN c_op = 'UPB' THEN 'B' WHEN c_op = 'UPA' THEN 'A' END AS op,
  change_ts, party_id, full_name, birth_date, email, tax_ref, segment, del_flag, risk_band
FROM t
WHERE n = n_cols
  AND change_seq IS NOT NULL AND c_op IS NOT NULL AND change_ts IS NOT NULL AND party_id IS NOT NULL
  AND (c_birth IS NULL OR birth_date IS NOT NULL)
  AND length(c_op) <= 3 AND coalesce(length(full_name) <= 80, true) AND coalesce(length(email) <= 120, true)
  AND coalesce(length(tax_ref) <= 20, true) AND coalesce(length(segment) <= 10, true)
  AND coalesce(length(del_flag) <= 1, true) AND coalesce(length(risk_band) <= 2, true)
  AND c_op IN ('INS', 'UPB', 'UPA')
