-- Accepted account change lines, typed by the declared account layout.
WITH l AS (
  SELECT DISTINCT file_path, line_no, line FROM cdc_lines WHERE file_path LIKE 'in/corebank/account/%'
), f AS (
  SELECT CAST(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS business_day, file_path, line_no,
         string_split(regexp_replace(line, '\r$', ''), '|') AS f
  FROM l
), v AS (
  SELECT business_day, file_path, line_no, len(f) AS n,
    nullif(f[1], '') AS c_seq, nullif(f[2], '') AS c_op, nullif(f[3], '') AS c_ts, nullif(f[4], '') AS c_acct,
    nullif(f[5], '') AS c_party, nullif(f[6], '') AS branch_code, nullif(f[7], '') AS product, nullif(f[8], '') AS currency,
    nullif(f[9], '') AS c_bal, nullif(f[10], '') AS status, nullif(f[11], '') AS c_open, nullif(f[12], '') AS remarks
  FROM f
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(c_seq, '-?[0-9]{1,19}') THEN TRY_CAST(c_seq AS BIGINT) END AS change_seq,
    CASE WHEN regexp_full_match(c_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}')
         THEN try_strptime(c_ts, '%Y-%m-%d %H:%M:%S.%f') END AS change_ts,
    CASE WHEN regexp_full_match(c_acct, '-?[0-9]{1,19}') THEN TRY_CAST(c_acct AS BIGINT) END AS acct_id,
    CASE WHEN regexp_full_match(c_party, '-?[0-9]{1,19}') THEN TRY_CAST(c_party AS BIGINT) END AS party_id,
    CASE WHEN regexp_full_match(c_bal, '-?[0-9]+(\.[0-9]{1,2})?') AND length(regexp_replace(c_bal, '[^0-9]', '', 'g')) <= 18
         THEN TRY_CAST(c_bal AS DECIMAL(18, 2)) END AS balance,
    CASE WHEN regexp_full_match(c_open, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(c_open AS DATE) END AS opened_on
  FROM v
)
SELECT business_day, file_path, line_no, change_seq, c_op AS op, change_ts, acct_id, party_id, branch_code, product,
       currency, balance, status, opened_on, remarks
FROM t
WHERE n = 12
  AND change_seq IS NOT NULL AND c_op IS NOT NULL AND change_ts IS NOT NULL AND acct_id IS NOT NULL
  AND (c_party IS NULL OR party_id IS NOT NULL) AND (c_bal IS NULL OR balance IS NOT NULL)
  AND (c_open IS NULL OR opened_on IS NOT NULL)
  AND length(c_op) <= 1 AND coalesce(length(branch_code) <= 5, true) AND coalesce(length(product) <= 12, true)
  AND coalesce(length(currency) <= 3, true) AND coalesce(length(status) <= 10, true)
  AND coalesce(length(remarks) <= 200, true)
  AND c_op IN ('I', 'B', 'A', 'D')
