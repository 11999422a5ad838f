-- Accepted detail lines of the record-typed payment files, typed as postings.
WITH l AS (
  SELECT DISTINCT file_path, line_no, line FROM batch_lines WHERE file_path LIKE 'in/payments/posting/%'
), f AS (
  SELECT CAST(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS business_day, file_path, line_no,
         string_split(substr(regexp_replace(line, '\r$', ''), 3), '|') AS f
  FROM l WHERE string_split(regexp_replace(line, '\r$', ''), '|')[1] = 'D'
), v AS (
  SELECT business_day, file_path, line_no, len(f) AS n,
    nullif(f[1], '') AS c_id, nullif(f[2], '') AS c_acct, nullif(f[3], '') AS c_vd, nullif(f[4], '') AS c_pa,
    nullif(f[5], '') AS c_amt, nullif(f[6], '') AS currency, nullif(f[7], '') AS channel, nullif(f[8], '') AS narrative
  FROM f
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(c_id, '-?[0-9]{1,19}') THEN TRY_CAST(c_id AS BIGINT) END AS posting_id,
    CASE WHEN regexp_full_match(c_acct, '-?[0-9]{1,19}') THEN TRY_CAST(c_acct AS BIGINT) END AS acct_id,
    CASE WHEN regexp_full_match(c_vd, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN TRY_CAST(substr(c_vd, 7, 4) || '-' || substr(c_vd, 4, 2) || '-' || substr(c_vd, 1, 2) AS DATE) END AS value_date,
    CASE WHEN regexp_full_match(c_pa, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(c_pa, '%d/%m/%Y %H:%M:%S') END AS posted_at,
    CASE WHEN regexp_full_match(c_amt, '-?[0-9]+(\.[0-9]{1,2})?') AND length(regexp_replace(c_amt, '[^0-9]', '', 'g')) <= 18
         THEN TRY_CAST(c_amt AS DECIMAL(18, 2)) END AS amount
  FROM v
)
SELECT business_day, file_path, line_no, posting_id, acct_id, value_date, posted_at, amount, currency, channel, narrative
FROM t
WHERE n = 8 AND posting_id IS NOT NULL AND acct_id IS NOT NULL AND amount IS NOT NULL AND channel IS NOT NULL
  AND (c_vd IS NULL OR value_date IS NOT NULL) AND (c_pa IS NULL OR posted_at IS NOT NULL)
  AND coalesce(length(currency) <= 3, true) AND coalesce(length(channel) <= 10, true)
  AND coalesce(length(narrative) <= 140, true)
