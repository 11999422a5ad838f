-- What each account held at every day cut-off, from the version history.
WITH RECURSIVE acc_l AS (
  SELECT DISTINCT file_path, line_no, line FROM cdc_lines WHERE file_path LIKE 'in/corebank/account/%'
), acc_f AS (
  SELECT CAST(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS business_day, file_path, line_no,
         string_split(regexp_replace(line, '\r$', ''), '|') AS acc_f
  FROM acc_l
), acc_v AS (
  SELECT business_day, file_path, line_no, len(acc_f) AS n,
    nullif(acc_f[1], '') AS c_seq, nullif(acc_f[2], '') AS c_op, nullif(acc_f[3], '') AS c_ts, nullif(acc_f[4], '') AS c_acct,
    nullif(acc_f[5], '') AS c_party, nullif(acc_f[6], '') AS branch_code, nullif(acc_f[7], '') AS product, nullif(acc_f[8], '') AS currency,
    nullif(acc_f[9], '') AS c_bal, nullif(acc_f[10], '') AS status, nullif(acc_f[11], '') AS c_open, nullif(acc_f[12], '') AS remarks
  FROM acc_f
), acc_t AS (
  SELECT *,
    CASE WHEN regexp_full_match(c_seq, '-?[0-9]{1,19}') THEN TRY_CAST(c_seq AS BIGINT) END AS change_seq,
    CASE WHEN regexp_full_match(c_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}')
         THEN try_strptime(c_ts, '%Y-%m-%d %H:%M:%S.%f') END AS change_ts,
    CASE WHEN regexp_full_match(c_acct, '-?[0-9]{1,19}') THEN TRY_CAST(c_acct AS BIGINT) END AS acct_id,
    CASE WHEN regexp_full_match(c_party, '-?[0-9]{1,19}') THEN TRY_CAST(c_party AS BIGINT) END AS party_id,
    CASE WHEN regexp_full_match(c_bal, '-?[0-9]+(\.[0-9]{1,2})?') AND length(regexp_replace(c_bal, '[^0-9]', '', 'g')) <= 18
         THEN TRY_CAST(c_bal AS DECIMAL(18, 2)) END AS balance,
    CASE WHEN regexp_full_match(c_open, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(c_open AS DATE) END AS opened_on
  FROM acc_v
),
acc_log AS (
SELECT business_day, file_path, line_no, change_seq, c_op AS op, change_ts, acct_id, party_id, branch_code, product,
       currency, balance, status, opened_on, remarks
FROM acc_t
WHERE n = 12
  AND change_seq IS NOT NULL AND c_op IS NOT NULL AND change_ts IS NOT NULL AND acct_id IS NOT NULL
  AND (c_party IS NULL OR party_id IS NOT NULL) AND (c_bal IS NULL OR balance IS NOT NULL)
  AND (c_open IS NULL OR opened_on IS NOT NULL)
  AND length(c_op) <= 1 AND coalesce(length(branch_code) <= 5, true) AND coalesce(length(product) <= 12, true)
  AND coalesce(length(currency) <= 3, true) AND coalesce(length(status) <= 10, true)
  AND coalesce(length(remarks) <= 200, true)
  AND c_op IN ('I', 'B', 'A', 'D')

),
par_p AS (
  SELECT conf_day, prop_value AS col_schema FROM table_props WHERE prop_name = 'feed.table.party.col_schema'
), par_days AS (
  SELECT conf_day, len(string_split(regexp_replace(col_schema, '\^+$', ''), '^')) AS n_cols FROM par_p
), par_l AS (
  SELECT DISTINCT file_path, line_no, line FROM cdc_lines WHERE file_path LIKE 'in/corebank/party/%'
), par_f AS (
  SELECT CAST(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS business_day, file_path, line_no,
         string_split(regexp_replace(line, '\r$', ''), '|') AS par_f
  FROM par_l
), par_v AS (
  SELECT par_f.business_day, file_path, line_no, len(par_f) AS n, d.n_cols,
    nullif(par_f[1], '') AS c_seq, nullif(par_f[2], '') AS c_op, nullif(par_f[3], '') AS c_ts, nullif(par_f[4], '') AS c_party,
    nullif(par_f[5], '') AS full_name, nullif(par_f[6], '') AS c_birth, nullif(par_f[7], '') AS email, nullif(par_f[8], '') AS tax_ref,
    nullif(par_f[9], '') AS segment, nullif(par_f[10], '') AS del_flag, CASE WHEN d.n_cols = 11 THEN nullif(par_f[11], '') END AS risk_band
  FROM par_f JOIN par_days d ON d.conf_day = par_f.business_day
), par_t AS (
  SELECT *,
    CASE WHEN regexp_full_match(c_seq, '-?[0-9]{1,19}') THEN TRY_CAST(c_seq AS BIGINT) END AS change_seq,
    CASE WHEN regexp_full_match(c_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}')
         THEN try_strptime(c_ts, '%Y-%m-%d %H:%M:%S.%f') END AS change_ts,
    CASE WHEN regexp_full_match(c_party, '-?[0-9]{1,19}') THEN TRY_CAST(c_party AS BIGINT) END AS party_id,
    CASE WHEN regexp_full_match(c_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(c_birth AS DATE) END AS birth_date
  FROM par_v
),
par_log AS (
SELECT business_day, file_path, line_no, change_seq,
  CASE WHEN del_flag = 'Y' THEN 'D' WHEN c_op = 'INS' THEN 'I' WHEN c_op = 'UPB' THEN 'B' WHEN c_op = 'UPA' THEN 'A' END AS op,
  change_ts, party_id, full_name, birth_date, email, tax_ref, segment, del_flag, risk_band
FROM par_t
WHERE n = n_cols
  AND change_seq IS NOT NULL AND c_op IS NOT NULL AND change_ts IS NOT NULL AND party_id IS NOT NULL
  AND (c_birth IS NULL OR birth_date IS NOT NULL)
  AND length(c_op) <= 3 AND coalesce(length(full_name) <= 80, true) AND coalesce(length(email) <= 120, true)
  AND coalesce(length(tax_ref) <= 20, true) AND coalesce(length(segment) <= 10, true)
  AND coalesce(length(del_flag) <= 1, true) AND coalesce(length(risk_band) <= 2, true)
  AND c_op IN ('INS', 'UPB', 'UPA')

),
rows AS (
  SELECT 'account' AS table_name, a.file_path, a.line_no, a.business_day, a.change_ts AS ts, a.change_seq, a.op,
         a.acct_id AS key FROM acc_log a
  UNION ALL
  SELECT 'party', p.file_path, p.line_no, p.business_day, p.change_ts, p.change_seq, p.op, p.party_id FROM par_log p
),
markers AS (
  SELECT DISTINCT table_name, business_day, previous_cutoff AS prev, cutoff AS cut FROM eod_markers
),
cal AS (SELECT table_name, max(business_day) AS hi FROM markers GROUP BY 1),
walk(table_name, file_path, line_no, business_day, ts, day) AS (
  SELECT table_name, file_path, line_no, business_day, ts, business_day FROM rows
  UNION ALL
  SELECT w.table_name, w.file_path, w.line_no, w.business_day, w.ts, CAST(w.day + INTERVAL 1 DAY AS DATE)
  FROM walk w JOIN markers m ON m.table_name = w.table_name AND m.business_day = w.day
  JOIN cal c ON c.table_name = w.table_name
  WHERE NOT (w.ts <= m.prev) AND w.ts > m.cut AND w.day < c.hi
),
final AS (
  SELECT table_name, file_path, line_no, business_day, ts, max(day) AS label_day FROM walk GROUP BY ALL
),
labels AS (
  SELECT f.table_name, f.file_path, f.line_no, f.business_day, f.label_day, f.label_day <> f.business_day AS carried_in,
    CASE WHEN m.cut IS NULL THEN 'no_marker' WHEN f.ts <= m.prev THEN 'late' WHEN f.ts <= m.cut THEN 'current'
         ELSE 'deferred' END AS label
  FROM final f LEFT JOIN markers m ON m.table_name = f.table_name AND m.business_day = f.label_day
),
a_rows AS (
  SELECT r.*, l.label, l.label_day, d.landed_at FROM acc_log r
  JOIN labels l ON l.table_name = 'account' AND l.file_path = r.file_path AND l.line_no = r.line_no
  JOIN (SELECT DISTINCT file_path, line_no, landed_at FROM cdc_lines) d ON d.file_path = r.file_path AND d.line_no = r.line_no
),
a_dist AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_seq ORDER BY landed_at, file_path, line_no) AS rn
                 FROM a_rows) WHERE rn = 1
),
a_applied AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_seq ORDER BY landed_at, file_path, line_no) AS rn2
                 FROM a_rows WHERE label = 'current') WHERE rn2 = 1
),
a_nxt AS (
  SELECT change_seq, op, acct_id AS k, change_ts, lead(op) OVER (ORDER BY change_seq) AS n_op,
         lead(acct_id) OVER (ORDER BY change_seq) AS n_k, lead(change_seq) OVER (ORDER BY change_seq) AS n_seq
  FROM a_dist
),
a_rekeys AS (
  SELECT a.acct_id AS key, a.label_day, a.change_ts, a.change_seq, 'R' AS op, x.n_k AS new_key
  FROM a_nxt x JOIN a_applied a ON a.change_seq = x.change_seq
  WHERE x.op = 'B' AND x.n_op = 'A' AND x.n_k <> x.k
),
a_ev AS (
  SELECT r.acct_id AS key, r.label_day, r.change_ts, r.change_seq, r.op, r.party_id, r.branch_code, r.product, r.currency, r.balance, r.status, r.opened_on, r.remarks FROM a_applied r WHERE r.op IN ('I', 'A', 'D')
  UNION ALL
  SELECT key, label_day, change_ts, change_seq, op, NULL AS party_id, NULL AS branch_code, NULL AS product, NULL AS currency, NULL AS balance, NULL AS status, NULL AS opened_on, NULL AS remarks FROM a_rekeys
),
a_pdays AS (SELECT DISTINCT business_day AS ods FROM eod_markers WHERE table_name = 'account'),
a_img AS (
  SELECT * FROM (
    SELECT p.ods, e.*, row_number() OVER (PARTITION BY p.ods, e.key ORDER BY e.label_day DESC, e.change_ts DESC, e.change_seq DESC) AS rk
    FROM a_pdays p JOIN a_ev e ON e.label_day <= p.ods
  ) WHERE rk = 1 AND op IN ('I', 'A')
),
seqd AS (
  SELECT *, lead(change_ts) OVER (PARTITION BY key ORDER BY label_day, change_ts, change_seq) AS n_ts,
         lead(op) OVER (PARTITION BY key ORDER BY label_day, change_ts, change_seq) AS n_op
  FROM a_ev
), hist AS (
  SELECT * FROM seqd WHERE op IN ('I', 'A') AND (n_op IS NOT NULL OR label_day <= (SELECT max(ods) FROM a_pdays))
), inst AS (SELECT DISTINCT cut AS as_of FROM markers WHERE table_name = 'account')
SELECT i.as_of, h.key AS acct_id, party_id, branch_code, product, currency, balance, status, opened_on, remarks,
       h.change_ts AS valid_from
FROM hist h JOIN inst i ON h.change_ts <= i.as_of AND (h.n_ts IS NULL OR i.as_of < h.n_ts)
