-- Per landed file: data lines, rejected lines, reject rate and most common reject reason.
WITH lines AS (
  SELECT DISTINCT file_path, line_no, line FROM cdc_lines
  UNION SELECT DISTINCT file_path, line_no, line FROM batch_lines
), l AS (
  SELECT split_part(file_path, '/', 3) AS table_name,
         CAST(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS business_day,
         file_path, line_no, line, regexp_replace(line, '\r$', '') AS body
  FROM lines
), pdays AS (
  SELECT conf_day, len(string_split(regexp_replace(prop_value, '\^+$', ''), '^')) AS n_cols
  FROM table_props WHERE prop_name = 'feed.table.party.col_schema'
), acc AS (
  SELECT table_name, business_day, file_path, line_no, line, len(f) AS n, nullif(f[1], '') AS r_change_seq, nullif(f[2], '') AS r_op_type, nullif(f[3], '') AS r_change_ts, nullif(f[4], '') AS r_acct_id, nullif(f[5], '') AS r_party_id, nullif(f[6], '') AS r_branch_code, nullif(f[7], '') AS r_product, nullif(f[8], '') AS r_currency, nullif(f[9], '') AS r_balance, nullif(f[10], '') AS r_status, nullif(f[11], '') AS r_opened_on, nullif(f[12], '') AS r_remarks
  FROM (SELECT *, string_split(body, '|') AS f FROM l WHERE table_name = 'account')
), par AS (
  SELECT table_name, business_day, file_path, line_no, line, len(f) AS n, d.n_cols, nullif(f[1], '') AS r_change_seq, nullif(f[2], '') AS r_op_type, nullif(f[3], '') AS r_change_ts, nullif(f[4], '') AS r_party_id, nullif(f[5], '') AS r_full_name, nullif(f[6], '') AS r_birth_date, nullif(f[7], '') AS r_email, nullif(f[8], '') AS r_tax_ref, nullif(f[9], '') AS r_segment, nullif(f[10], '') AS r_del_flag, nullif(f[11], '') AS r_risk_band
  FROM (SELECT *, string_split(body, '|') AS f FROM l WHERE table_name = 'party') x JOIN pdays d ON d.conf_day = x.business_day
), pos AS (
  SELECT table_name, business_day, file_path, line_no, line, string_split(body, '|')[1] AS rt,
         len(string_split(substr(body, 3), '|')) AS n, nullif(string_split(substr(body, 3), '|')[1], '') AS r_posting_id, nullif(string_split(substr(body, 3), '|')[2], '') AS r_acct_id, nullif(string_split(substr(body, 3), '|')[3], '') AS r_value_date, nullif(string_split(substr(body, 3), '|')[4], '') AS r_posted_at, nullif(string_split(substr(body, 3), '|')[5], '') AS r_amount, nullif(string_split(substr(body, 3), '|')[6], '') AS r_currency, nullif(string_split(substr(body, 3), '|')[7], '') AS r_channel, nullif(string_split(substr(body, 3), '|')[8], '') AS r_narrative
  FROM l WHERE table_name = 'posting'
), br AS (
  SELECT table_name, business_day, file_path, line_no, line, length(body) AS n, nullif(trim(substr(body, 1, 5)), '') AS r_branch_code, nullif(trim(substr(body, 6, 30)), '') AS r_branch_name, nullif(trim(substr(body, 36, 3)), '') AS r_region_code, nullif(trim(substr(body, 39, 8)), '') AS r_opened_on, nullif(trim(substr(body, 47, 8)), '') AS r_manager_ref, nullif(trim(substr(body, 55, 1)), '') AS r_status
  FROM l WHERE table_name = 'branch'
), checked AS (
  SELECT table_name, business_day, file_path, line_no, line,
    CASE WHEN n <> 12 THEN ['field_count'] ELSE list_sort(list_filter([CASE WHEN r_change_seq IS NULL THEN 'change_seq:null' END,
      CASE WHEN r_change_seq IS NOT NULL AND NOT (regexp_full_match(r_change_seq, '-?[0-9]{1,19}') AND TRY_CAST(r_change_seq AS BIGINT) IS NOT NULL) THEN 'change_seq:type' END,
      CASE WHEN r_op_type IS NULL THEN 'op_type:null' END,
      CASE WHEN r_op_type IS NOT NULL AND length(r_op_type) > 1 THEN 'op_type:length' END,
      CASE WHEN r_change_ts IS NULL THEN 'change_ts:null' END,
      CASE WHEN r_change_ts IS NOT NULL AND NOT (regexp_full_match(r_change_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}') AND try_strptime(r_change_ts, '%Y-%m-%d %H:%M:%S.%f') IS NOT NULL) THEN 'change_ts:type' END,
      CASE WHEN r_acct_id IS NULL THEN 'acct_id:null' END,
      CASE WHEN r_acct_id IS NOT NULL AND NOT (regexp_full_match(r_acct_id, '-?[0-9]{1,19}') AND TRY_CAST(r_acct_id AS BIGINT) IS NOT NULL) THEN 'acct_id:type' END,
      CASE WHEN r_party_id IS NOT NULL AND NOT (regexp_full_match(r_party_id, '-?[0-9]{1,19}') AND TRY_CAST(r_party_id AS BIGINT) IS NOT NULL) THEN 'party_id:type' END,
      CASE WHEN r_branch_code IS NOT NULL AND length(r_branch_code) > 5 THEN 'branch_code:length' END,
      CASE WHEN r_product IS NOT NULL AND length(r_product) > 12 THEN 'product:length' END,
      CASE WHEN r_currency IS NOT NULL AND length(r_currency) > 3 THEN 'currency:length' END,
      CASE WHEN r_balance IS NOT NULL AND NOT (regexp_full_match(r_balance, '-?[0-9]+(\.[0-9]{1,2})?') AND length(regexp_replace(r_balance, '[^0-9]', '', 'g')) <= 18 AND TRY_CAST(r_balance AS DECIMAL(18,2)) IS NOT NULL) THEN 'balance:type' END,
      CASE WHEN r_status IS NOT NULL AND length(r_status) > 10 THEN 'status:length' END,
      CASE WHEN r_opened_on IS NOT NULL AND NOT (regexp_full_match(r_opened_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(r_opened_on AS DATE) IS NOT NULL) THEN 'opened_on:type' END,
      CASE WHEN r_remarks IS NOT NULL AND length(r_remarks) > 200 THEN 'remarks:length' END,
      CASE WHEN r_op_type IS NOT NULL AND r_op_type NOT IN ('I', 'B', 'A', 'D') THEN 'op_type:code' END], lambda x: x IS NOT NULL)) END AS reasons
  FROM acc
  UNION ALL
  SELECT table_name, business_day, file_path, line_no, line,
    CASE WHEN n <> n_cols THEN ['field_count'] WHEN n_cols = 11 THEN list_sort(list_filter([CASE WHEN r_change_seq IS NULL THEN 'change_seq:null' END,
      CASE WHEN r_change_seq IS NOT NULL AND NOT (regexp_full_match(r_change_seq, '-?[0-9]{1,19}') AND TRY_CAST(r_change_seq AS BIGINT) IS NOT NULL) THEN 'change_seq:type' END,
      CASE WHEN r_op_type IS NULL THEN 'op_type:null' END,
      CASE WHEN r_op_type IS NOT NULL AND length(r_op_type) > 3 THEN 'op_type:length' END,
      CASE WHEN r_change_ts IS NULL THEN 'change_ts:null' END,
      CASE WHEN r_change_ts IS NOT NULL AND NOT (regexp_full_match(r_change_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}') AND try_strptime(r_change_ts, '%Y-%m-%d %H:%M:%S.%f') IS NOT NULL) THEN 'change_ts:type' END,
      CASE WHEN r_party_id IS NULL THEN 'party_id:null' END,
      CASE WHEN r_party_id IS NOT NULL AND NOT (regexp_full_match(r_party_id, '-?[0-9]{1,19}') AND TRY_CAST(r_party_id AS BIGINT) IS NOT NULL) THEN 'party_id:type' END,
      CASE WHEN r_full_name IS NOT NULL AND length(r_full_name) > 80 THEN 'full_name:length' END,
      CASE WHEN r_birth_date IS NOT NULL AND NOT (regexp_full_match(r_birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(r_birth_date AS DATE) IS NOT NULL) THEN 'birth_date:type' END,
      CASE WHEN r_email IS NOT NULL AND length(r_email) > 120 THEN 'email:length' END,
      CASE WHEN r_tax_ref IS NOT NULL AND length(r_tax_ref) > 20 THEN 'tax_ref:length' END,
      CASE WHEN r_segment IS NOT NULL AND length(r_segment) > 10 THEN 'segment:length' END,
      CASE WHEN r_del_flag IS NOT NULL AND length(r_del_flag) > 1 THEN 'del_flag:length' END,
      CASE WHEN r_risk_band IS NOT NULL AND length(r_risk_band) > 2 THEN 'risk_band:length' END,
      CASE WHEN r_op_type IS NOT NULL AND r_op_type NOT IN ('INS', 'UPB', 'UPA') THEN 'op_type:code' END], lambda x: x IS NOT NULL)) ELSE list_sort(list_filter([CASE WHEN r_change_seq IS NULL THEN 'change_seq:null' END,
      CASE WHEN r_change_seq IS NOT NULL AND NOT (regexp_full_match(r_change_seq, '-?[0-9]{1,19}') AND TRY_CAST(r_change_seq AS BIGINT) IS NOT NULL) THEN 'change_seq:type' END,
      CASE WHEN r_op_type IS NULL THEN 'op_type:null' END,
      CASE WHEN r_op_type IS NOT NULL AND length(r_op_type) > 3 THEN 'op_type:length' END,
      CASE WHEN r_change_ts IS NULL THEN 'change_ts:null' END,
      CASE WHEN r_change_ts IS NOT NULL AND NOT (regexp_full_match(r_change_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}') AND try_strptime(r_change_ts, '%Y-%m-%d %H:%M:%S.%f') IS NOT NULL) THEN 'change_ts:type' END,
      CASE WHEN r_party_id IS NULL THEN 'party_id:null' END,
      CASE WHEN r_party_id IS NOT NULL AND NOT (regexp_full_match(r_party_id, '-?[0-9]{1,19}') AND TRY_CAST(r_party_id AS BIGINT) IS NOT NULL) THEN 'party_id:type' END,
      CASE WHEN r_full_name IS NOT NULL AND length(r_full_name) > 80 THEN 'full_name:length' END,
      CASE WHEN r_birth_date IS NOT NULL AND NOT (regexp_full_match(r_birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(r_birth_date AS DATE) IS NOT NULL) THEN 'birth_date:type' END,
      CASE WHEN r_email IS NOT NULL AND length(r_email) > 120 THEN 'email:length' END,
      CASE WHEN r_tax_ref IS NOT NULL AND length(r_tax_ref) > 20 THEN 'tax_ref:length' END,
      CASE WHEN r_segment IS NOT NULL AND length(r_segment) > 10 THEN 'segment:length' END,
      CASE WHEN r_del_flag IS NOT NULL AND length(r_del_flag) > 1 THEN 'del_flag:length' END,
      CASE WHEN r_op_type IS NOT NULL AND r_op_type NOT IN ('INS', 'UPB', 'UPA') THEN 'op_type:code' END], lambda x: x IS NOT NULL)) END
  FROM par
  UNION ALL
  SELECT table_name, business_day, file_path, line_no, line,
    CASE WHEN rt NOT IN ('H', 'D', 'T') OR rt IS NULL THEN ['record_type'] WHEN n <> 8 THEN ['field_count'] ELSE list_sort(list_filter([CASE WHEN r_posting_id IS NULL THEN 'posting_id:null' END,
      CASE WHEN r_posting_id IS NOT NULL AND NOT (regexp_full_match(r_posting_id, '-?[0-9]{1,19}') AND TRY_CAST(r_posting_id AS BIGINT) IS NOT NULL) THEN 'posting_id:type' END,
      CASE WHEN r_acct_id IS NULL THEN 'acct_id:null' END,
      CASE WHEN r_acct_id IS NOT NULL AND NOT (regexp_full_match(r_acct_id, '-?[0-9]{1,19}') AND TRY_CAST(r_acct_id AS BIGINT) IS NOT NULL) THEN 'acct_id:type' END,
      CASE WHEN r_value_date IS NOT NULL AND NOT (regexp_full_match(r_value_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND TRY_CAST(substr(r_value_date, 7, 4) || '-' || substr(r_value_date, 4, 2) || '-' || substr(r_value_date, 1, 2) AS DATE) IS NOT NULL) THEN 'value_date:type' END,
      CASE WHEN r_posted_at IS NOT NULL AND NOT (regexp_full_match(r_posted_at, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(r_posted_at, '%d/%m/%Y %H:%M:%S') IS NOT NULL) THEN 'posted_at:type' END,
      CASE WHEN r_amount IS NULL THEN 'amount:null' END,
      CASE WHEN r_amount IS NOT NULL AND NOT (regexp_full_match(r_amount, '-?[0-9]+(\.[0-9]{1,2})?') AND length(regexp_replace(r_amount, '[^0-9]', '', 'g')) <= 18 AND TRY_CAST(r_amount AS DECIMAL(18,2)) IS NOT NULL) THEN 'amount:type' END,
      CASE WHEN r_currency IS NOT NULL AND length(r_currency) > 3 THEN 'currency:length' END,
      CASE WHEN r_channel IS NULL THEN 'channel:null' END,
      CASE WHEN r_channel IS NOT NULL AND length(r_channel) > 10 THEN 'channel:length' END,
      CASE WHEN r_narrative IS NOT NULL AND length(r_narrative) > 140 THEN 'narrative:length' END], lambda x: x IS NOT NULL)) END
  FROM pos WHERE rt IS NULL OR rt NOT IN ('H', 'T')
  UNION ALL
  SELECT table_name, business_day, file_path, line_no, line, CASE WHEN n <> 55 THEN ['line_length'] ELSE list_sort(list_filter([CASE WHEN r_branch_code IS NULL THEN 'branch_code:null' END,
      CASE WHEN r_branch_code IS NOT NULL AND length(r_branch_code) > 5 THEN 'branch_code:length' END,
      CASE WHEN r_branch_name IS NOT NULL AND length(r_branch_name) > 30 THEN 'branch_name:length' END,
      CASE WHEN r_region_code IS NOT NULL AND length(r_region_code) > 3 THEN 'region_code:length' END,
      CASE WHEN r_opened_on IS NOT NULL AND NOT (regexp_full_match(r_opened_on, '[0-9]{8}') AND TRY_CAST(substr(r_opened_on, 1, 4) || '-' || substr(r_opened_on, 5, 2) || '-' || substr(r_opened_on, 7, 2) AS DATE) IS NOT NULL) THEN 'opened_on:type' END,
      CASE WHEN r_manager_ref IS NOT NULL AND length(r_manager_ref) > 8 THEN 'manager_ref:length' END,
      CASE WHEN r_status IS NULL THEN 'status:null' END,
      CASE WHEN r_status IS NOT NULL AND length(r_status) > 1 THEN 'status:length' END], lambda x: x IS NOT NULL)) END
  FROM br
),
rej AS (SELECT table_name, business_day, file_path, line_no, line AS raw_line, reasons FROM checked WHERE len(reasons) > 0),
data AS (
  SELECT file_path, any_value(table_name) AS table_name, any_value(business_day) AS business_day,
         count(*) FILTER (WHERE table_name <> 'posting' OR body LIKE 'D|%') AS lines
  FROM l GROUP BY file_path
),
rc AS (SELECT file_path, count(*) AS rejected FROM rej GROUP BY 1),
rr AS (
  SELECT file_path, arg_min(reason, (-c, reason)) AS top_reason FROM (
    SELECT file_path, unnest(reasons) AS reason FROM rej) x
  JOIN (SELECT file_path, reason, count(*) AS c FROM (SELECT file_path, unnest(reasons) AS reason FROM rej) GROUP BY ALL) y
  USING (file_path, reason) GROUP BY 1
)
SELECT d.file_path, d.table_name, d.business_day, d.lines, coalesce(rc.rejected, 0) AS rejected,
  CASE WHEN d.lines > 0 THEN coalesce(rc.rejected, 0) / d.lines END AS reject_rate, rr.top_reason
FROM data d LEFT JOIN rc USING (file_path) LEFT JOIN rr USING (file_path)
