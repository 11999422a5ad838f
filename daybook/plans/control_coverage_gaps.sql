-- Landed files without a control row, and control rows whose file never landed.
WITH paths AS (
  SELECT DISTINCT file_path FROM (SELECT file_path FROM cdc_lines UNION ALL SELECT file_path FROM batch_lines)
), files AS (
  SELECT file_path,
    TRY_CAST(regexp_extract(regexp_replace(regexp_replace(regexp_extract(file_path, '([^/]+)$', 1), '\.[^.]*$', ''),
                                            '_(resend|2)$', ''), '_([0-9]+)$', 1) AS BIGINT) AS extract_id,
    CAST(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS business_day,
    nullif(regexp_extract(regexp_extract(file_path, '([^/]+)$', 1), '^(.*?)_[0-9]{8}_', 1), '') AS src_name
  FROM paths
), ctl AS (
  SELECT extract_id, min({'d': business_day, 's': src_name}) AS c FROM control_totals GROUP BY 1
)
SELECT 'no_control' AS issue, f.extract_id, f.file_path, f.business_day, f.src_name
FROM files f WHERE f.extract_id IS NULL OR f.extract_id NOT IN (SELECT extract_id FROM ctl)
UNION ALL
SELECT 'no_file', c.extract_id, NULL, c.c.d, c.c.s
FROM ctl c WHERE c.extract_id NOT IN (SELECT extract_id FROM files WHERE extract_id IS NOT NULL)
