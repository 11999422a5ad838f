-- Accepted fixed-width branch lines cut at widths 5, 30, 3, 8, 8 and 1.
WITH l AS (
  SELECT DISTINCT file_path, line_no, regexp_replace(line, '\r$', '') AS body
  FROM batch_lines WHERE file_path LIKE 'in/refdata/branch/%'
), v AS (
  SELECT CAST(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS business_day, file_path, line_no,
    length(body) AS n,
    nullif(trim(substr(body, 1, 5)), '') AS branch_code, nullif(trim(substr(body, 6, 30)), '') AS branch_name,
    nullif(trim(substr(body, 36, 3)), '') AS region_code, nullif(trim(substr(body, 39, 8)), '') AS c_open,
    nullif(trim(substr(body, 47, 8)), '') AS manager_ref, nullif(trim(substr(body, 55, 1)), '') AS status
  FROM l
), t AS (
  SELECT *, CASE WHEN regexp_full_match(c_open, '[0-9]{8}')
                 THEN TRY_CAST(substr(c_open, 1, 4) || '-' || substr(c_open, 5, 2) || '-' || substr(c_open, 7, 2) AS DATE) END AS opened_on
  FROM v
)
SELECT business_day, file_path, line_no, branch_code, branch_name, region_code, opened_on, manager_ref, status
FROM t
WHERE n = 55 AND branch_code IS NOT NULL AND status IS NOT NULL AND (c_open IS NULL OR opened_on IS NOT NULL)
