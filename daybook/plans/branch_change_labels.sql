-- Every branch key of each accepted dump labelled against the previous day image.
WITH br_l AS (
  SELECT DISTINCT file_path, line_no, regexp_replace(line, '\r$', '') AS body
  FROM batch_lines WHERE file_path LIKE 'in/refdata/branch/%'
), br_v AS (
  SELECT CAST(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS business_day, file_path, line_no,
    length(body) AS n,
    nullif(trim(substr(body, 1, 5)), '') AS branch_code, nullif(trim(substr(body, 6, 30)), '') AS branch_name,
    nullif(trim(substr(body, 36, 3)), '') AS region_code, nullif(trim(substr(body, 39, 8)), '') AS c_open,
    nullif(trim(substr(body, 47, 8)), '') AS manager_ref, nullif(trim(substr(body, 55, 1)), '') AS status
  FROM br_l
), br_t AS (
  SELECT *, CASE WHEN regexp_full_match(c_open, '[0-9]{8}')
                 THEN TRY_CAST(substr(c_open, 1, 4) || '-' || substr(c_open, 5, 2) || '-' || substr(c_open, 7, 2) AS DATE) END AS opened_on
  FROM br_v
),
dump AS (
SELECT business_day, file_path, line_no, branch_code, branch_name, region_code, opened_on, manager_ref, status
FROM br_t
WHERE n = 55 AND branch_code IS NOT NULL AND status IS NOT NULL AND (c_open IS NULL OR opened_on IS NOT NULL)

),
dups AS (
  SELECT business_day, branch_code, count(*) AS occurrences,
         count(DISTINCT (branch_name, region_code, opened_on, manager_ref, status)) AS distinct_rows
  FROM dump GROUP BY 1, 2 HAVING count(*) > 1
),
span AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT CAST(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS d
    FROM batch_lines WHERE file_path LIKE 'in/refdata/branch/%')
),
days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span
),
ok_days AS (
  SELECT d FROM days WHERE d IN (SELECT business_day FROM dump) AND d NOT IN (SELECT business_day FROM dups)
),
src AS (
  SELECT d, (SELECT max(o.d) FROM ok_days o WHERE o.d <= days.d) AS src_day FROM days
),
img0 AS (
  SELECT s.d AS ods, x.branch_code, x.branch_name, x.region_code, x.opened_on, x.manager_ref, x.status
  FROM src s JOIN dump x ON x.business_day = s.src_day
),
isl AS (
  SELECT *, CASE WHEN lag(ods) OVER w IS NULL OR lag(ods) OVER w <> ods - INTERVAL 1 DAY
                  OR (lag(branch_name) OVER w, lag(region_code) OVER w, lag(opened_on) OVER w, lag(manager_ref) OVER w,
                      lag(status) OVER w) IS DISTINCT FROM (branch_name, region_code, opened_on, manager_ref, status)
             THEN 1 ELSE 0 END AS new_run
  FROM img0 WINDOW w AS (PARTITION BY branch_code ORDER BY ods)
),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY branch_code ORDER BY ods ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM isl
),
img AS (
  SELECT ods, branch_code, branch_name, region_code, opened_on, manager_ref, status,
         CAST(min(ods) OVER (PARTITION BY branch_code, run_no) AS TIMESTAMP) + INTERVAL '23:59:59.999999' AS valid_from
  FROM runs
),
newd AS (SELECT * FROM dump WHERE business_day IN (SELECT d FROM ok_days)),
prevd AS (
  SELECT CAST(ods + INTERVAL 1 DAY AS DATE) AS business_day, branch_code, branch_name, region_code, opened_on,
         manager_ref, status, valid_from
  FROM img WHERE CAST(ods + INTERVAL 1 DAY AS DATE) IN (SELECT d FROM ok_days)
),
lab AS (
  SELECT coalesce(n.business_day, p.business_day) AS business_day, coalesce(n.branch_code, p.branch_code) AS branch_code,
    CASE WHEN p.branch_code IS NULL THEN 'inserted' WHEN n.branch_code IS NULL THEN 'deleted'
         WHEN (n.branch_name, n.region_code, n.opened_on, n.manager_ref, n.status)
              IS NOT DISTINCT FROM (p.branch_name, p.region_code, p.opened_on, p.manager_ref, p.status) THEN 'unchanged'
         ELSE 'updated' END AS change,
    n.region_code AS new_region, p.branch_name AS old_name, p.region_code AS old_region, p.opened_on AS old_opened,
    p.manager_ref AS old_manager, p.status AS old_status, p.valid_from AS old_valid_from
  FROM newd n FULL OUTER JOIN prevd p ON n.business_day = p.business_day AND n.branch_code = p.branch_code
)
SELECT business_day, branch_code, change FROM lab
