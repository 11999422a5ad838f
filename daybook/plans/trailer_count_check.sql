-- Header date, detail count and trailer count of every record-typed payment file.
WITH l AS (
  SELECT DISTINCT file_path, line_no, regexp_replace(line, '\r$', '') AS body
  FROM batch_lines WHERE file_path LIKE 'in/payments/posting/%'
), x AS (
  SELECT file_path, body, string_split(body, '|')[1] AS rt, string_split(body, '|')[2] AS f2 FROM l
)
SELECT file_path,
  max(CASE WHEN rt = 'H' AND regexp_full_match(f2, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN TRY_CAST(substr(f2, 7, 4) || '-' || substr(f2, 4, 2) || '-' || substr(f2, 1, 2) AS DATE) END) AS header_date,
  count(*) FILTER (WHERE body LIKE 'D|%') AS detail_lines,
  max(CASE WHEN rt = 'T' AND regexp_full_match(f2, '[0-9]{1,18}') THEN CAST(f2 AS BIGINT) END) AS trailer_count,
  CASE WHEN max(CASE WHEN rt = 'T' AND regexp_full_match(f2, '[0-9]{1,18}') THEN CAST(f2 AS BIGINT) END) IS NULL THEN 'NO_TRAILER'
       WHEN max(CASE WHEN rt = 'T' AND regexp_full_match(f2, '[0-9]{1,18}') THEN CAST(f2 AS BIGINT) END)
            = count(*) FILTER (WHERE body LIKE 'D|%') THEN 'OK' ELSE 'MISMATCH' END AS status
FROM x GROUP BY file_path
