-- Landed files whose content repeats an earlier landed file.
WITH lines AS (
  SELECT DISTINCT file_path, line_no, landed_at, line FROM cdc_lines
  UNION SELECT DISTINCT file_path, line_no, landed_at, line FROM batch_lines
), files AS (
  SELECT file_path, list(line ORDER BY line_no) AS content, list(line_no ORDER BY line_no) AS nos, count(*) AS lines,
         min(landed_at) AS landed_at
  FROM lines GROUP BY file_path
), ranked AS (
  SELECT *, first_value(file_path) OVER (PARTITION BY content, nos ORDER BY landed_at, file_path) AS original_path
  FROM files
)
SELECT file_path, original_path, lines FROM ranked WHERE file_path <> original_path
