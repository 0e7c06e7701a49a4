-- The point-in-time table before and after the missed lines, by counting rows for every day; only moved pointers.
WITH days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY)),
missed AS (
  SELECT * FROM game_logs g WHERE log_file_name IS NOT NULL AND log_file_row_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM game_logs_copy c WHERE c.log_file_name = g.log_file_name AND c.log_file_row_id = g.log_file_row_id)),
rows AS (
  SELECT TRUE AS old, log_file_name, date_trunc('second', load_ltz) AS sec FROM game_logs_copy
  UNION ALL SELECT FALSE, log_file_name, date_trunc('second', load_ltz) FROM missed),
counted AS (
  SELECT d AS as_of, log_file_name,
         max(sec) FILTER (old) AS old_load_ltz, count(*) FILTER (old) AS n_old, max(sec) AS new_load_ltz, count(*) AS n_new
  FROM days JOIN rows ON DATE '1970-01-01' + CAST(floor(epoch(sec) / 86400) AS INTEGER) <= d
  WHERE log_file_name IS NOT NULL GROUP BY 1, 2)
SELECT as_of, unhex(md5(log_file_name)) AS dv_hashkey_hub_account, log_file_name, old_load_ltz,
       CAST(NULLIF(n_old, 0) AS INTEGER) AS old_sequence, new_load_ltz, CAST(n_new AS INTEGER) AS new_sequence
FROM counted WHERE n_new > n_old
