-- True PIT rows for every day from 2024-01-01 to 2024-03-31, as a range join of days and satellite rows.
WITH days AS (
  SELECT d FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY)) WHERE TRUE),
s AS (
  SELECT 1 AS sat, log_file_name AS n, date_trunc('second', load_ltz) AS sec,
         DATE '1970-01-01' + CAST(floor(epoch(load_ltz) / 86400) AS INTEGER) AS ld
  FROM game_logs WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL
  UNION ALL
  SELECT 2, log_file_name, date_trunc('second', load_ltz),
         DATE '1970-01-01' + CAST(floor(epoch(load_ltz) / 86400) AS INTEGER)
  FROM game_logs_copy WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL)
SELECT days.d AS as_of, unhex(md5(s.n)) AS dv_hashkey_hub_account, s.n AS log_file_name,
       max(CASE WHEN sat = 1 THEN sec END) AS s1_load_ltz,
       CAST(NULLIF(count(CASE WHEN sat = 1 THEN 1 END), 0) AS INTEGER) AS s1_sequence,
       max(CASE WHEN sat = 2 THEN sec END) AS s2_load_ltz,
       CAST(NULLIF(count(CASE WHEN sat = 2 THEN 1 END), 0) AS INTEGER) AS s2_sequence
FROM days JOIN s ON s.ld <= days.d
GROUP BY 1, 2, 3
