-- The as-of mart of every Sunday within 181 days from 2024-01-01; Sundays without a snapshot count 0.
WITH sundays AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2024-01-07', DATE '2024-06-30', INTERVAL 7 DAY) t(d)),
mart AS (
  SELECT p.snapshotdate, a.log_file_name, b.user_login, a.datetime_iso8601
  FROM pit_snapshots p
  JOIN game_logs a ON a.log_file_name = p.log_file_name AND date_trunc('second', a.load_ltz) = date_trunc('second', p.load_ltz)
  JOIN game_logs_copy b ON b.log_file_name = p.log_file_name AND date_trunc('second', b.load_ltz) = date_trunc('second', p.load_ltz))
SELECT as_of, CAST(count(m.log_file_name) AS BIGINT) AS row_count, CAST(count(DISTINCT m.log_file_name) AS BIGINT) AS file_count,
       CAST(count(DISTINCT m.user_login) AS BIGINT) AS login_count,
       min(m.datetime_iso8601) AS first_event, max(m.datetime_iso8601) AS last_event
FROM sundays LEFT JOIN mart m ON m.snapshotdate = as_of
GROUP BY as_of
