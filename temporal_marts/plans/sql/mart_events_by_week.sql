-- As-of mart of 2024-03-31 grouped by event week (Monday) and event type.
SELECT CAST(date_trunc('week', CAST(a.datetime_iso8601 AS DATE)) AS DATE) AS week_start, b.user_event,
       CAST(count(*) AS BIGINT) AS event_rows
FROM pit_snapshots p
JOIN game_logs a ON a.log_file_name = p.log_file_name AND date_trunc('second', a.load_ltz) = date_trunc('second', p.load_ltz)
JOIN game_logs_copy b ON b.log_file_name = p.log_file_name AND date_trunc('second', b.load_ltz) = date_trunc('second', p.load_ltz)
WHERE p.snapshotdate = DATE '2024-03-31'
GROUP BY 1, 2
