-- PIT mart rows dated within the calendar, with calendar attributes.
SELECT p.snapshotdate, p.dv_hashkey_hub_account, p.log_file_name, date_trunc('second', p.load_ltz) AS load_ltz,
       a.log_file_row_id, a.datetime_iso8601, a.ip_address, b.user_event, b.user_login,
       CAST(year(p.snapshotdate) AS SMALLINT) AS year, CAST(month(p.snapshotdate) AS SMALLINT) AS month,
       strftime(p.snapshotdate, '%b') AS month_name, CAST(weekofyear(p.snapshotdate) AS SMALLINT) AS week_of_year,
       strftime(p.snapshotdate, '%a') AS day_name,
       CAST(CASE WHEN p.snapshotdate = last_day(p.snapshotdate) THEN 1 ELSE 0 END AS SMALLINT) AS month_lastday,
       CAST(CASE WHEN dayofweek(p.snapshotdate) = 0 THEN 1 ELSE 0 END AS SMALLINT) AS week_lastday
FROM pit_snapshots p
JOIN game_logs a ON a.log_file_name = p.log_file_name AND date_trunc('second', a.load_ltz) = date_trunc('second', p.load_ltz)
JOIN game_logs_copy b ON b.log_file_name = p.log_file_name AND date_trunc('second', b.load_ltz) = date_trunc('second', p.load_ltz)
WHERE p.snapshotdate BETWEEN DATE '2024-01-01' AND DATE '2024-01-01' + 180
