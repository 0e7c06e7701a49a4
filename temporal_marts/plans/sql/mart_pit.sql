-- PIT mart: pointer x first satellite x second satellite on (file, load second).
SELECT p.snapshotdate, p.dv_hashkey_hub_account, p.log_file_name, date_trunc('second', p.load_ltz) AS load_ltz,
       a.log_file_row_id, a.datetime_iso8601, a.ip_address, b.user_event, b.user_login
FROM pit_snapshots p
JOIN game_logs a ON a.log_file_name = p.log_file_name AND date_trunc('second', a.load_ltz) = date_trunc('second', p.load_ltz)
JOIN game_logs_copy b ON b.log_file_name = p.log_file_name AND date_trunc('second', b.load_ltz) = date_trunc('second', p.load_ltz)
