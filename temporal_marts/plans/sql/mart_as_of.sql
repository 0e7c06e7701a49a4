-- As-of mart for the stored snapshot dated 2024-03-03.
SELECT DATE '2024-03-03' AS as_of, p.dv_hashkey_hub_account, p.log_file_name,
       a.log_file_row_id, a.datetime_iso8601, a.ip_address, b.user_event, b.user_login
FROM pit_snapshots p
JOIN game_logs a ON a.log_file_name = p.log_file_name AND date_trunc('second', a.load_ltz) = date_trunc('second', p.load_ltz)
JOIN game_logs_copy b ON b.log_file_name = p.log_file_name AND date_trunc('second', b.load_ltz) = date_trunc('second', p.load_ltz)
WHERE p.snapshotdate = DATE '2024-03-03'
