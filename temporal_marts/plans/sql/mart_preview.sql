-- First ten PIT mart rows in a fixed order, NULLs last.
SELECT * FROM (
SELECT p.snapshotdate, p.dv_hashkey_hub_account, p.log_file_name, date_trunc('second', p.load_ltz) AS load_ltz,
       a.log_file_row_id, a.datetime_iso8601, a.ip_address, b.user_event, b.user_login
FROM pit_snapshots p
JOIN game_logs a ON a.log_file_name = p.log_file_name AND date_trunc('second', a.load_ltz) = date_trunc('second', p.load_ltz)
JOIN game_logs_copy b ON b.log_file_name = p.log_file_name AND date_trunc('second', b.load_ltz) = date_trunc('second', p.load_ltz))
ORDER BY snapshotdate NULLS LAST, log_file_name COLLATE "C" NULLS LAST, load_ltz NULLS LAST, log_file_row_id NULLS LAST,
         datetime_iso8601 NULLS LAST, ip_address COLLATE "C" NULLS LAST, user_event COLLATE "C" NULLS LAST, user_login COLLATE "C" NULLS LAST
LIMIT 10
