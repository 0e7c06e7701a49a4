-- What had been logged by 2024-03-15, from the satellites alone.
WITH a AS (SELECT * FROM game_logs WHERE load_ltz IS NOT NULL AND epoch(load_ltz) < epoch(TIMESTAMPTZ '2024-03-16 00:00:00+00')),
b AS (SELECT * FROM game_logs_copy WHERE load_ltz IS NOT NULL AND epoch(load_ltz) < epoch(TIMESTAMPTZ '2024-03-16 00:00:00+00'))
SELECT DATE '2024-03-15' AS as_of, unhex(md5(p.log_file_name)) AS dv_hashkey_hub_account, p.log_file_name,
       a2.log_file_row_id, a2.datetime_iso8601, a2.ip_address, b.user_event, b.user_login
FROM a p
JOIN a a2 ON a2.log_file_name = p.log_file_name AND date_trunc('second', a2.load_ltz) = date_trunc('second', p.load_ltz)
JOIN b ON b.log_file_name = p.log_file_name AND date_trunc('second', b.load_ltz) = date_trunc('second', p.load_ltz)
