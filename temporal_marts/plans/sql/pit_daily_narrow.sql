-- Full-copy PIT snapshot dated 2024-03-31, narrow layout.
SELECT unhex(md5(log_file_name)) AS dv_hashkey_hub_account, log_file_name,
       date_trunc('second', load_ltz) AS load_ltz, DATE '2024-03-31' AS snapshotdate
FROM game_logs
