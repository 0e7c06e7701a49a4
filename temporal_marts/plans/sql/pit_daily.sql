-- Full-copy PIT snapshot dated 2024-03-31, wide layout.
SELECT unhex(md5(log_file_name)) AS dv_hashkey_hub_account, log_file_name, log_file_row_id,
       date_trunc('second', load_ltz) AS load_ltz,
       CAST(NULL AS TIMESTAMP) AS datetime_iso8601, CAST(NULL AS VARCHAR) AS user_event,
       CAST(NULL AS VARCHAR) AS user_login, CAST(NULL AS VARCHAR) AS ip_address,
       DATE '2024-03-31' AS snapshotdate
FROM game_logs
