-- Stored PIT table after loading 2024-03-31: other dates unchanged plus a full copy dated that day.
SELECT * FROM pit_snapshots WHERE snapshotdate IS DISTINCT FROM DATE '2024-03-31'
UNION ALL
SELECT unhex(md5(log_file_name)), log_file_name, log_file_row_id, date_trunc('second', load_ltz),
       CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), DATE '2024-03-31'
FROM game_logs
