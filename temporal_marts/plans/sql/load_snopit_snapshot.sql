-- Stored SNOPIT table after loading 2024-03-31: other dates unchanged plus a numbered full copy.
SELECT * FROM snopit_snapshots WHERE snapshotdate IS DISTINCT FROM DATE '2024-03-31'
UNION ALL
SELECT unhex(md5(log_file_name)),
       CAST(row_number() OVER (PARTITION BY log_file_name ORDER BY date_trunc('second', load_ltz) ASC NULLS LAST, log_file_row_id ASC NULLS LAST) AS INTEGER),
       log_file_name, log_file_row_id, date_trunc('second', load_ltz),
       CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), DATE '2024-03-31'
FROM game_logs
