-- Full-copy SNOPIT snapshot dated 2024-03-31, narrow layout.
SELECT unhex(md5(log_file_name)) AS dv_hashkey_hub_account,
       CAST(row_number() OVER (PARTITION BY log_file_name
            ORDER BY date_trunc('second', load_ltz) ASC NULLS LAST, log_file_row_id ASC NULLS LAST) AS INTEGER) AS sequence_number,
       log_file_name, date_trunc('second', load_ltz) AS load_ltz, DATE '2024-03-31' AS snapshotdate
FROM game_logs
