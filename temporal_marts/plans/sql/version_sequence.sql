-- Per-file sequence numbers in version order (load second, then row id; NULLs last).
SELECT unhex(md5(log_file_name)) AS dv_hashkey_hub_account, log_file_name, log_file_row_id,
       date_trunc('second', load_ltz) AS load_ltz,
       CAST(row_number() OVER (PARTITION BY log_file_name
            ORDER BY date_trunc('second', load_ltz) ASC NULLS LAST, log_file_row_id ASC NULLS LAST) AS INTEGER) AS sequence_number
FROM game_logs
