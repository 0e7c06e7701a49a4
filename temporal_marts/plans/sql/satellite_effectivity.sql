-- Each first-satellite version with its validity interval.
WITH a AS (SELECT log_file_name, log_file_row_id, date_trunc('second', load_ltz) AS sec,
                  row_number() OVER (PARTITION BY log_file_name ORDER BY date_trunc('second', load_ltz), log_file_row_id ASC NULLS LAST) AS seq
           FROM game_logs WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL)
SELECT unhex(md5(log_file_name)) AS dv_hashkey_hub_account, log_file_name, log_file_row_id, CAST(seq AS INTEGER) AS sequence_number,
       sec AS valid_from, lead(sec) OVER (PARTITION BY log_file_name ORDER BY seq) AS valid_to
FROM a
