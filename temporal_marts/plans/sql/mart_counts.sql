-- Row counts of the PIT mart and the SNOPIT mart.
WITH a AS (SELECT unhex(md5(log_file_name)) AS hk,
             row_number() OVER (PARTITION BY log_file_name ORDER BY date_trunc('second', load_ltz) ASC NULLS LAST, log_file_row_id ASC NULLS LAST) AS seq
           FROM game_logs WHERE log_file_name IS NOT NULL),
b AS (SELECT unhex(md5(log_file_name)) AS hk,
             row_number() OVER (PARTITION BY log_file_name ORDER BY date_trunc('second', load_ltz) ASC NULLS LAST, log_file_row_id ASC NULLS LAST) AS seq
           FROM game_logs_copy WHERE log_file_name IS NOT NULL)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM pit_snapshots p
          JOIN game_logs a ON a.log_file_name = p.log_file_name AND date_trunc('second', a.load_ltz) = date_trunc('second', p.load_ltz)
          JOIN game_logs_copy b ON b.log_file_name = p.log_file_name AND date_trunc('second', b.load_ltz) = date_trunc('second', p.load_ltz)) AS pit_mart_count,
       (SELECT CAST(count(*) AS BIGINT) FROM snopit_snapshots s
          JOIN a ON a.hk = s.dv_hashkey_hub_account AND a.seq = s.sequence_number
          JOIN b ON b.hk = s.dv_hashkey_hub_account AND b.seq = s.sequence_number) AS snopit_mart_count
