-- SNOPIT mart: stored (hash key, number) against satellites numbered when read.
WITH a AS (
  SELECT unhex(md5(log_file_name)) AS hk, log_file_row_id, datetime_iso8601, ip_address,
         row_number() OVER (PARTITION BY log_file_name ORDER BY date_trunc('second', load_ltz) ASC NULLS LAST, log_file_row_id ASC NULLS LAST) AS seq
  FROM game_logs WHERE log_file_name IS NOT NULL),
b AS (
  SELECT unhex(md5(log_file_name)) AS hk, user_event, user_login,
         row_number() OVER (PARTITION BY log_file_name ORDER BY date_trunc('second', load_ltz) ASC NULLS LAST, log_file_row_id ASC NULLS LAST) AS seq
  FROM game_logs_copy WHERE log_file_name IS NOT NULL)
SELECT s.snapshotdate, s.dv_hashkey_hub_account, s.log_file_name, s.sequence_number,
       a.log_file_row_id, a.datetime_iso8601, a.ip_address, b.user_event, b.user_login
FROM snopit_snapshots s
JOIN a ON a.hk = s.dv_hashkey_hub_account AND a.seq = s.sequence_number
JOIN b ON b.hk = s.dv_hashkey_hub_account AND b.seq = s.sequence_number
