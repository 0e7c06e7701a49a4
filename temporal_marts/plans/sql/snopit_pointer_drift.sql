-- Per stored date: SNOPIT mart rows and those pairing two different lines.
WITH a AS (SELECT unhex(md5(log_file_name)) AS hk, log_file_row_id AS r, date_trunc('second', load_ltz) AS s,
             row_number() OVER (PARTITION BY log_file_name ORDER BY date_trunc('second', load_ltz) ASC NULLS LAST, log_file_row_id ASC NULLS LAST) AS seq
           FROM game_logs WHERE log_file_name IS NOT NULL),
b AS (SELECT unhex(md5(log_file_name)) AS hk, log_file_row_id AS r, date_trunc('second', load_ltz) AS s,
             row_number() OVER (PARTITION BY log_file_name ORDER BY date_trunc('second', load_ltz) ASC NULLS LAST, log_file_row_id ASC NULLS LAST) AS seq
           FROM game_logs_copy WHERE log_file_name IS NOT NULL)
SELECT x.snapshotdate, CAST(count(*) AS BIGINT) AS mart_rows,
       CAST(count(*) FILTER (WHERE a.r IS DISTINCT FROM b.r OR a.s IS DISTINCT FROM b.s) AS BIGINT) AS drifted_rows
FROM snopit_snapshots x
JOIN a ON a.hk = x.dv_hashkey_hub_account AND a.seq = x.sequence_number
JOIN b ON b.hk = x.dv_hashkey_hub_account AND b.seq = x.sequence_number
GROUP BY x.snapshotdate
