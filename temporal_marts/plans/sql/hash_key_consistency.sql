-- Per table and date: rows, NULL names, and stored keys that are not the MD5 of the stored name.
SELECT 'pit_snapshots' AS table_name, snapshotdate, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE log_file_name IS NULL) AS BIGINT) AS null_key_count,
       CAST(count(*) FILTER (WHERE log_file_name IS NOT NULL AND (dv_hashkey_hub_account IS NULL OR dv_hashkey_hub_account <> unhex(md5(log_file_name)))) AS BIGINT) AS mismatch_count
FROM pit_snapshots WHERE snapshotdate IS NOT NULL GROUP BY snapshotdate
UNION ALL
SELECT 'snopit_snapshots', snapshotdate, CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE log_file_name IS NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE log_file_name IS NOT NULL AND (dv_hashkey_hub_account IS NULL OR dv_hashkey_hub_account <> unhex(md5(log_file_name)))) AS BIGINT)
FROM snopit_snapshots WHERE snapshotdate IS NOT NULL GROUP BY snapshotdate
