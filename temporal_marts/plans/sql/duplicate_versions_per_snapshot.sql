-- (hash key, load time) groups stored more than once within one date.
SELECT snapshotdate, dv_hashkey_hub_account, load_ltz, CAST(count(*) AS BIGINT) AS record_count
FROM pit_snapshots GROUP BY snapshotdate, dv_hashkey_hub_account, load_ltz HAVING count(*) > 1
ORDER BY record_count DESC
