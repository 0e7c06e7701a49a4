-- Stored PIT history of the smallest hash key, in load order.
SELECT dv_hashkey_hub_account, log_file_name, load_ltz, snapshotdate FROM pit_snapshots
WHERE dv_hashkey_hub_account = (SELECT min(dv_hashkey_hub_account) FROM pit_snapshots)
ORDER BY load_ltz ASC NULLS LAST, snapshotdate ASC NULLS LAST
