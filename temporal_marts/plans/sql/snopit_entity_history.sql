-- Stored SNOPIT history of the smallest hash key, in sequence order.
SELECT dv_hashkey_hub_account, log_file_name, sequence_number, load_ltz, snapshotdate FROM snopit_snapshots
WHERE dv_hashkey_hub_account = (SELECT min(dv_hashkey_hub_account) FROM snopit_snapshots)
ORDER BY sequence_number ASC NULLS LAST, snapshotdate ASC NULLS LAST
