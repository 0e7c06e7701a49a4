-- The ten hash keys with most SNOPIT rows, ties by key bytes, NULL last.
SELECT dv_hashkey_hub_account, CAST(count(*) AS BIGINT) AS record_count,
       min(sequence_number) AS min_sequence, max(sequence_number) AS max_sequence
FROM snopit_snapshots GROUP BY dv_hashkey_hub_account
ORDER BY record_count DESC, dv_hashkey_hub_account ASC NULLS LAST LIMIT 10
