-- Rows, distinct hash keys, sequence range and date range of the stored SNOPIT table.
SELECT CAST(count(*) AS BIGINT) AS snopit_record_count, CAST(count(DISTINCT dv_hashkey_hub_account) AS BIGINT) AS snopit_entity_count,
       min(sequence_number) AS min_sequence, max(sequence_number) AS max_sequence,
       min(snapshotdate) AS snopit_snapshot_date, max(snapshotdate) AS snopit_latest_date
FROM snopit_snapshots
