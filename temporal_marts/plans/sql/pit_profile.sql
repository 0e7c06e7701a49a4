-- Rows, distinct hash keys and snapshot date range of the stored PIT table.
SELECT CAST(count(*) AS BIGINT) AS pit_record_count, CAST(count(DISTINCT dv_hashkey_hub_account) AS BIGINT) AS pit_entity_count,
       min(snapshotdate) AS pit_snapshot_date, max(snapshotdate) AS pit_latest_date
FROM pit_snapshots
