-- Per stored PIT date: rows, distinct keys, latest load time, refreshed at 2024-04-01 06:00 UTC.
SELECT 'pit_snapshots' AS table_name, snapshotdate, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT dv_hashkey_hub_account) AS BIGINT) AS entity_count, max(load_ltz) AS latest_load_ltz,
       TIMESTAMPTZ '2024-04-01 06:00:00+00' AS refreshed_at
FROM pit_snapshots WHERE snapshotdate IS NOT NULL GROUP BY snapshotdate
