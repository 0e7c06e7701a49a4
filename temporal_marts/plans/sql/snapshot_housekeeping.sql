-- Every date of both snapshot tables: what it held, and whether it is kept (2024-03-25..2024-03-31 or an earlier month end).
SELECT table_name, snapshotdate, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT dv_hashkey_hub_account) AS BIGINT) AS entity_count, max(load_ltz) AS latest_load_ltz,
       COALESCE(snapshotdate BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
         OR (snapshotdate BETWEEN DATE '2024-01-01' AND DATE '2024-03-24' AND snapshotdate = last_day(snapshotdate)), FALSE) AS kept,
       TIMESTAMPTZ '2024-04-01 06:00:00+00' AS refreshed_at
FROM (SELECT 'pit_snapshots' AS table_name, snapshotdate, dv_hashkey_hub_account, load_ltz FROM pit_snapshots
      UNION ALL SELECT 'snopit_snapshots', snapshotdate, dv_hashkey_hub_account, load_ltz FROM snopit_snapshots)
GROUP BY table_name, snapshotdate
