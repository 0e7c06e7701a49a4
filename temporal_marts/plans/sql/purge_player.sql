-- Rows per table and snapshot date, and those of versions in which the player has an event.
WITH erased AS (SELECT DISTINCT dv_hashkey_hub_account AS h, sequence_number AS s FROM numbered_events
                WHERE user_login = 'svc_loadtest_bot' AND dv_hashkey_hub_account IS NOT NULL),
held AS (
  SELECT 'numbered_lines' AS table_name, NULL::DATE AS snapshotdate, dv_hashkey_hub_account AS h, sequence_number AS s, FALSE AS own FROM numbered_lines
  UNION ALL SELECT 'numbered_events', NULL, dv_hashkey_hub_account, sequence_number, coalesce(user_login = 'svc_loadtest_bot', FALSE) FROM numbered_events
  UNION ALL SELECT 'numbered_snapshots', snapshotdate, dv_hashkey_hub_account, sequence_number, FALSE FROM numbered_snapshots)
SELECT table_name, snapshotdate, count(*) AS row_count,
       count(*) FILTER (own OR erased.h IS NOT NULL) AS removed_rows,
       count(DISTINCT CASE WHEN erased.h IS NOT NULL THEN hex(held.h) || ':' || held.s END) AS removed_versions
FROM held LEFT JOIN erased ON held.h = erased.h AND held.s = erased.s
GROUP BY table_name, snapshotdate
