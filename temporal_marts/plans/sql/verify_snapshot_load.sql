-- Row counts of the ten post-load checks.
SELECT 'calendar_profile' AS check_name, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'pit_profile', 1
UNION ALL SELECT 'snopit_profile', 1
UNION ALL SELECT 'sequence_distribution', least(10, (SELECT count(DISTINCT COALESCE(hex(dv_hashkey_hub_account), '-')) FROM snopit_snapshots))
UNION ALL SELECT 'reconcile_counts', 1
UNION ALL SELECT 'pit_entity_history', (SELECT count(*) FROM pit_snapshots WHERE dv_hashkey_hub_account = (SELECT min(dv_hashkey_hub_account) FROM pit_snapshots))
UNION ALL SELECT 'snopit_entity_history', (SELECT count(*) FROM snopit_snapshots WHERE dv_hashkey_hub_account = (SELECT min(dv_hashkey_hub_account) FROM snopit_snapshots))
UNION ALL SELECT 'mart_counts', 1
UNION ALL SELECT 'duplicate_versions', (SELECT count(*) FROM (SELECT 1 FROM pit_snapshots GROUP BY dv_hashkey_hub_account, load_ltz HAVING count(*) > 1))
UNION ALL SELECT 'sequence_gaps', (SELECT count(*) FROM (
    SELECT sequence_number - lag(sequence_number) OVER (PARTITION BY dv_hashkey_hub_account ORDER BY sequence_number) AS d
    FROM snopit_snapshots WHERE sequence_number IS NOT NULL) WHERE d > 1)
