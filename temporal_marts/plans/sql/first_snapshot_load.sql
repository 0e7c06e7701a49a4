-- What the two stored tables hold after a first full-copy load of 2024-03-31.
WITH n AS (SELECT log_file_name, row_number() OVER (PARTITION BY log_file_name) AS seq FROM game_logs)
SELECT 'pit_gamelogs_daily' AS table_name, count(*) AS record_count, count(DISTINCT log_file_name) AS distinct_entities,
       CASE WHEN count(*) > 0 THEN DATE '2024-03-31' END AS snapshot_date,
       CAST(NULL AS INTEGER) AS min_sequence, CAST(NULL AS INTEGER) AS max_sequence
FROM n
UNION ALL
SELECT 'snopit_gamelogs_daily', count(*), count(DISTINCT log_file_name), CASE WHEN count(*) > 0 THEN DATE '2024-03-31' END,
       CAST(min(seq) AS INTEGER), CAST(max(seq) AS INTEGER)
FROM n
