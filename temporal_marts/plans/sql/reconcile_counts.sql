-- Row counts of the first satellite and the stored snapshot tables.
SELECT (SELECT CAST(count(*) AS BIGINT) FROM game_logs) AS source_count,
       (SELECT CAST(count(*) AS BIGINT) FROM pit_snapshots) AS pit_count,
       (SELECT CAST(count(*) AS BIGINT) FROM snopit_snapshots) AS snopit_count
