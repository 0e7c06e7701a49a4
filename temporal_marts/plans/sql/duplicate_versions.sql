-- (hash key, load time) groups stored more than once over all dates.
SELECT dv_hashkey_hub_account, load_ltz, CAST(count(*) AS BIGINT) AS record_count
FROM pit_snapshots GROUP BY dv_hashkey_hub_account, load_ltz HAVING count(*) > 1
ORDER BY record_count DESC
