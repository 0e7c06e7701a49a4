-- A run starts where the previous snapshot date does not hold the pointer equally often.
WITH dates AS (SELECT snapshotdate, lag(snapshotdate) OVER (ORDER BY snapshotdate) AS previous
               FROM (SELECT DISTINCT snapshotdate FROM pit_snapshots WHERE snapshotdate IS NOT NULL)),
held AS (SELECT * EXCLUDE (snapshotdate), snapshotdate, count(*) AS copies FROM pit_snapshots GROUP BY ALL),
marked AS (
  SELECT held.*, CASE WHEN lag(snapshotdate) OVER w = dates.previous AND lag(copies) OVER w = copies THEN 0 ELSE 1 END AS starts
  FROM held JOIN dates USING (snapshotdate)
  WINDOW w AS (PARTITION BY dv_hashkey_hub_account, log_file_name, log_file_row_id, load_ltz, datetime_iso8601,
                            user_event, user_login, ip_address ORDER BY snapshotdate)),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY dv_hashkey_hub_account, log_file_name, log_file_row_id, load_ltz, datetime_iso8601,
                              user_event, user_login, ip_address ORDER BY snapshotdate) AS run
  FROM marked)
SELECT dv_hashkey_hub_account, log_file_name, log_file_row_id, load_ltz, datetime_iso8601, user_event, user_login, ip_address,
       copies, min(snapshotdate) AS first_snapshotdate, max(snapshotdate) AS last_snapshotdate
FROM runs
GROUP BY dv_hashkey_hub_account, log_file_name, log_file_row_id, load_ltz, datetime_iso8601, user_event, user_login, ip_address,
         copies, run
UNION ALL
SELECT dv_hashkey_hub_account, log_file_name, log_file_row_id, load_ltz, datetime_iso8601, user_event, user_login, ip_address,
       copies, NULL, NULL
FROM held WHERE snapshotdate IS NULL
