-- Sunday PIT snapshots 2024-01-07..2024-03-31, each the full copy loaded by that day's end.
WITH days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-01-07', DATE '2024-04-01', INTERVAL 7 DAY)),
src AS (SELECT *, DATE '1970-01-01' + CAST(floor(epoch(load_ltz) / 86400) AS INTEGER) AS ld FROM game_logs WHERE load_ltz IS NOT NULL)
SELECT unhex(md5(log_file_name)) AS dv_hashkey_hub_account, log_file_name, log_file_row_id,
       date_trunc('second', load_ltz) AS load_ltz, days.d AS snapshotdate
FROM src JOIN days ON src.ld <= days.d
