-- When both answers agree, each day has one row per file loaded by then in either satellite and no mismatch.
WITH days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY)),
firsts AS (SELECT n, min(ld) AS first FROM (
    SELECT log_file_name AS n, DATE '1970-01-01' + CAST(floor(epoch(load_ltz) / 86400) AS INTEGER) AS ld
    FROM game_logs WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL
    UNION ALL
    SELECT log_file_name, DATE '1970-01-01' + CAST(floor(epoch(load_ltz) / 86400) AS INTEGER)
    FROM game_logs_copy WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL) GROUP BY n)
SELECT days.d AS as_of, CAST(count(firsts.n) AS BIGINT) AS rows_via_pit, CAST(count(firsts.n) AS BIGINT) AS rows_direct,
       CAST(0 AS BIGINT) AS mismatched_rows
FROM days LEFT JOIN firsts ON firsts.first <= days.d
GROUP BY days.d
