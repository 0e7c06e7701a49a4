-- Stored SNOPIT table after rebuilding 2024-03-01..2024-03-31 as end-of-day numbered copies.
WITH days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-03-01', DATE '2024-04-01', INTERVAL 1 DAY)),
src AS (SELECT *, DATE '1970-01-01' + CAST(floor(epoch(load_ltz) / 86400) AS INTEGER) AS ld,
               row_number() OVER (PARTITION BY log_file_name ORDER BY date_trunc('second', load_ltz), log_file_row_id ASC NULLS LAST) AS seq
        FROM game_logs WHERE load_ltz IS NOT NULL AND epoch(load_ltz) < epoch(TIMESTAMPTZ '2024-04-01 00:00:00+00'))
SELECT * FROM snopit_snapshots WHERE snapshotdate IS NULL OR snapshotdate NOT BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
UNION ALL
SELECT unhex(md5(log_file_name)), CAST(seq AS INTEGER), log_file_name, log_file_row_id, date_trunc('second', load_ltz),
       CAST(NULL AS TIMESTAMP), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), days.d
FROM src JOIN days ON src.ld <= days.d
