-- Per stored date: pointers, dangling and future pointers, and loaded lines the snapshot misses.
WITH lines AS (SELECT DISTINCT log_file_name AS n, log_file_row_id AS r, date_trunc('second', load_ltz) AS s,
                      DATE '1970-01-01' + CAST(floor(epoch(load_ltz) / 86400) AS INTEGER) AS ld
               FROM game_logs WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL),
ptr AS (SELECT p.snapshotdate, p.log_file_name AS n, p.log_file_row_id AS r, date_trunc('second', p.load_ltz) AS s,
               EXISTS (SELECT 1 FROM lines l WHERE l.n = p.log_file_name AND l.r = p.log_file_row_id AND l.s = date_trunc('second', p.load_ltz)) AS found
        FROM pit_snapshots p WHERE p.snapshotdate IS NOT NULL),
dates AS (SELECT DISTINCT snapshotdate FROM pit_snapshots WHERE snapshotdate IS NOT NULL),
missing AS (SELECT d.snapshotdate, count(*) AS c FROM dates d JOIN lines l ON l.ld <= d.snapshotdate
            WHERE NOT EXISTS (SELECT 1 FROM pit_snapshots p WHERE p.snapshotdate = d.snapshotdate AND p.log_file_name = l.n
                              AND p.log_file_row_id = l.r AND date_trunc('second', p.load_ltz) = l.s)
            GROUP BY d.snapshotdate)
SELECT ptr.snapshotdate, CAST(count(*) AS BIGINT) AS pointer_count,
       CAST(count(*) FILTER (WHERE NOT found) AS BIGINT) AS dangling_count,
       CAST(count(*) FILTER (WHERE s IS NOT NULL AND DATE '1970-01-01' + CAST(floor(epoch(s) / 86400) AS INTEGER) > ptr.snapshotdate) AS BIGINT) AS future_count,
       CAST(COALESCE(any_value(missing.c), 0) AS BIGINT) AS missing_count
FROM ptr LEFT JOIN missing ON missing.snapshotdate = ptr.snapshotdate
GROUP BY ptr.snapshotdate
