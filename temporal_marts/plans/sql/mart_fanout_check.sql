-- Per stored date: predicted PIT mart rows, largest (file, second) product and groups that fan out.
WITH p AS (SELECT snapshotdate, log_file_name AS n, date_trunc('second', load_ltz) AS s, count(*) AS pc FROM pit_snapshots
           WHERE snapshotdate IS NOT NULL AND log_file_name IS NOT NULL AND load_ltz IS NOT NULL GROUP BY ALL),
a AS (SELECT log_file_name AS n, date_trunc('second', load_ltz) AS s, count(*) AS ac FROM game_logs WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL GROUP BY ALL),
b AS (SELECT log_file_name AS n, date_trunc('second', load_ltz) AS s, count(*) AS bc FROM game_logs_copy WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL GROUP BY ALL),
g AS (SELECT p.snapshotdate, p.pc, COALESCE(p.pc * a.ac * b.bc, 0) AS prod FROM p LEFT JOIN a ON a.n = p.n AND a.s = p.s LEFT JOIN b ON b.n = p.n AND b.s = p.s)
SELECT snapshotdate, CAST(sum(prod) AS BIGINT) AS predicted_rows, CAST(max(prod) AS BIGINT) AS largest_group,
       CAST(count(*) FILTER (WHERE prod > pc) AS BIGINT) AS fanout_groups
FROM g GROUP BY snapshotdate
