-- Per file and day: each satellite's greatest load second loaded by that day, resolved to the last line of that second.
WITH days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY)),
a AS (SELECT log_file_name AS n, log_file_row_id, datetime_iso8601, ip_address, date_trunc('second', load_ltz) AS sec,
             DATE '1970-01-01' + CAST(floor(epoch(load_ltz) / 86400) AS INTEGER) AS ld
      FROM game_logs WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL),
b AS (SELECT log_file_name AS n, log_file_row_id, user_event, user_login, date_trunc('second', load_ltz) AS sec,
             DATE '1970-01-01' + CAST(floor(epoch(load_ltz) / 86400) AS INTEGER) AS ld
      FROM game_logs_copy WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL),
pa AS (SELECT days.d, a.n, max(a.sec) AS sec FROM days JOIN a ON a.ld <= days.d GROUP BY days.d, a.n),
pb AS (SELECT days.d, b.n, max(b.sec) AS sec FROM days JOIN b ON b.ld <= days.d GROUP BY days.d, b.n),
ra AS (SELECT * FROM (SELECT a.*, row_number() OVER (PARTITION BY a.n, a.sec
         ORDER BY a.log_file_row_id DESC NULLS FIRST, a.datetime_iso8601 DESC NULLS LAST, a.ip_address DESC NULLS LAST) AS rk
       FROM a) WHERE rk = 1),
rb AS (SELECT * FROM (SELECT b.*, row_number() OVER (PARTITION BY b.n, b.sec
         ORDER BY b.log_file_row_id DESC NULLS FIRST, b.user_event DESC NULLS LAST, b.user_login DESC NULLS LAST) AS rk
       FROM b) WHERE rk = 1),
la AS (SELECT pa.d, ra.* FROM pa JOIN ra ON ra.n = pa.n AND ra.sec = pa.sec),
lb AS (SELECT pb.d, rb.* FROM pb JOIN rb ON rb.n = pb.n AND rb.sec = pb.sec)
SELECT COALESCE(la.d, lb.d) AS as_of, unhex(md5(COALESCE(la.n, lb.n))) AS dv_hashkey_hub_account,
       COALESCE(la.n, lb.n) AS log_file_name, la.log_file_row_id, la.datetime_iso8601, la.ip_address,
       lb.user_event, lb.user_login
FROM la FULL OUTER JOIN lb ON la.d = lb.d AND la.n = lb.n
