-- Per file and day: each satellite's latest version loaded by that day, resolved to payload.
WITH days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY)),
a AS (SELECT log_file_name AS n, log_file_row_id, datetime_iso8601, ip_address, date_trunc('second', load_ltz) AS sec,
             DATE '1970-01-01' + CAST(floor(epoch(load_ltz) / 86400) AS INTEGER) AS ld
      FROM game_logs WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL),
b AS (SELECT log_file_name AS n, log_file_row_id, user_event, user_login, date_trunc('second', load_ltz) AS sec,
             DATE '1970-01-01' + CAST(floor(epoch(load_ltz) / 86400) AS INTEGER) AS ld
      FROM game_logs_copy WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL),
la AS (SELECT * FROM (SELECT days.d, a.*, row_number() OVER (PARTITION BY days.d, a.n
         ORDER BY a.sec DESC, a.log_file_row_id DESC NULLS FIRST, a.datetime_iso8601 DESC NULLS LAST, a.ip_address DESC NULLS LAST) AS rk
       FROM days JOIN a ON a.ld <= days.d) WHERE rk = 1),
lb AS (SELECT * FROM (SELECT days.d, b.*, row_number() OVER (PARTITION BY days.d, b.n
         ORDER BY b.sec DESC, b.log_file_row_id DESC NULLS FIRST, b.user_event DESC NULLS LAST, b.user_login DESC NULLS LAST) AS rk
       FROM days JOIN b ON b.ld <= days.d) WHERE rk = 1)
SELECT COALESCE(la.d, lb.d) AS as_of, unhex(md5(COALESCE(la.n, lb.n))) AS dv_hashkey_hub_account,
       COALESCE(la.n, lb.n) AS log_file_name, la.log_file_row_id, la.datetime_iso8601, la.ip_address,
       lb.user_event, lb.user_login
FROM la FULL OUTER JOIN lb ON la.d = lb.d AND la.n = lb.n
