-- Per file: each satellite's latest version loaded by 2024-03-15.
WITH a AS (SELECT * FROM (SELECT log_file_name AS n, log_file_row_id, datetime_iso8601, ip_address,
             row_number() OVER (PARTITION BY log_file_name ORDER BY date_trunc('second', load_ltz) DESC, log_file_row_id DESC NULLS FIRST,
                                datetime_iso8601 DESC NULLS LAST, ip_address DESC NULLS LAST) AS rk
           FROM game_logs WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL
             AND epoch(load_ltz) < epoch(TIMESTAMPTZ '2024-03-16 00:00:00+00')) WHERE rk = 1),
b AS (SELECT * FROM (SELECT log_file_name AS n, user_event, user_login,
             row_number() OVER (PARTITION BY log_file_name ORDER BY date_trunc('second', load_ltz) DESC, log_file_row_id DESC NULLS FIRST,
                                user_event DESC NULLS LAST, user_login DESC NULLS LAST) AS rk
           FROM game_logs_copy WHERE log_file_name IS NOT NULL AND load_ltz IS NOT NULL
             AND epoch(load_ltz) < epoch(TIMESTAMPTZ '2024-03-16 00:00:00+00')) WHERE rk = 1)
SELECT DATE '2024-03-15' AS as_of, unhex(md5(COALESCE(a.n, b.n))) AS dv_hashkey_hub_account, COALESCE(a.n, b.n) AS log_file_name,
       a.log_file_row_id, a.datetime_iso8601, a.ip_address, b.user_event, b.user_login
FROM a FULL OUTER JOIN b ON a.n = b.n
