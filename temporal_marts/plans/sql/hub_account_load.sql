-- Each distinct file name over both satellites with its first load second and the satellite holding it.
WITH r AS (SELECT log_file_name AS n, date_trunc('second', load_ltz) AS s, 0 AS pos FROM game_logs WHERE log_file_name IS NOT NULL
           UNION ALL
           SELECT log_file_name, date_trunc('second', load_ltz), 1 FROM game_logs_copy WHERE log_file_name IS NOT NULL),
f AS (SELECT n, min(s) AS first_load FROM r GROUP BY n)
SELECT unhex(md5(f.n)) AS dv_hashkey_hub_account, f.n AS log_file_name, f.first_load AS load_ltz,
       CASE WHEN min(r.pos) = 0 THEN 'game_logs' ELSE 'game_logs_copy' END AS record_source
FROM f JOIN r ON r.n = f.n AND (r.s = f.first_load OR f.first_load IS NULL)
GROUP BY f.n, f.first_load
