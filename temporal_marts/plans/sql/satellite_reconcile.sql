-- Log lines whose load seconds differ between the two satellites.
WITH s AS (SELECT log_file_name AS n, log_file_row_id AS r, date_trunc('second', load_ltz) AS sec, 1 AS side FROM game_logs WHERE log_file_name IS NOT NULL
           UNION ALL
           SELECT log_file_name, log_file_row_id, date_trunc('second', load_ltz), 2 FROM game_logs_copy WHERE log_file_name IS NOT NULL),
per_sec AS (SELECT n, r, sec, count(*) FILTER (WHERE side = 1) AS c1, count(*) FILTER (WHERE side = 2) AS c2 FROM s GROUP BY ALL)
SELECT n AS log_file_name, r AS log_file_row_id, CAST(sum(c1) AS BIGINT) AS s1_rows, CAST(sum(c2) AS BIGINT) AS s2_rows,
       min(sec) FILTER (WHERE c1 > 0) AS s1_first_load, min(sec) FILTER (WHERE c2 > 0) AS s2_first_load
FROM per_sec GROUP BY n, r HAVING bool_or(c1 <> c2)
