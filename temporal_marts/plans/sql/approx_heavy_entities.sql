-- The ten log files with most first-satellite lines (exact counts, ties by name).
SELECT log_file_name, CAST(count(*) AS BIGINT) AS approx_rows FROM game_logs WHERE log_file_name IS NOT NULL
GROUP BY log_file_name ORDER BY approx_rows DESC, log_file_name COLLATE "C" LIMIT 10
