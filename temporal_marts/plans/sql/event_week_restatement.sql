-- Lines and logins of each event week known at every later Sunday, as a range join of weeks, Sundays and lines.
WITH weeks AS (SELECT CAST(range AS DATE) AS week_start FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 7 DAY)),
sundays AS (SELECT CAST(range AS DATE) AS as_of FROM range(DATE '2024-01-07', DATE '2024-04-01', INTERVAL 7 DAY)),
r AS (
  SELECT log_file_name AS n, log_file_row_id AS i, user_login, CAST(datetime_iso8601 AS DATE) AS happened,
         DATE '1970-01-01' + CAST(floor(epoch(load_ltz) / 86400) AS INTEGER) AS loaded
  FROM game_logs
  WHERE log_file_name IS NOT NULL AND log_file_row_id IS NOT NULL AND load_ltz IS NOT NULL AND datetime_iso8601 IS NOT NULL),
known AS (
  SELECT week_start, as_of, count(DISTINCT (n, i)) FILTER (WHERE n IS NOT NULL) AS known_lines,
         count(DISTINCT user_login) AS known_logins
  FROM weeks JOIN sundays ON as_of > week_start
  LEFT JOIN r ON happened BETWEEN week_start AND week_start + 6 AND loaded <= as_of
  GROUP BY week_start, as_of)
SELECT week_start, as_of, known_lines, known_logins,
       known_lines - coalesce(lag(known_lines) OVER (PARTITION BY week_start ORDER BY as_of), 0) AS added_lines
FROM known
