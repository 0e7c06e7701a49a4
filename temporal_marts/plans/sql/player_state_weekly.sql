-- Latest event of each login known at every Sunday, ranking all rows known by then.
WITH sundays AS (SELECT CAST(range AS DATE) AS as_of FROM range(DATE '2024-01-07', DATE '2024-04-01', INTERVAL 7 DAY)),
ranked AS (
  SELECT as_of, g.*, row_number() OVER (
           PARTITION BY as_of, user_login
           ORDER BY datetime_iso8601 DESC, load_ltz DESC, log_file_name DESC NULLS LAST, log_file_row_id DESC NULLS LAST,
                    user_event DESC NULLS LAST, ip_address DESC NULLS LAST) AS back
  FROM sundays JOIN game_logs g ON DATE '1970-01-01' + CAST(floor(epoch(load_ltz) / 86400) AS INTEGER) <= as_of
  WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL)
SELECT as_of, unhex(md5(user_login)) AS dv_hashkey_player, user_login, count(*) AS event_rows,
       min(datetime_iso8601) AS first_event, max(datetime_iso8601) AS last_event,
       max(user_event) FILTER (WHERE back = 1) AS last_user_event, max(ip_address) FILTER (WHERE back = 1) AS last_ip_address
FROM ranked GROUP BY as_of, user_login
