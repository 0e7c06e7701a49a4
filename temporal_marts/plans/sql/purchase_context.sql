-- Each purchase joined with its player's rows that had happened and been loaded before it.
WITH g AS (SELECT *, row_number() OVER () AS id, load_ltz AT TIME ZONE 'UTC' AS loaded FROM game_logs
           WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL)
SELECT any_value(p.log_file_name) AS log_file_name, any_value(p.log_file_row_id) AS log_file_row_id,
       any_value(p.user_login) AS user_login, any_value(p.datetime_iso8601) AS purchased_at,
       count(k.id) AS known_rows, count(CASE WHEN k.user_event = 'purchase' THEN 1 END) AS known_purchases,
       max(k.datetime_iso8601) AS last_event,
       first(k.ip_address ORDER BY k.datetime_iso8601 DESC NULLS LAST, k.ip_address DESC NULLS LAST) AS last_ip_address
FROM g p LEFT JOIN g k ON k.user_login = p.user_login AND k.datetime_iso8601 < p.datetime_iso8601 AND k.loaded < p.datetime_iso8601
WHERE p.user_event = 'purchase'
GROUP BY p.id
