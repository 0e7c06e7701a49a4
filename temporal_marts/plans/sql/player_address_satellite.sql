-- A login's events in order; a version starts wherever the address differs from the event before.
WITH e AS (
  SELECT user_login, datetime_iso8601 AS t, ip_address,
         lag(ip_address) OVER (PARTITION BY user_login ORDER BY datetime_iso8601, ip_address) AS before
  FROM game_logs WHERE user_login IS NOT NULL AND datetime_iso8601 IS NOT NULL AND ip_address IS NOT NULL),
v AS (SELECT * FROM e WHERE before IS DISTINCT FROM ip_address)
SELECT unhex(md5(user_login)) AS dv_hashkey_player, user_login,
       CAST(row_number() OVER w AS INTEGER) AS sequence_number, ip_address, t AS valid_from, lead(t) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY user_login ORDER BY t, ip_address)
