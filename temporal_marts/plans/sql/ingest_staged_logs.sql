-- Lines appended by the ingest: valid staged lines not yet in game_logs, earliest pick-up per (file, line).
WITH t AS (SELECT *, trim(raw_line, ' ' || chr(9) || chr(10) || chr(13)) AS txt FROM log_stage),
j AS (SELECT *, COALESCE(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, FALSE) AS is_obj FROM t),
v AS (SELECT *, CASE WHEN is_obj THEN CASE WHEN json_type(txt, '$.datetime_iso8601') = 'VARCHAR' THEN json_extract_string(txt, '$.datetime_iso8601') END END AS ts FROM j),
c AS (SELECT *,
        regexp_extract(ts, '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$', ['y','mo','d','h','mi','s','f','o']) AS g,
        regexp_matches(ts, '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$') AS shaped
      FROM v),
ok AS (SELECT *, shaped
          AND TRY_CAST(g.h AS INTEGER) <= 23 AND TRY_CAST(g.mi AS INTEGER) <= 59 AND TRY_CAST(g.s AS INTEGER) <= 59
          AND (g.o IN ('', 'Z') OR (TRY_CAST(substr(g.o, 2, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(g.o, 5, 2) AS INTEGER) <= 59))
          AND try_strptime(g.y || '-' || g.mo || '-' || g.d, '%Y-%m-%d') IS NOT NULL
          AND strftime(try_strptime(g.y || '-' || g.mo || '-' || g.d, '%Y-%m-%d'), '%Y-%m-%d') = g.y || '-' || g.mo || '-' || g.d AS good
       FROM c),
valid AS (
  SELECT stage_file, file_row_number, staged_at,
         CAST(g.y || '-' || g.mo || '-' || g.d || ' ' || g.h || ':' || g.mi || ':' || g.s AS TIMESTAMP)
           + to_microseconds(CAST(rpad(substr(g.f || '', 2, 6), 6, '0') AS BIGINT) * (CASE WHEN g.f = '' THEN 0 ELSE 1 END))
           - to_minutes(CASE WHEN g.o IN ('', 'Z') THEN 0
                             ELSE (CASE WHEN substr(g.o, 1, 1) = '-' THEN -1 ELSE 1 END)
                                  * (TRY_CAST(substr(g.o, 2, 2) AS INTEGER) * 60 + TRY_CAST(substr(g.o, 5, 2) AS INTEGER)) END) AS event_time,
         CASE WHEN is_obj THEN CASE WHEN json_type(txt, '$.user_event') = 'VARCHAR' THEN json_extract_string(txt, '$.user_event') END END AS user_event,
         CASE WHEN is_obj THEN CASE WHEN json_type(txt, '$.user_login') = 'VARCHAR' THEN json_extract_string(txt, '$.user_login') END END AS user_login,
         CASE WHEN is_obj THEN CASE WHEN json_type(txt, '$.ip_address') = 'VARCHAR' THEN json_extract_string(txt, '$.ip_address') END END AS ip_address
  FROM ok WHERE COALESCE(good, FALSE)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stage_file, file_row_number ORDER BY staged_at) AS rk FROM valid) WHERE rk = 1)
SELECT stage_file AS log_file_name, file_row_number AS log_file_row_id, date_trunc('second', staged_at) AS load_ltz,
       event_time AS datetime_iso8601, user_event, user_login, ip_address
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM game_logs g WHERE g.log_file_name = f.stage_file AND g.log_file_row_id = f.file_row_number)
