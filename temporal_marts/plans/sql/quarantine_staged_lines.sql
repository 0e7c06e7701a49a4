-- Staged rows failing validation, with the first failing reason.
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
       FROM c)
SELECT stage_file, file_row_number, staged_at, raw_line,
       CASE WHEN NOT is_obj OR is_obj IS NULL THEN 'not_json'
            WHEN ts IS NULL THEN 'missing_event_time'
            ELSE 'bad_event_time' END AS reason
FROM ok WHERE NOT COALESCE(is_obj, FALSE) OR ts IS NULL OR NOT COALESCE(good, FALSE)
