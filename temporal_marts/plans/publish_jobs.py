"""Publish the marts as named SQL objects: two views and an as-of table function.

All three are stored in the catalog, so any session can use them.  Spark calls
table functions by their plain name only; a session therefore enters the mart
namespace (``USE gamelogs_marts``) before it calls the function.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporal_marts.functions.dates import grain_dates
from temporal_marts.plans.common import default_calendar
from temporal_marts.sources import gamelogs

MART_NAMESPACE = "gamelogs_marts"
AS_OF_FUNCTION = "fn_game_logs_as_of"

# The as-of mart of one date as a SQL table function over the named tables.
AS_OF_FUNCTION_SQL = """
CREATE OR REPLACE FUNCTION {name}(as_of_date DATE)
RETURNS TABLE (
  as_of DATE, dv_hashkey_hub_account BINARY, log_file_name STRING, log_file_row_id BIGINT,
  datetime_iso8601 TIMESTAMP_NTZ, ip_address STRING, user_event STRING, user_login STRING)
RETURN
SELECT as_of_date, p.dv_hashkey_hub_account, p.log_file_name,
       a.log_file_row_id, a.datetime_iso8601, a.ip_address, b.user_event, b.user_login
FROM {pit} p
JOIN {a} a ON a.log_file_name = p.log_file_name
          AND timestamp_seconds(unix_seconds(a.load_ltz)) = timestamp_seconds(unix_seconds(p.load_ltz))
JOIN {b} b ON b.log_file_name = p.log_file_name
          AND timestamp_seconds(unix_seconds(b.load_ltz)) = timestamp_seconds(unix_seconds(p.load_ltz))
WHERE p.snapshotdate = as_of_date
"""

# The PIT mart over every stored date.
PIT_MART_VIEW_SQL = """
CREATE OR REPLACE VIEW {view} AS
SELECT p.snapshotdate, p.dv_hashkey_hub_account, p.log_file_name,
       timestamp_seconds(unix_seconds(p.load_ltz)) AS load_ltz,
       a.log_file_row_id, a.datetime_iso8601, a.ip_address, b.user_event, b.user_login
FROM {pit} p
JOIN {a} a ON a.log_file_name = p.log_file_name
          AND timestamp_seconds(unix_seconds(a.load_ltz)) = timestamp_seconds(unix_seconds(p.load_ltz))
JOIN {b} b ON b.log_file_name = p.log_file_name
          AND timestamp_seconds(unix_seconds(b.load_ltz)) = timestamp_seconds(unix_seconds(p.load_ltz))
"""

# The SNOPIT mart: satellites numbered per file when read.  Numbers are an
# offset per (file, load second) -- a window over per-second counts -- plus a
# row number within the second, so no window ever holds a whole file.
SNOPIT_MART_VIEW_SQL = """
CREATE OR REPLACE VIEW {view} AS
WITH a_rows AS (
  SELECT log_file_name AS k, log_file_row_id AS r, timestamp_seconds(unix_seconds(load_ltz)) AS s,
         datetime_iso8601, ip_address
  FROM {a} WHERE log_file_name IS NOT NULL),
a_off AS (
  SELECT k, s, sum(n) OVER (PARTITION BY k ORDER BY s ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n AS off
  FROM (SELECT k, s, count(*) AS n FROM a_rows GROUP BY k, s)),
a_num AS (
  SELECT unhex(md5(x.k)) AS hk, x.r, x.datetime_iso8601, x.ip_address,
         CAST(o.off + row_number() OVER (PARTITION BY x.k, x.s ORDER BY x.r ASC NULLS LAST) AS INT) AS seq
  FROM a_rows x JOIN a_off o ON x.k = o.k AND x.s <=> o.s),
b_rows AS (
  SELECT log_file_name AS k, log_file_row_id AS r, timestamp_seconds(unix_seconds(load_ltz)) AS s,
         user_event, user_login
  FROM {b} WHERE log_file_name IS NOT NULL),
b_off AS (
  SELECT k, s, sum(n) OVER (PARTITION BY k ORDER BY s ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n AS off
  FROM (SELECT k, s, count(*) AS n FROM b_rows GROUP BY k, s)),
b_num AS (
  SELECT unhex(md5(x.k)) AS hk, x.user_event, x.user_login,
         CAST(o.off + row_number() OVER (PARTITION BY x.k, x.s ORDER BY x.r ASC NULLS LAST) AS INT) AS seq
  FROM b_rows x JOIN b_off o ON x.k = o.k AND x.s <=> o.s)
SELECT s.snapshotdate, s.dv_hashkey_hub_account, s.log_file_name, s.sequence_number,
       a.r AS log_file_row_id, a.datetime_iso8601, a.ip_address, b.user_event, b.user_login
FROM {snopit} s
JOIN a_num a ON a.hk = s.dv_hashkey_hub_account AND a.seq = s.sequence_number
JOIN b_num b ON b.hk = s.dv_hashkey_hub_account AND b.seq = s.sequence_number
"""


def _file_source(tables_dir: str, name: str) -> str:
    return f"parquet.`{gamelogs.table_path(tables_dir, name)}`"


def register_as_of_function(spark: SparkSession, tables_dir: str, namespace: str = MART_NAMESPACE) -> None:
    """Store the as-of table function in the catalog; it reads the stored tables when called."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    spark.sql(
        AS_OF_FUNCTION_SQL.format(
            name=f"{namespace}.{AS_OF_FUNCTION}",
            pit=_file_source(tables_dir, "pit_snapshots"),
            a=_file_source(tables_dir, "game_logs"),
            b=_file_source(tables_dir, "game_logs_copy"),
        )
    )


def query_marts(spark: SparkSession, sql: str, namespace: str = MART_NAMESPACE, **frames: DataFrame) -> DataFrame:
    """The result of ``sql`` with the mart namespace entered; the session's own namespace is then restored.

    ``frames`` stand for their names in braces.
    """
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(namespace)
    try:
        return spark.sql(sql, **frames)
    finally:
        spark.catalog.setCurrentDatabase(before)


def sql_as_of_function(spark: SparkSession, tables_dir: str, as_of=_dt.date(2024, 3, 3)) -> DataFrame:
    """Store ``fn_game_logs_as_of`` and call it from SQL with a date literal."""
    register_as_of_function(spark, tables_dir)
    return query_marts(spark, f"SELECT * FROM {AS_OF_FUNCTION}(DATE'{as_of.isoformat()}')")


# Dates without a snapshot have no rows in the function's result.
WEEK_END_ACTIVITY_SQL = f"""
SELECT d.as_of, count(*) AS row_count, count(DISTINCT f.log_file_name) AS file_count,
       count(DISTINCT f.user_login) AS login_count,
       min(f.datetime_iso8601) AS first_event, max(f.datetime_iso8601) AS last_event
FROM {{week_ends}} d, LATERAL {AS_OF_FUNCTION}(d.as_of) f
GROUP BY d.as_of
"""


def week_end_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What had been logged as of every week end of the calendar.

    The caller's session publishes the as-of function, and a new one, as any
    reader would open, asks it for all Sundays at once.  A session that has
    called a function keeps using that version until it ends.  A Sunday without a snapshot
    counts 0.
    """
    register_as_of_function(spark, tables_dir)
    reader = spark.newSession()
    week_ends = lambda session: grain_dates(default_calendar(session), "week").withColumnRenamed("snapshotdate", "as_of")
    found = query_marts(reader, WEEK_END_ACTIVITY_SQL, week_ends=week_ends(reader))
    return week_ends(spark).join(found, "as_of", "left").fillna(0, ["row_count", "file_count", "login_count"])


def publish_information_marts(
    spark: SparkSession, tables_dir: str, namespace: str = MART_NAMESPACE, as_of=_dt.date(2024, 3, 3)
) -> DataFrame:
    """Create the mart namespace, publish both mart views and the as-of function,
    and report each object's row count (the function's for ``as_of``).

    All three are permanent and read the stored tables and live satellites at
    query time.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    sources = {
        "pit": _file_source(tables_dir, "pit_snapshots"),
        "snopit": _file_source(tables_dir, "snopit_snapshots"),
        "a": _file_source(tables_dir, "game_logs"),
        "b": _file_source(tables_dir, "game_logs_copy"),
    }
    pit_view = f"{namespace}.gamelogs_daily_mart_pit"
    snopit_view = f"{namespace}.gamelogs_daily_mart_snopit"
    spark.sql(PIT_MART_VIEW_SQL.format(view=pit_view, **sources))
    spark.sql(SNOPIT_MART_VIEW_SQL.format(view=snopit_view, **sources))
    register_as_of_function(spark, tables_dir, namespace)
    counted = [
        ("gamelogs_daily_mart_pit", spark.table(pit_view)),
        ("gamelogs_daily_mart_snopit", spark.table(snopit_view)),
        (AS_OF_FUNCTION, query_marts(spark, f"SELECT * FROM {AS_OF_FUNCTION}(DATE'{as_of.isoformat()}')", namespace)),
    ]
    out = None
    for name, df in counted:
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("object_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out
