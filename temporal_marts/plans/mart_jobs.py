"""Information mart jobs: resolve stored pointers into business columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporal_marts.functions.keys import as_date, loaded_by
from temporal_marts.operators import event_reports, marts, snapshots
from temporal_marts.plans.common import SPAN_END, SPAN_START, default_calendar
from temporal_marts.sources import gamelogs

A_PAYLOAD = gamelogs.FIRST_SATELLITE_PAYLOAD
B_PAYLOAD = gamelogs.SECOND_SATELLITE_PAYLOAD
MART_ORDER = [
    "snapshotdate", "log_file_name", "load_ltz", "log_file_row_id",
    "datetime_iso8601", "ip_address", "user_event", "user_login",
]


def _inputs(spark: SparkSession, tables_dir: str, stored: str = "pit_snapshots"):
    a, b = gamelogs.satellites(spark, tables_dir)
    return gamelogs.read(spark, tables_dir, stored), a, b


def mart_pit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The PIT mart over all snapshot dates (tied load seconds multiply)."""
    pit, a, b = _inputs(spark, tables_dir)
    return marts.pit_mart(pit, a, b, gamelogs.LOGS, A_PAYLOAD, B_PAYLOAD)


def mart_pit_row_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The PIT mart with the row id in the join, so only exact repeats multiply."""
    pit, a, b = _inputs(spark, tables_dir)
    return marts.pit_mart(pit, a, b, gamelogs.LOGS, A_PAYLOAD, B_PAYLOAD, match_row_id=True)


def mart_snopit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SNOPIT mart: stored numbers against satellites renumbered when read."""
    snopit, a, b = _inputs(spark, tables_dir, "snopit_snapshots")
    return marts.snopit_mart(snopit, a, b, gamelogs.LOGS, A_PAYLOAD, B_PAYLOAD)


def stored_sequence_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SNOPIT mart over satellites that store their own sequence numbers."""
    pointers, lines, events = (
        gamelogs.read(spark, tables_dir, name) for name in ("numbered_snapshots", "numbered_lines", "numbered_events")
    )
    return marts.stored_sequence_mart(pointers, lines, events, gamelogs.LOGS, A_PAYLOAD, B_PAYLOAD)


def store_bucketed(df: DataFrame, table: str, by: list[str], buckets: int) -> DataFrame:
    """``df`` as a catalog table of one sorted file per bucket of ``by``; replaces an earlier one."""
    (
        df.repartition(buckets, *by)
        .write.mode("overwrite")
        .format("parquet")
        .bucketBy(buckets, *by)
        .sortBy(*by)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def bucketed_sequence_mart(
    spark: SparkSession, tables_dir: str, namespace: str = "gamelogs_bucketed", buckets: int = 64
) -> DataFrame:
    """The mart of ``stored_sequence_mart`` over catalog tables bucketed by hash key and sequence number.

    The tables are shuffled once, when stored.  Every later join on both columns then
    reads matching buckets side by side, and a large file is spread over all buckets.
    """
    spec = gamelogs.LOGS
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    pointers, lines, events = (
        store_bucketed(gamelogs.read(spark, tables_dir, name), f"{namespace}.{name}", [spec.hash_key, spec.sequence], buckets)
        for name in ("numbered_snapshots", "numbered_lines", "numbered_events")
    )
    return marts.stored_sequence_mart(pointers, lines, events, spec, A_PAYLOAD, B_PAYLOAD)


def mart_as_of(spark: SparkSession, tables_dir: str, as_of=_dt.date(2024, 3, 3)) -> DataFrame:
    """What had been logged as of one stored snapshot date."""
    pit, a, b = _inputs(spark, tables_dir)
    return marts.mart_as_of(pit, a, b, gamelogs.LOGS, A_PAYLOAD, B_PAYLOAD, as_of)


def mart_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ten PIT mart rows in a fixed total order.

    The order starts with the snapshot date, so dates are resolved one after
    the other until there are rows enough; later dates are never joined.
    """
    pit, a, b = _inputs(spark, tables_dir)
    date = gamelogs.LOGS.snapshot_date
    # One row a stored date.
    dates = sorted(row[0] for row in pit.where(F.col(date).isNotNull()).select(date).distinct().collect())
    for day in dates:
        mart = marts.pit_mart(pit.where(F.col(date) <= F.lit(day)), a, b, gamelogs.LOGS, A_PAYLOAD, B_PAYLOAD)
        first = marts.preview(mart, MART_ORDER, n)
        if first.count() == n:
            return first
    return marts.preview(mart_pit(spark, tables_dir), MART_ORDER, n)


def logged_as_of(spark: SparkSession, tables_dir: str, as_of=_dt.date(2024, 3, 15)) -> DataFrame:
    """What had been logged by a date, from the satellites alone.

    Both satellites are cut to rows loaded by the date, the cut first
    satellite becomes that date's PIT snapshot, and the as-of mart resolves
    it.
    """
    day = as_date(as_of)
    spec = gamelogs.LOGS
    a, b = gamelogs.satellites(spark, tables_dir)
    a_by = a.where(loaded_by(spec.load_ts, day))
    b_by = b.where(loaded_by(spec.load_ts, day))
    pit = snapshots.pit_snapshot(a_by, spec, day, gamelogs.PAYLOAD, narrow=True)
    return marts.mart_as_of(pit, a_by, b_by, spec, A_PAYLOAD, B_PAYLOAD, day)


def mart_by_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The PIT mart with calendar attributes of each snapshot date."""
    cols = ["year", "month", "month_name", "week_of_year", "day_name", "month_lastday", "week_lastday"]
    return marts.with_calendar(mart_pit(spark, tables_dir), default_calendar(spark), cols)


def mart_events_by_week(spark: SparkSession, tables_dir: str, as_of=_dt.date(2024, 3, 31)) -> DataFrame:
    """As-of mart rows of one date by event week (Monday) and event type."""
    pit, a, b = _inputs(spark, tables_dir)
    return marts.events_by_week(pit, a, b, gamelogs.LOGS, as_of, "datetime_iso8601", "user_event")


def event_week_restatement(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """How each event week's figures grew at later week ends as late lines arrived."""
    return event_reports.event_week_restatement(gamelogs.read(spark, tables_dir, "game_logs"), gamelogs.LOGS, start, end)


def player_state_weekly(
    spark: SparkSession, tables_dir: str, first_week_end=_dt.date(2024, 1, 7), last_week_end=SPAN_END
) -> DataFrame:
    """Each player's latest event known at every week end."""
    logs = gamelogs.read(spark, tables_dir, "game_logs")
    return event_reports.player_states(logs, gamelogs.LOGS, first_week_end, last_week_end)
