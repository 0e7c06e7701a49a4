"""Shared defaults and small helpers of the runnable jobs."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession

from temporal_marts.functions.dates import calendar
from temporal_marts.operators.as_of import Satellite
from temporal_marts.sources import gamelogs

log = logging.getLogger("temporal_marts")

# Default reporting calendar: 181 days from the first day of the log span.
CALENDAR_START = _dt.date(2024, 1, 1)
CALENDAR_DAYS = 181

# Default span of the true as-of tables: the whole load span of the logs.
SPAN_START = _dt.date(2024, 1, 1)
SPAN_END = _dt.date(2024, 3, 31)

FISCAL_START_MONTH = 7


def default_calendar(spark: SparkSession) -> DataFrame:
    return calendar(spark, CALENDAR_START, CALENDAR_DAYS)


def log_satellites(spark: SparkSession, tables_dir: str) -> list[Satellite]:
    """Both log satellites with the payload each supplies to resolved marts."""
    a, b = gamelogs.satellites(spark, tables_dir)
    return [
        (a, gamelogs.LOGS, gamelogs.FIRST_SATELLITE_PAYLOAD),
        (b, gamelogs.LOGS, gamelogs.SECOND_SATELLITE_PAYLOAD),
    ]


def spread_thin_input(spark: SparkSession, df: DataFrame, by: list[str]) -> DataFrame:
    """``df`` hash-partitioned on ``by`` when it arrives in fewer partitions than
    the session has cores; otherwise ``df`` as it is.

    Full-copy writes run where the source rows are, so a source read as one
    split (one small file) would be written by one task.  Large sources come
    in many splits and skip the shuffle.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *by)


def report_dates_outside(spark: SparkSession, tables_dir: str, cal: DataFrame) -> list[tuple[str, _dt.date]]:
    """Log (and return) stored snapshot dates the calendar lacks.

    The result has at most one row per stored date, so it is safe to bring
    to the driver.
    """
    from temporal_marts.operators.checks import dates_outside_calendar

    tables = {name: gamelogs.read(spark, tables_dir, name) for name in ("pit_snapshots", "snopit_snapshots")}
    rows = [(r.table_name, r.snapshotdate) for r in dates_outside_calendar(cal, tables).collect()]
    for name, day in rows:
        log.warning("snapshot date %s of %s is outside the calendar", day, name)
    return rows
