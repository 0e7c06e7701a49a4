"""Snapshot builds and cuts that read tables and return frames (no writes)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from temporal_marts.functions.dates import with_fiscal
from temporal_marts.functions.keys import hash_key
from temporal_marts.operators import hub, snapshots
from temporal_marts.plans.common import default_calendar
from temporal_marts.sources import gamelogs

SNAPSHOT_DATE = _dt.date(2024, 3, 31)


def hub_hash_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct log file name with its binary and hex MD5 hash key."""
    return hub.hub_keys(gamelogs.read(spark, tables_dir, "game_logs"), gamelogs.LOGS)


def link_hash_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (log file, login) pair with hub and link hash keys."""
    return hub.link_keys(gamelogs.read(spark, tables_dir, "game_logs"), gamelogs.LOGS, "user_login")


def pit_daily(spark: SparkSession, tables_dir: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    """One full-copy PIT snapshot in the wide layout."""
    src = gamelogs.read(spark, tables_dir, "game_logs")
    return snapshots.pit_snapshot(src, gamelogs.LOGS, snapshot_date, gamelogs.PAYLOAD)


def pit_daily_narrow(spark: SparkSession, tables_dir: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    """One full-copy PIT snapshot in the narrow layout."""
    src = gamelogs.read(spark, tables_dir, "game_logs")
    return snapshots.pit_snapshot(src, gamelogs.LOGS, snapshot_date, gamelogs.PAYLOAD, narrow=True)


def version_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every satellite row with its per-file sequence number in version order."""
    src = gamelogs.read(spark, tables_dir, "game_logs")
    spec = gamelogs.LOGS
    numbered = snapshots.numbered_versions(src, spec)
    return numbered.select(
        hash_key(spec.key).alias(spec.hash_key), spec.key, spec.row_id, spec.load_ts, spec.sequence
    )


def snopit_daily(spark: SparkSession, tables_dir: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    """One full-copy SNOPIT snapshot in the wide layout."""
    src = gamelogs.read(spark, tables_dir, "game_logs")
    return snapshots.snopit_snapshot(src, gamelogs.LOGS, snapshot_date, gamelogs.PAYLOAD)


def snopit_daily_narrow(spark: SparkSession, tables_dir: str, snapshot_date=SNAPSHOT_DATE) -> DataFrame:
    """One full-copy SNOPIT snapshot in the narrow layout."""
    src = gamelogs.read(spark, tables_dir, "game_logs")
    return snapshots.snopit_snapshot(src, gamelogs.LOGS, snapshot_date, gamelogs.PAYLOAD, narrow=True)


def _cut(spark: SparkSession, tables_dir: str, table: str, grain: str) -> DataFrame:
    snap = gamelogs.read(spark, tables_dir, table)
    cal = default_calendar(spark)
    if grain.startswith("fiscal"):
        cal = with_fiscal(cal)
    return snapshots.at_grain(snap, cal, grain)


def pit_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored PIT rows dated on a Sunday within the calendar."""
    return _cut(spark, tables_dir, "pit_snapshots", "week")


def pit_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored PIT rows dated on a month's last day within the calendar."""
    return _cut(spark, tables_dir, "pit_snapshots", "month")


def pit_fiscal_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored PIT rows dated on a fiscal quarter's last day within the calendar."""
    return _cut(spark, tables_dir, "pit_snapshots", "fiscal_quarter")


def pit_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored PIT rows of the table-wide latest snapshot date."""
    return snapshots.current_snapshot(gamelogs.read(spark, tables_dir, "pit_snapshots"))


def snopit_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored SNOPIT rows dated on a Sunday within the calendar."""
    return _cut(spark, tables_dir, "snopit_snapshots", "week")


def snopit_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored SNOPIT rows dated on a month's last day within the calendar."""
    return _cut(spark, tables_dir, "snopit_snapshots", "month")


def snopit_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored SNOPIT rows of the table-wide latest snapshot date."""
    return snapshots.current_snapshot(gamelogs.read(spark, tables_dir, "snopit_snapshots"))
