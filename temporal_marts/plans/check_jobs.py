"""Data checks over the stored snapshot tables and the satellites."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from temporal_marts.operators import checks
from temporal_marts.sources import gamelogs

SPEC = gamelogs.LOGS


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return gamelogs.read(spark, tables_dir, name)


def pit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct hash keys and the snapshot date range of the PIT table."""
    return checks.pit_profile(_read(spark, tables_dir, "pit_snapshots"), SPEC)


def snopit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct hash keys, sequence range and date range of the SNOPIT table."""
    return checks.snopit_profile(_read(spark, tables_dir, "snopit_snapshots"), SPEC)


def sequence_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hash keys with most SNOPIT rows, with their sequence ranges."""
    return checks.sequence_distribution(_read(spark, tables_dir, "snopit_snapshots"), SPEC)


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the first satellite and the stored PIT and SNOPIT tables."""
    return checks.row_counts(
        spark,
        source_count=_read(spark, tables_dir, "game_logs"),
        pit_count=_read(spark, tables_dir, "pit_snapshots"),
        snopit_count=_read(spark, tables_dir, "snopit_snapshots"),
    )


def pit_entity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest hash key's stored PIT history in load order."""
    cols = [SPEC.hash_key, SPEC.key, SPEC.load_ts, SPEC.snapshot_date]
    return checks.entity_history(_read(spark, tables_dir, "pit_snapshots"), SPEC, cols, [SPEC.load_ts, SPEC.snapshot_date])


def snopit_entity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest hash key's stored SNOPIT history in sequence order."""
    cols = [SPEC.hash_key, SPEC.key, SPEC.sequence, SPEC.load_ts, SPEC.snapshot_date]
    return checks.entity_history(_read(spark, tables_dir, "snopit_snapshots"), SPEC, cols, [SPEC.sequence, SPEC.snapshot_date])


def mart_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the PIT and SNOPIT marts side by side."""
    a, b = gamelogs.satellites(spark, tables_dir)
    return checks.mart_counts(
        spark, _read(spark, tables_dir, "pit_snapshots"), _read(spark, tables_dir, "snopit_snapshots"), a, b, SPEC
    )


def duplicate_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hash key, load time) pairs stored more than once over all dates."""
    return checks.duplicate_versions(_read(spark, tables_dir, "pit_snapshots"), SPEC)


def duplicate_versions_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hash key, load time) pairs stored more than once within one date."""
    return checks.duplicate_versions(_read(spark, tables_dir, "pit_snapshots"), SPEC, per_snapshot=True)


def sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jumps of more than one between a key's stored sequence numbers, all dates together."""
    return checks.sequence_gaps(_read(spark, tables_dir, "snopit_snapshots"), SPEC)


def sequence_gaps_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jumps of more than one between a key's stored sequence numbers within a date."""
    return checks.sequence_gaps(_read(spark, tables_dir, "snopit_snapshots"), SPEC, per_snapshot=True)


def pit_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: dangling and future pointers and loaded lines a snapshot misses."""
    return checks.pit_consistency(_read(spark, tables_dir, "pit_snapshots"), _read(spark, tables_dir, "game_logs"), SPEC)


def hash_key_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and date: stored hash keys that are not the MD5 of the stored name."""
    tables = {name: _read(spark, tables_dir, name) for name in ("pit_snapshots", "snopit_snapshots")}
    return checks.hash_key_consistency(tables, SPEC)


def pit_snapshot_diff(
    spark: SparkSession, tables_dir: str, earlier=_dt.date(2024, 2, 25), later=_dt.date(2024, 3, 3)
) -> DataFrame:
    """Per file: pointers added and removed between two stored snapshot dates."""
    return checks.snapshot_diff(_read(spark, tables_dir, "pit_snapshots"), SPEC, earlier, later)


def snapshot_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against actual column types of the stored PIT and SNOPIT tables.

    The tables are read with schema inference here -- not the declared
    schema -- so the check sees the types actually stored.
    """
    tables = {
        "pit_snapshots": (spark.read.parquet(gamelogs.table_path(tables_dir, "pit_snapshots")), gamelogs.PIT),
        "snopit_snapshots": (spark.read.parquet(gamelogs.table_path(tables_dir, "snopit_snapshots")), gamelogs.SNOPIT),
    }
    return checks.schema_check(spark, tables)


def satellite_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines whose load seconds differ between the two satellites."""
    a, b = gamelogs.satellites(spark, tables_dir)
    return checks.satellite_reconcile(a, b, SPEC)


def mart_fanout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: predicted PIT mart rows and where tied load seconds fan out."""
    a, b = gamelogs.satellites(spark, tables_dir)
    return checks.mart_fanout(_read(spark, tables_dir, "pit_snapshots"), a, b, SPEC)


def snopit_pointer_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: SNOPIT mart rows, and those pairing two different lines."""
    a, b = gamelogs.satellites(spark, tables_dir)
    return checks.pointer_drift(_read(spark, tables_dir, "snopit_snapshots"), a, b, SPEC)


def approx_entity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: rows and an approximate distinct hash-key count."""
    return checks.approx_entity_profile(_read(spark, tables_dir, "pit_snapshots"), SPEC)


def approx_heavy_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten log files with most lines in the first satellite."""
    return checks.heavy_keys(_read(spark, tables_dir, "game_logs"), SPEC)
