"""Store the full-copy PIT snapshots compactly, and restore any of their dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from temporal_marts.operators import compact
from temporal_marts.sources import gamelogs, sinks


def compact_pit_snapshots(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Write ``pointers`` and ``dates`` to ``store``, replacing earlier ones; return the pointers."""
    store = store or sinks.new_run_dir(spark, "compact_pit")
    snapshots = gamelogs.read(spark, tables_dir, "pit_snapshots")
    compact.snapshot_dates(snapshots).write.mode("overwrite").parquet(f"{store}/dates")
    dates = spark.read.parquet(f"{store}/dates")
    compact.compact(snapshots, dates).write.mode("overwrite").parquet(f"{store}/pointers")
    return spark.read.parquet(f"{store}/pointers")


def restore_pit_snapshot(spark: SparkSession, store: str, day) -> DataFrame:
    """One snapshot date exactly as the full-copy table held it; None gives its rows without a date."""
    rows = compact.restore(spark.read.parquet(f"{store}/pointers"), spark.read.parquet(f"{store}/dates"), day)
    return rows.select(*[name for name, _ in gamelogs.PIT])
