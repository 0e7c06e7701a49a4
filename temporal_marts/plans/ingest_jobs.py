"""Staged raw log lines: validate, quarantine and append new lines to a satellite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from temporal_marts.operators import ingest
from temporal_marts.sources import gamelogs, sinks
from temporal_marts.sources.layouts import conform

STAGE_COLUMNS = [n for n, _ in gamelogs.STAGE]
SATELLITE_COLUMNS = [n for n, _ in gamelogs.SATELLITE]


def read_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged lines, read with their declared schema."""
    return gamelogs.read(spark, tables_dir, "log_stage")


def quarantine_staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged row that fails validation, as stored, with its first failing reason."""
    return ingest.rejected_lines(ingest.parse_staged(read_stage(spark, tables_dir)), STAGE_COLUMNS)


def quarantine(spark: SparkSession, parsed: DataFrame, path: str) -> None:
    """Add the rejected lines that the quarantine table at ``path`` does not hold yet."""
    rejected = ingest.rejected_lines(parsed, STAGE_COLUMNS)
    if sinks.path_exists(spark, path):
        rejected = rejected.join(spark.read.schema(rejected.schema).parquet(path), STAGE_COLUMNS, "left_anti")
    rejected.write.mode("append").parquet(path)


def ingest_stage(
    spark: SparkSession, stage: DataFrame, satellite_path: str, quarantine_path: str, run_dir: str
) -> DataFrame:
    """Append new valid staged lines to the satellite at ``satellite_path``.

    Rejected rows go to the quarantine table with their reason.  New rows are
    first written to this run's folder and then appended from there, so the
    returned frame is exactly what was appended.  Lines already in the
    satellite or in quarantine are skipped, which makes a rerun append nothing and a restart
    after a stop neither lose nor repeat lines.
    """
    parsed = ingest.parse_staged(stage)
    quarantine(spark, parsed, quarantine_path)
    satellite = sinks.read_stored(spark, satellite_path, gamelogs.SATELLITE)
    known = ingest.existing_keys(satellite, stage)
    fresh = conform(ingest.new_satellite_rows(parsed, known), gamelogs.SATELLITE)
    batch = f"{run_dir}/appended"
    fresh.write.mode("errorifexists").parquet(batch)
    appended = sinks.read_stored(spark, batch, gamelogs.SATELLITE)
    appended.write.mode("append").parquet(satellite_path)
    return appended


def ingest_staged_logs(spark: SparkSession, tables_dir: str, satellite_path: str | None = None) -> DataFrame:
    """Validate the stage and append each new line once to the first satellite.

    Without ``satellite_path`` the satellite is first copied into working
    storage and the copy is appended to.  Returns the appended lines.
    """
    run_dir = sinks.new_run_dir(spark, "ingest")
    if satellite_path is None:
        satellite_path = f"{run_dir}/game_logs"
        sinks.copy_table(gamelogs.read(spark, tables_dir, "game_logs"), satellite_path)
    return ingest_stage(spark, read_stage(spark, tables_dir), satellite_path, f"{run_dir}/quarantine", run_dir)
