"""Post-load verification and the nightly run that chains every step."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporal_marts.functions.keys import as_date
from temporal_marts.operators import checks, snapshots
from temporal_marts.plans.common import default_calendar, log
from temporal_marts.plans.ingest_jobs import ingest_stage, read_stage
from temporal_marts.plans.load_jobs import CUTS, load_snapshot
from temporal_marts.sources import gamelogs, sinks

SPEC = gamelogs.LOGS

CHECK_NAMES = [
    "calendar_profile", "pit_profile", "snopit_profile", "sequence_distribution", "reconcile_counts",
    "pit_entity_history", "snopit_entity_history", "mart_counts", "duplicate_versions", "sequence_gaps",
]


def load_checks(
    spark: SparkSession, source: DataFrame, copy: DataFrame, pit: DataFrame, snopit: DataFrame
) -> dict[str, DataFrame]:
    """The standard post-load checks over the given frames, by name."""
    return {
        "calendar_profile": checks.calendar_profile(default_calendar(spark)),
        "pit_profile": checks.pit_profile(pit, SPEC),
        "snopit_profile": checks.snopit_profile(snopit, SPEC),
        "sequence_distribution": checks.sequence_distribution(snopit, SPEC),
        "reconcile_counts": checks.row_counts(spark, source_count=source, pit_count=pit, snopit_count=snopit),
        "pit_entity_history": checks.entity_history(
            pit, SPEC, [SPEC.hash_key, SPEC.key, SPEC.load_ts, SPEC.snapshot_date], [SPEC.load_ts, SPEC.snapshot_date]
        ),
        "snopit_entity_history": checks.entity_history(
            snopit, SPEC, [SPEC.hash_key, SPEC.key, SPEC.sequence, SPEC.load_ts, SPEC.snapshot_date],
            [SPEC.sequence, SPEC.snapshot_date],
        ),
        "mart_counts": checks.mart_counts(spark, pit, snopit, source, copy, SPEC),
        "duplicate_versions": checks.duplicate_versions(pit, SPEC),
        "sequence_gaps": checks.sequence_gaps(snopit, SPEC),
    }


def write_check_reports(spark: SparkSession, results: dict[str, DataFrame], report_dir: str) -> DataFrame:
    """Write each check's rows to ``report_dir/<check>`` and count them back.

    A check that cannot be computed raises, failing the run.
    """
    out = None
    for name, df in results.items():
        path = f"{report_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        count = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("check_name"), "row_count"
        )
        out = count if out is None else out.unionByName(count)
    return out


def verify_snapshot_load(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Run the ten load checks, store each one's rows, and report their row counts."""
    report_dir = report_dir or f"{sinks.new_run_dir(spark, 'verify')}/report"
    a, b = gamelogs.satellites(spark, tables_dir)
    results = load_checks(
        spark, a, b, gamelogs.read(spark, tables_dir, "pit_snapshots"), gamelogs.read(spark, tables_dir, "snopit_snapshots")
    )
    return write_check_reports(spark, results, report_dir)


def _stored_table(spark: SparkSession, tables_dir: str, store: str, name: str, partition_by: str | None = None) -> str:
    """The path of a table in the store; on the first night it is filled from ``tables_dir``."""
    path = f"{store}/{name}"
    if not sinks.path_exists(spark, path):
        sinks.copy_table(gamelogs.read(spark, tables_dir, name), path, partition_by=partition_by)
    return path


def nightly_refresh(spark: SparkSession, tables_dir: str, day=_dt.date(2024, 3, 31), store: str | None = None) -> DataFrame:
    """One night: ingest staged lines, load the day's PIT and SNOPIT snapshots,
    rebuild the cuts, audit the PIT table and run the load checks.

    ``store`` holds the satellite and the snapshot tables from night to night;
    each run maintains them in place and may be repeated.  The stage and the
    second satellite are read from ``tables_dir``.  Without a store, the night
    works on copies in working storage.  Returns one row per step and object
    with the rows it holds afterwards.
    """
    work = store or sinks.new_run_dir(spark, "nightly")
    day = as_date(day)
    satellite = _stored_table(spark, tables_dir, work, "game_logs")
    pit_path, snopit_path = (
        _stored_table(spark, tables_dir, work, name, SPEC.snapshot_date) for name in ("pit_snapshots", "snopit_snapshots")
    )

    run_dir = sinks.new_run_dir(spark, "ingest")
    appended = ingest_stage(spark, read_stage(spark, tables_dir), satellite, f"{work}/quarantine", run_dir)
    source = sinks.read_stored(spark, satellite, gamelogs.SATELLITE)
    pit = load_snapshot(spark, source, pit_path, day, "pit")
    snopit = load_snapshot(spark, source, snopit_path, day, "snopit")
    log.info("nightly: loaded %s", day)

    steps: list[tuple[str, str, DataFrame]] = [
        ("ingest", "appended_lines", appended),
        ("ingest", "quarantined_lines", spark.read.parquet(f"{work}/quarantine")),
        ("load", "pit_snapshots", pit.where(F.col(SPEC.snapshot_date) == F.lit(day))),
        ("load", "snopit_snapshots", snopit.where(F.col(SPEC.snapshot_date) == F.lit(day))),
    ]
    cal = default_calendar(spark)
    frames = {"pit_snapshots": pit, "snopit_snapshots": snopit}
    for name, table, grain in CUTS:
        snap = frames[table]
        cut = snapshots.current_snapshot(snap) if grain == "current" else snapshots.at_grain(snap, cal, grain)
        cut.write.mode("overwrite").partitionBy(SPEC.snapshot_date).parquet(f"{work}/{name}")
        steps.append(("cut", name, spark.read.parquet(f"{work}/{name}")))

    stamp = F.current_timestamp()
    audit = checks.refresh_audit(pit, SPEC, "pit_snapshots", stamp)
    audit.write.mode("append").parquet(f"{work}/audit")
    steps.append(("audit", "refresh_audit", spark.read.parquet(f"{work}/audit")))

    copy = gamelogs.read(spark, tables_dir, "game_logs_copy")
    reports = write_check_reports(spark, load_checks(spark, source, copy, pit, snopit), f"{work}/report")
    out = None
    for step, obj, df in steps:
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(step).alias("step"), F.lit(obj).alias("object_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    checked = reports.select(F.lit("check").alias("step"), F.col("check_name").alias("object_name"), "row_count")
    # The next night changes the tables counted here, so the report is kept on its own.
    out.unionByName(checked).coalesce(1).write.parquet(f"{run_dir}/steps")
    return spark.read.parquet(f"{run_dir}/steps")
