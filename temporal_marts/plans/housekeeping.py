"""Retention of both stored snapshot tables, with an audit of every date kept or removed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporal_marts.functions.keys import as_date
from temporal_marts.operators import checks, snapshots
from temporal_marts.plans.common import default_calendar, log
from temporal_marts.sources import gamelogs, sinks

SPEC = gamelogs.LOGS
DATE = SPEC.snapshot_date
TABLES = {"pit_snapshots": gamelogs.PIT, "snopit_snapshots": gamelogs.SNOPIT}
AUDIT = [
    ("table_name", "string"), (DATE, "date"), ("row_count", "bigint"), ("entity_count", "bigint"),
    ("latest_load_ltz", "timestamp"), ("kept", "boolean"), ("refreshed_at", "timestamp"),
]
PLAN = "plan "


def plan_retention(tables: dict[str, DataFrame], cal: DataFrame, today, keep_days: int, refreshed_at) -> DataFrame:
    """What each table holds on every date, rows without a date included, and whether the policy keeps it."""
    held = None
    for name, table in tables.items():
        own = table.groupBy(DATE).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(SPEC.hash_key).alias("entity_count"),
            F.max(SPEC.load_ts).alias("latest_load_ltz"),
        ).select(F.lit(name).alias("table_name"), "*")
        held = own if held is None else held.unionByName(own)
    dates = snapshots.retain(held.select(DATE).distinct(), cal, today, keep_days).withColumn("kept", F.lit(True))
    return held.join(dates, DATE, "left").fillna(False, "kept").withColumn("refreshed_at", checks.instant_literal(refreshed_at)).select(
        *[name for name, _ in AUDIT]
    )


def keep_house(
    spark: SparkSession, store: str, today, keep_days: int, refreshed_at, cal: DataFrame | None = None
) -> DataFrame:
    """Remove the dates that the policy drops from both tables in ``store``; append the audit to its table.

    The audit is recorded before anything is removed.  After a stop, the next
    run finishes that plan, so removed dates are still audited with what they
    held.  Each date is emptied as a whole, which can be repeated safely.
    """
    progress = sinks.ProgressLog(spark, f"housekeeping in {store}")
    planned = next((step.removeprefix(PLAN) for step in progress.done() if step.startswith(PLAN)), None)
    tables = {name: sinks.read_stored(spark, f"{store}/{name}", layout) for name, layout in TABLES.items()}
    audit_table = f"{store}/snapshot_audit"
    resumed = planned is not None
    if not resumed:
        planned = f"{sinks.new_run_dir(spark, 'housekeeping')}/plan"
        cal = default_calendar(spark) if cal is None else cal
        plan_retention(tables, cal, today, keep_days, refreshed_at).write.parquet(planned)
        progress.record(f"{PLAN}{planned}")
    audit = sinks.read_stored(spark, planned, AUDIT)
    # One row per table and stored date.
    dropped = audit.where(~F.col("kept")).select("table_name", DATE).collect()
    for name, table in tables.items():
        dates = [row[DATE] for row in dropped if row.table_name == name]
        if dates:
            sinks.clear_partitions(spark, table, f"{store}/{name}", DATE, dates)
        log.info("removed %d dates from %s", len(dates), name)
    new = audit
    if resumed and sinks.path_exists(spark, audit_table):
        written = sinks.read_stored(spark, audit_table, AUDIT)
        same = [audit[c].eqNullSafe(written[c]) for c in ("table_name", DATE, "refreshed_at")]
        new = audit.join(written, same, "left_anti")
    new.coalesce(1).write.mode("append").parquet(audit_table)
    progress.finish()
    return audit


def snapshot_housekeeping(
    spark: SparkSession,
    tables_dir: str,
    today=_dt.date(2024, 3, 31),
    keep_days: int = 7,
    refreshed_at=_dt.datetime(2024, 4, 1, 6, tzinfo=_dt.timezone.utc),
    store: str | None = None,
) -> DataFrame:
    """Keep the last week and older month ends of the PIT and SNOPIT snapshots; audit every date they held.

    Without a ``store``, both tables are first copied into working storage.
    """
    if store is None:
        store = sinks.new_run_dir(spark, "snapshot_store")
        for name in TABLES:
            sinks.copy_table(gamelogs.read(spark, tables_dir, name), f"{store}/{name}", partition_by=DATE)
    return keep_house(spark, store, as_date(today), keep_days, refreshed_at)
