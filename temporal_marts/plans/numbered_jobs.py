"""Give the satellites lasting sequence numbers, and keep numbered satellites up to date from staged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporal_marts.functions.keys import hash_key
from temporal_marts.operators import ingest, numbered
from temporal_marts.plans.common import log
from temporal_marts.plans.ingest_jobs import quarantine, read_stage
from temporal_marts.sources import gamelogs, sinks
from temporal_marts.sources.layouts import conform, struct_type

SPEC = gamelogs.LOGS
SATELLITES = {"numbered_lines": gamelogs.NUMBERED_LINES, "numbered_events": gamelogs.NUMBERED_EVENTS}
NEW_LINES = [(SPEC.hash_key, "binary"), (SPEC.sequence, "bigint"), *gamelogs.SATELLITE]
PLAN = "plan "
LINE_NUMBERS = [(SPEC.hash_key, "binary"), (SPEC.sequence, "bigint"), (SPEC.key, "string"), (SPEC.row_id, "bigint")]


def _append_planned(spark: SparkSession, store: str, progress: sinks.ProgressLog, resumed: bool) -> DataFrame:
    """Append the recorded plan to each satellite that does not have it yet."""
    done = progress.done()
    planned = next(step.removeprefix(PLAN) for step in done if step.startswith(PLAN))
    rows = sinks.read_stored(spark, planned, NEW_LINES)
    version = [SPEC.hash_key, SPEC.sequence]
    for name, layout in SATELLITES.items():
        if name in done:
            continue
        part = rows.select(*[column for column, _ in layout])
        if resumed:  # the append that was stopped may have left some of its rows
            held = sinks.read_stored(spark, f"{store}/{name}", layout).select(*version)
            part = part.join(held.join(rows.select(*version), version, "left_semi"), version, "left_anti")
        part.write.mode("append").parquet(f"{store}/{name}")
        progress.record(name)
    progress.finish()
    return rows


def load_numbered_lines(spark: SparkSession, stage: DataFrame, store: str) -> DataFrame:
    """Append new staged lines to both satellites in ``store`` under one number each; return them.

    The numbered lines are first recorded as a plan.  A load that was stopped
    is finished from its plan before new lines are numbered, so no line stays
    in one satellite only and none changes its number.  Rejected lines go to
    ``store``'s quarantine table.  One load at a time may run on a store.
    """
    progress = sinks.ProgressLog(spark, f"numbered satellites in {store}")
    resumed = None
    if any(step.startswith(PLAN) for step in progress.done()):
        log.info("finishing the load that was stopped")
        resumed = _append_planned(spark, store, progress, resumed=True)

    run_dir = sinks.new_run_dir(spark, "numbered")
    parsed = ingest.parse_staged(stage)
    quarantine(spark, parsed, f"{store}/quarantine")
    satellites = {name: sinks.read_stored(spark, f"{store}/{name}", layout) for name, layout in SATELLITES.items()}
    numbered.unloaded_lines(parsed, satellites["numbered_lines"], SPEC).write.parquet(f"{run_dir}/unloaded")
    fresh = spark.read.parquet(f"{run_dir}/unloaded")
    rows = numbered.continue_numbers(fresh, list(satellites.values()), SPEC)
    conform(rows, NEW_LINES).write.parquet(f"{run_dir}/plan")
    progress.record(f"{PLAN}{run_dir}/plan")
    appended = _append_planned(spark, store, progress, resumed=False)
    return appended if resumed is None else resumed.unionByName(appended)


def load_numbered_satellites(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load the staged lines into both numbered satellites; return the lines that were new.

    Without a ``store``, the satellites are first copied into working storage.
    """
    if store is None:
        store = sinks.new_run_dir(spark, "numbered_store")
        for name in SATELLITES:
            sinks.copy_table(gamelogs.read(spark, tables_dir, name), f"{store}/{name}")
    return load_numbered_lines(spark, read_stage(spark, tables_dir), store)


def number_satellites(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Number the lines of both satellites, store them with their numbers, and convert the PIT pointers.

    ``store`` gets the numbers themselves (``line_numbers``), both satellites
    and ``snopit_snapshots`` by date; the last is returned.  Numbers last: a
    later run on the same store numbers only lines that have none yet, after
    the greatest of their file.  A run that was stopped can simply be repeated.
    """
    store = store or sinks.new_run_dir(spark, "numbered_satellites")
    tables = dict(zip(("game_logs", "game_logs_copy"), gamelogs.satellites(spark, tables_dir), strict=True))
    path = f"{store}/line_numbers"
    if not sinks.path_exists(spark, path):
        spark.createDataFrame([], struct_type(LINE_NUMBERS)).write.parquet(path)
    known = sinks.read_stored(spark, path, LINE_NUMBERS)
    fresh = numbered.lines_of(list(tables.values()), SPEC).join(known, [SPEC.key, SPEC.row_id], "left_anti")
    fresh = fresh.withColumn(SPEC.hash_key, hash_key(SPEC.key))
    conform(numbered.continue_numbers(fresh, [known], SPEC), LINE_NUMBERS).write.mode("append").parquet(path)
    numbers = sinks.read_stored(spark, path, LINE_NUMBERS)
    for name, table in tables.items():
        numbered.attach_numbers(table, numbers, SPEC).write.mode("overwrite").parquet(f"{store}/{name}")
    pointers = numbered.number_pointers(gamelogs.read(spark, tables_dir, "pit_snapshots"), numbers, SPEC)
    missing = F.raise_error(F.lit("a pointer has no sequence number")).cast("long")
    guarded = pointers.withColumn(SPEC.sequence, F.when(F.col(SPEC.sequence).isNull(), missing).otherwise(F.col(SPEC.sequence)))
    target = f"{store}/snopit_snapshots"
    guarded.write.mode("overwrite").partitionBy(SPEC.snapshot_date).parquet(target)
    return sinks.read_stored(spark, target, [(SPEC.snapshot_date, "date"), *LINE_NUMBERS])
