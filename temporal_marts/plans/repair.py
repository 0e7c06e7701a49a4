"""Append lines that one satellite missed, and correct the stored true point-in-time table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporal_marts.operators import as_of
from temporal_marts.plans.common import SPAN_END, SPAN_START, log, log_satellites
from temporal_marts.sources import gamelogs, sinks

SPEC = gamelogs.LOGS
LINE = [SPEC.key, SPEC.row_id]
PIT_KEY = ["as_of", SPEC.key]
PLAN = "plan "
CHANGES = [
    ("as_of", "date"), (SPEC.hash_key, "binary"), (SPEC.key, "string"), ("old_load_ltz", "timestamp"), ("old_sequence", "int"),
    ("new_load_ltz", "timestamp"), ("new_sequence", "int"),
]


def pointer_changes(missed: DataFrame, pit: DataFrame, start, end) -> DataFrame:
    """How the second satellite's pointers in ``pit`` move once it holds the ``missed`` rows.

    The missed rows alone form a small as-of table: how many of them a key has
    by each date, and the latest.  Counts add up and the later time wins.
    """
    added = as_of.as_of_pit([(missed, SPEC, [])], start, end).select(
        *PIT_KEY, F.col("s1_load_ltz").alias("_load"), F.col("s1_sequence").alias("_rows")
    )
    return pit.join(added, PIT_KEY).select(
        "as_of",
        SPEC.hash_key,
        SPEC.key,
        F.col("s2_load_ltz").alias("old_load_ltz"),
        F.col("s2_sequence").alias("old_sequence"),
        F.greatest("s2_load_ltz", "_load").alias("new_load_ltz"),
        (F.coalesce("s2_sequence", F.lit(0)) + F.col("_rows")).cast("int").alias("new_sequence"),
    )


def _plan(spark: SparkSession, first: DataFrame, second: DataFrame, pit: DataFrame, folder: str, start, end) -> None:
    """Write what the repair will append and change, before it touches either table."""
    filled = F.col(SPEC.key).isNotNull() & F.col(SPEC.row_id).isNotNull()
    first.where(filled).join(second.select(*LINE), LINE, "left_anti").write.parquet(f"{folder}/missed")
    missed = sinks.read_stored(spark, f"{folder}/missed", gamelogs.SATELLITE)
    pointer_changes(missed, pit, start, end).write.parquet(f"{folder}/changes")
    changes = sinks.read_stored(spark, f"{folder}/changes", CHANGES)
    since = changes.agg(F.min("as_of")).first()[0]
    # Dates before the first change keep their files.
    touched = pit.where(F.col("as_of") >= F.lit(since).cast("date"))
    changed = F.col("new_sequence").isNotNull()
    corrected = touched.join(changes.select(*PIT_KEY, "new_load_ltz", "new_sequence"), PIT_KEY, "left").withColumns(
        {
            "s2_load_ltz": F.when(changed, F.col("new_load_ltz")).otherwise(F.col("s2_load_ltz")),
            "s2_sequence": F.when(changed, F.col("new_sequence")).otherwise(F.col("s2_sequence")),
        }
    )
    corrected.select(*[name for name, _ in gamelogs.TRUE_PIT]).write.parquet(f"{folder}/corrected")


def repair(spark: SparkSession, first: DataFrame, second_path: str, pit_path: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Append to the table at ``second_path`` what it lacks of ``first`` and correct the dates at ``pit_path``.

    Returns the changed pointers.  Everything is planned first, so a repair
    that was stopped is finished from its plan by the next call, which leaves
    both tables in agreement.  A repair without missed lines changes nothing.
    """
    progress = sinks.ProgressLog(spark, f"repair of {second_path} and {pit_path}")
    done = progress.done()
    folder = next((step.removeprefix(PLAN) for step in done if step.startswith(PLAN)), None)
    resumed = folder is not None
    second = sinks.read_stored(spark, second_path, gamelogs.SATELLITE)
    if not resumed:
        folder = sinks.new_run_dir(spark, "repair")
        _plan(spark, first, second, sinks.read_stored(spark, pit_path, gamelogs.TRUE_PIT), folder, start, end)
        progress.record(f"{PLAN}{folder}")
    if "appended" not in done:
        missed = sinks.read_stored(spark, f"{folder}/missed", gamelogs.SATELLITE)
        if resumed:  # the stopped append may have left some of its rows, repeats among them
            missed = missed.exceptAll(second.join(missed.select(*LINE), LINE, "left_semi").select(*missed.columns))
        missed.write.mode("append").parquet(second_path)
        progress.record("appended")
    corrected = sinks.read_stored(spark, f"{folder}/corrected", gamelogs.TRUE_PIT)
    sinks.replace_partitions(spark, corrected, pit_path, "as_of", spread_by=[SPEC.key])
    progress.finish()
    log.info("repaired %s", second_path)
    return sinks.read_stored(spark, f"{folder}/changes", CHANGES)


def repair_second_satellite(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Give the second satellite the lines it missed; return the point-in-time pointers that moved.

    ``store`` holds the tables to repair, ``game_logs_copy`` and ``pit_as_of``.
    Without it, both are first built in working storage.
    """
    if store is None:
        store = sinks.new_run_dir(spark, "repair_store")
        sinks.copy_table(gamelogs.read(spark, tables_dir, "game_logs_copy"), f"{store}/game_logs_copy")
        whole = as_of.as_of_pit(log_satellites(spark, tables_dir), SPAN_START, SPAN_END)
        sinks.replace_partitions(spark, whole, f"{store}/pit_as_of", "as_of", spread_by=[SPEC.key])
    return repair(spark, gamelogs.read(spark, tables_dir, "game_logs"), f"{store}/game_logs_copy", f"{store}/pit_as_of")
