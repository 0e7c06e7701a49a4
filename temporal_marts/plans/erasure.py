"""Erase one player from the numbered satellites and from every snapshot that points at their versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporal_marts.plans.common import log
from temporal_marts.sources import gamelogs, sinks

SPEC = gamelogs.LOGS
DATE = SPEC.snapshot_date
VERSION = [SPEC.hash_key, SPEC.sequence]
TABLES = {
    "numbered_lines": gamelogs.NUMBERED_LINES,
    "numbered_events": gamelogs.NUMBERED_EVENTS,
    "numbered_snapshots": gamelogs.NUMBERED_SNAPSHOTS,
}
REPORT = [("table_name", "string"), (DATE, "date"), ("row_count", "bigint"), ("removed_rows", "bigint"), ("removed_versions", "bigint")]
PLAN = "plan "


def mark_erased(table: DataFrame, erased: DataFrame, login: str) -> DataFrame:
    """``table`` with ``_erased``: the row belongs to an erased version, or names the login itself."""
    marked = table.join(erased.withColumn("_erased", F.lit(True)), VERSION, "left")
    own = F.col("user_login").eqNullSafe(F.lit(login)) if "user_login" in table.columns else F.lit(False)
    return marked.select(*table.columns, (F.coalesce("_erased", F.lit(False)) | own).alias("_erased"))


def erasure_report(name: str, marked: DataFrame) -> DataFrame:
    """Rows held and removed, per snapshot date if the table has one."""
    day = F.col(DATE) if DATE in marked.columns else F.lit(None).cast("date")
    gone = [F.when(F.col("_erased"), F.col(c)) for c in VERSION]
    counts = marked.groupBy(day.alias(DATE)).agg(
        F.count("*").alias("row_count"),
        F.count_if("_erased").alias("removed_rows"),
        F.count_distinct(*gone).alias("removed_versions"),
    )
    return counts.select(F.lit(name).alias("table_name"), *[c for c, _ in REPORT[1:]])


def _touched(report: DataFrame) -> dict[str, dict]:
    """Per table that loses rows: the snapshot dates concerned, and whether each loses all of them."""
    out: dict[str, dict] = {}
    # One row per table and snapshot date.
    for row in report.where("removed_rows > 0").collect():
        out.setdefault(row.table_name, {})[row[DATE]] = row.row_count == row.removed_rows
    return out


def _plan(spark: SparkSession, store: str, login: str) -> str:
    """Write the report and, for tables and dates that lose rows, the rows that stay; return the folder."""
    folder = sinks.new_run_dir(spark, "erasure")
    tables = {name: sinks.read_stored(spark, f"{store}/{name}", layout) for name, layout in TABLES.items()}
    events = tables["numbered_events"].where((F.col("user_login") == login) & F.col(SPEC.hash_key).isNotNull())
    events.select(*VERSION).distinct().write.parquet(f"{folder}/versions")
    erased = spark.read.parquet(f"{folder}/versions")
    marked = {name: mark_erased(table, erased, login) for name, table in tables.items()}
    for name, rows in marked.items():
        erasure_report(name, rows).write.mode("append").parquet(f"{folder}/report")
    for name, dates in _touched(sinks.read_stored(spark, f"{folder}/report", REPORT)).items():
        stay = marked[name].where(~F.col("_erased")).drop("_erased")
        if DATE in stay.columns:
            known = F.col(DATE).isin([day for day in dates if day is not None])
            stay = stay.where(known | F.col(DATE).isNull() if None in dates else known)
        stay.write.parquet(f"{folder}/{name}")
    return folder


def erase_player(spark: SparkSession, store: str, login: str) -> DataFrame:
    """Remove every version that ``login`` has an event in from the three tables in ``store``.

    Whole versions go, repeats included, and no other number changes.  The
    rows that stay are written to a plan before any table is replaced, so a
    job that was stopped is finished by the next call.  Tables that hold
    nothing of the player are not rewritten.
    """
    progress = sinks.ProgressLog(spark, f"erasure of {login} in {store}")
    done = progress.done()
    folder = next((step.removeprefix(PLAN) for step in done if step.startswith(PLAN)), None)
    if folder is None:
        folder = _plan(spark, store, login)
        progress.record(f"{PLAN}{folder}")
    report = sinks.read_stored(spark, f"{folder}/report", REPORT)
    for name, dates in _touched(report).items():
        if name in done:
            continue
        stay = sinks.read_stored(spark, f"{folder}/{name}", TABLES[name])
        if DATE in stay.columns:
            emptied = [day for day, whole in dates.items() if whole]
            sinks.replace_partitions(spark, stay, f"{store}/{name}", DATE, clear_values=emptied)
        else:
            stay.write.mode("overwrite").parquet(f"{store}/{name}")
        progress.record(name)
        log.info("erased a player from %s", name)
    progress.finish()
    return report


def purge_player(spark: SparkSession, tables_dir: str, login: str = "svc_loadtest_bot", store: str | None = None) -> DataFrame:
    """Erase ``login`` from the numbered tables; return what each table and snapshot date held and lost.

    ``store`` holds both numbered satellites, and ``numbered_snapshots`` by
    date.  Without it, the tables are first copied into working storage.
    """
    if store is None:
        store = sinks.new_run_dir(spark, "erasure_store")
        for name in TABLES:
            sinks.copy_table(gamelogs.read(spark, tables_dir, name), f"{store}/{name}", DATE if name == "numbered_snapshots" else None)
    return erase_player(spark, store, login)
