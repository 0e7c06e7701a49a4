"""Full-copy snapshots stored once per run of dates instead of once per date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST, LAST, COPIES = "first_snapshotdate", "last_snapshotdate", "copies"
# Longest list of copies that a single row is expanded into at once.
BLOCK = 65_536


def snapshot_dates(snapshots: DataFrame, date: str = "snapshotdate") -> DataFrame:
    """The distinct snapshot dates with their position in time."""
    dates = snapshots.where(F.col(date).isNotNull()).select(date).distinct()
    # One row per calendar day, so a single task can number them.
    return dates.withColumn("position", F.row_number().over(Window.orderBy(date)))


def compact(snapshots: DataFrame, dates: DataFrame, date: str = "snapshotdate") -> DataFrame:
    """One row per pointer and run of neighbouring snapshot dates that hold it equally often.

    A pointer is everything but the date.  Rows without a date form runs of
    their own, without ends.  ``dates`` comes from :func:`snapshot_dates`.
    """
    pointer = [c for c in snapshots.columns if c != date]
    held = snapshots.groupBy(*pointer, date).agg(F.count("*").alias(COPIES))
    # At most one row per calendar day is broadcast.
    placed = held.join(F.broadcast(dates), date, "left").withColumn("_dated", F.col(date).isNotNull())
    # Within a run, position and rank grow together, so their difference stays the same.
    alike = [*pointer, COPIES, "_dated"]
    rank = F.row_number().over(Window.partitionBy(*alike).orderBy("position"))
    return (
        placed.withColumn("_run", F.col("position") - rank)
        .groupBy(*alike, "_run")
        .agg(F.min(date).alias(FIRST), F.max(date).alias(LAST))
        .select(*pointer, COPIES, FIRST, LAST)
    )


def restore(compacted: DataFrame, dates: DataFrame, day, date: str = "snapshotdate") -> DataFrame:
    """The rows of snapshot date ``day``, repeats included; with None, the rows without a date.

    A day that had no snapshot gives no rows, even inside a run.
    """
    if day is None:
        held = compacted.where(F.col(FIRST).isNull())
    else:
        lit = F.lit(day).cast("date")
        held = compacted.where((F.col(FIRST) <= lit) & (F.col(LAST) >= lit)).withColumn(date, lit)
        held = held.join(F.broadcast(dates), date, "left_semi")
    pointer = [c for c in compacted.columns if c not in (COPIES, FIRST, LAST)]
    blocks = held.withColumn("_start", F.explode(F.sequence(F.lit(0).cast("long"), F.col(COPIES) - 1, F.lit(BLOCK).cast("long"))))
    size = F.least(F.col(COPIES) - F.col("_start"), F.lit(BLOCK)).cast("int")
    return blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), size))).select(
        *pointer, F.lit(day).cast("date").alias(date)
    )
