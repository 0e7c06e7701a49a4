"""Per-key version numbering that never sorts a whole key in one task.

A version's number is its position within its key in version order: load
second ascending (NULL last), then row id ascending (NULL last).  The naive
plan -- ``row_number()`` over a window partitioned by the key -- sorts every
version of a key in one task, and one long-running log file can hold a large
share of all rows.  Here the work is split in two:

1. Count rows per ``(key, load second)`` with a partial aggregation, then run
   a window per key over those counts to get each second's offset (rows in
   earlier seconds).  A key has at most one row per distinct second, so this
   window is bounded by the time span, not by the data volume.
2. Number rows within ``(key, load second)`` and add the offset.  Offsets and
   rows meet in one window partitioned by ``(key, second)`` -- the offset row
   sorts first -- so there is no join and a single shuffle of the raw rows.

This is the one place sequence numbers are derived; snapshot loads, marts,
effectivity and checks all call :func:`with_sequence`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_sequence(
    df: DataFrame,
    key: str | list[str],
    order: str,
    tie: str | Column | list[str | Column],
    out: str = "sequence_number",
    next_order: str | None = None,
) -> DataFrame:
    """Add ``out`` (int, from 1) numbering rows per ``key`` in ``(order, tie)`` order.

    NULL keys form one group.  ``tie`` may list several columns or sort
    expressions (a bare name sorts ascending, NULL last); rows equal in key,
    ``order`` and every ``tie`` column take their numbers in either order, so
    listing the payload too makes numbering repeatable when a lost task is
    recomputed.  With ``next_order`` set, also add the
    ``order`` value of the row numbered next for the same key (NULL for the
    last row) -- the end of each version's validity interval.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_type = df.schema[order].dataType

    groups = df.groupBy(*keys, order).agg(F.count(F.lit(1)).alias("_grp_n"))
    by_key = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last())
    running = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = groups.select(
        *keys,
        order,
        (F.sum("_grp_n").over(running) - F.col("_grp_n")).alias("_grp_off"),
        F.col("_grp_n"),
        F.lead(order).over(by_key).alias("_grp_next"),
    )

    data_cols = df.columns
    data = df.select(
        *data_cols,
        F.lit(1).alias("_is_data"),
        F.lit(None).cast("long").alias("_grp_off"),
        F.lit(None).cast("long").alias("_grp_n"),
        F.lit(None).cast(order_type).alias("_grp_next"),
    )
    markers = offsets.select(
        *[F.col(c) if c in keys or c == order else F.lit(None).cast(df.schema[c].dataType).alias(c) for c in data_cols],
        F.lit(0).alias("_is_data"),
        "_grp_off",
        "_grp_n",
        "_grp_next",
    )
    ties = list(tie) if isinstance(tie, (list, tuple)) else [tie]
    in_group = Window.partitionBy(*keys, order).orderBy(
        F.col("_is_data").asc(), *[F.col(t).asc_nulls_last() if isinstance(t, str) else t for t in ties]
    )
    pos = F.row_number().over(in_group) - 1  # the marker row takes position 0
    numbered = data.unionByName(markers).select(
        *data_cols,
        "_is_data",
        pos.alias("_pos"),
        F.first("_grp_off", ignorenulls=True).over(in_group).alias("_off"),
        F.first("_grp_n", ignorenulls=True).over(in_group).alias("_n"),
        F.first("_grp_next", ignorenulls=True).over(in_group).alias("_next"),
    ).where(F.col("_is_data") == 1)

    cols = [*data_cols, (F.col("_off") + F.col("_pos")).cast("int").alias(out)]
    if next_order:
        cols.append(
            F.when(F.col("_pos") < F.col("_n"), F.col(order)).otherwise(F.col("_next")).alias(next_order)
        )
    return numbered.select(*cols)


def payload_ties(row_id: str, payload: list[str]) -> list[Column]:
    """Tie-breakers after the row id: payload ascending with NULL first.

    That is the order ``max`` over a struct uses, so the last row of a tie
    here is the row a struct ``max`` picks, and numbering and latest-row
    aggregation agree even on repeated lines with different payloads.
    """
    return [F.col(row_id).asc_nulls_last(), *[F.col(c).asc_nulls_first() for c in payload]]
