"""New versions for satellites that store their own sequence numbers.

Stored numbers never change: new lines continue from the greatest number that
any of the satellites holds for their file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temporal_marts.functions.keys import SourceSpec, hash_key, load_second
from temporal_marts.operators.ingest import STRING_FIELDS
from temporal_marts.operators.sequence import with_sequence

# Pointers that one task joins, reduces and sorts by date: some 250 MB.
POINTERS_PER_TASK = 500_000


def unloaded_lines(parsed: DataFrame, lines: DataFrame, spec: SourceSpec) -> DataFrame:
    """Valid staged lines that the satellite ``lines`` lacks, each as first picked up.

    Of pick-ups at the same instant the smallest text counts.  A line is known
    by its file's hash key and its row number.
    """
    first = F.min(F.struct("staged_at", "raw_line", "datetime_iso8601", *STRING_FIELDS)).alias("_first")
    staged = (
        parsed.where(F.col("reason").isNull())
        .groupBy(F.col("stage_file").alias(spec.key), F.col("file_row_number").alias(spec.row_id))
        .agg(first)
        .select(
            hash_key(spec.key).alias(spec.hash_key),
            spec.key,
            spec.row_id,
            load_second("_first.staged_at").alias(spec.load_ts),
            "_first.datetime_iso8601",
            *[f"_first.{f}" for f in STRING_FIELDS],
        )
    )
    line = [spec.hash_key, spec.row_id]
    # Few stored lines are staged again; only those meet the staged ones.
    known = lines.select(*line).join(parsed.select(hash_key("stage_file").alias(line[0]), F.col("file_row_number").alias(line[1])), line, "left_semi")
    return staged.join(known, line, "left_anti")


def continue_numbers(fresh: DataFrame, satellites: Sequence[DataFrame], spec: SourceSpec) -> DataFrame:
    """``fresh`` with a gapless ``sequence_number`` per file, after the greatest one stored in any satellite."""
    files = fresh.select(spec.hash_key).distinct()
    highest = None
    for satellite in satellites:
        # Each satellite is reduced to one row a file before they meet.
        own = satellite.select(spec.hash_key, spec.sequence).join(files, spec.hash_key, "left_semi").groupBy(spec.hash_key).agg(F.max(spec.sequence).alias("_last"))
        highest = own if highest is None else highest.unionByName(own)
    last = highest.groupBy(spec.hash_key).agg(F.max("_last").alias("_last"))
    numbered = with_sequence(fresh, spec.hash_key, spec.load_ts, spec.row_id, out=spec.sequence)
    number = F.coalesce("_last", F.lit(0)) + F.col(spec.sequence)
    return numbered.join(last, spec.hash_key, "left").withColumn(spec.sequence, number.cast("long")).drop("_last")


def lines_of(satellites: Sequence[DataFrame], spec: SourceSpec) -> DataFrame:
    """Every line, a filled pair of key and row id, with the earliest second any satellite loaded it."""
    rows = None
    for satellite in satellites:
        own = satellite.select(spec.key, spec.row_id, load_second(spec.load_ts).alias(spec.load_ts))
        rows = own if rows is None else rows.unionByName(own)
    filled = F.col(spec.key).isNotNull() & F.col(spec.row_id).isNotNull()
    return rows.where(filled).groupBy(spec.key, spec.row_id).agg(F.min(spec.load_ts).alias(spec.load_ts))


def attach_numbers(satellite: DataFrame, numbers: DataFrame, spec: SourceSpec) -> DataFrame:
    """``satellite`` with its hash key and each row's number; rows that are no line get NULL."""
    line = [spec.key, spec.row_id]
    filled = F.col(spec.key).isNotNull() & F.col(spec.row_id).isNotNull()
    # Rows lacking a part of the pair stay out of the join, where they would meet in one task.
    numbered = satellite.where(filled).join(numbers.select(*line, spec.sequence), line, "left")
    other = satellite.where(~filled).withColumn(spec.sequence, F.lit(None).cast("long"))
    return numbered.unionByName(other).select(hash_key(spec.key).alias(spec.hash_key), spec.sequence, *satellite.columns)


def number_pointers(snapshots: DataFrame, numbers: DataFrame, spec: SourceSpec, rows_per_task: int = POINTERS_PER_TASK) -> DataFrame:
    """Snapshot rows as pointers by number, one per date and line.

    Only the line that a row names counts, not its stored hash key or load time.
    Repeated names shrink so well in a shuffle that its bytes say little about
    the memory a task needs, so rows are dealt out by their count.
    """
    line = [spec.key, spec.row_id]
    filled = F.col(spec.snapshot_date).isNotNull() & F.col(spec.key).isNotNull() & F.col(spec.row_id).isNotNull()
    pointers = snapshots.where(filled).select(spec.snapshot_date, *line)
    tasks = max(snapshots.sparkSession.sparkContext.defaultParallelism, -(-snapshots.count() // rows_per_task))
    return (
        pointers.repartition(tasks, *line)
        .join(numbers.select(*line, spec.sequence).repartition(tasks, *line), line)
        .dropDuplicates([spec.snapshot_date, *line])
        .select(spec.snapshot_date, hash_key(spec.key).alias(spec.hash_key), spec.sequence, *line)
    )
