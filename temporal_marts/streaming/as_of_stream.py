"""Keep the true PIT table up to date from satellites read as streams.

Both satellites are streamed and reduced, with a streaming aggregation, to
change points per ``(key, day)``: rows first visible that day and their
latest load second.  The aggregation state lives in the checkpoint and is
never dropped, so a row loaded days before rows already seen still updates
its day.  Each micro-batch emits the groups it changed.  ``foreachBatch``
records them and rebuilds the PIT rows of their keys alone; both go to change
tables (:mod:`temporal_marts.sources.change_table`), so a late row corrects
every date from its load date on and rewrites no other key.  A replay of a
batch records the same changes again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporal_marts.functions.keys import SourceSpec, as_date, load_second, loaded_by, utc_date
from temporal_marts.operators.as_of import DAY, KEY, pit_from_points
from temporal_marts.sources import gamelogs, sinks
from temporal_marts.sources.change_table import ChangeTable
from temporal_marts.sources.layouts import struct_type

COMPACT_EVERY = 32


def satellite_stream(spark: SparkSession, source_dir: str, file_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Satellite files under ``source_dir`` matching ``file_glob``, as a stream."""
    reader = spark.readStream.schema(struct_type(gamelogs.SATELLITE)).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def change_point_stream(streams: Sequence[tuple[DataFrame, SourceSpec]], start, end) -> DataFrame:
    """Streaming aggregation of satellite rows into per-(key, day) change points."""
    first, last = as_date(start), as_date(end)
    parts = []
    for k, (df, spec) in enumerate(streams, 1):
        parts.append(
            df.where(F.col(spec.key).isNotNull() & F.col(spec.load_ts).isNotNull() & loaded_by(spec.load_ts, last)).select(
                F.col(spec.key).alias(KEY),
                F.greatest(utc_date(spec.load_ts), F.lit(first)).alias(DAY),
                F.lit(k).alias("_sat"),
                load_second(spec.load_ts).alias("_sec"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    aggs = []
    for k in range(1, len(streams) + 1):
        aggs.append(F.count_if(F.col("_sat") == k).alias(f"n{k}"))
        aggs.append(F.max(F.when(F.col("_sat") == k, F.col("_sec"))).alias(f"m{k}"))
    return rows.groupBy(KEY, DAY).agg(*aggs)


def pit_table(spark: SparkSession, work_dir: str) -> ChangeTable:
    """The true PIT table that the stream maintains in ``work_dir``."""
    return ChangeTable(spark, f"{work_dir}/pit_as_of", struct_type(gamelogs.TRUE_PIT), [gamelogs.LOGS.key])


def upkeep_batch(
    spark: SparkSession, updates: DataFrame, batch_id: int, specs: Sequence[SourceSpec], end, work_dir: str,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Record one batch of changed groups and the PIT rows of their keys."""
    points = ChangeTable(spark, f"{work_dir}/change_points", updates.schema, [KEY, DAY])
    table = pit_table(spark, work_dir)
    points.record(updates, batch_id)
    touched = points.change(batch_id).select(KEY).distinct()
    if touched.isEmpty():
        return  # no row of the batch had a key and a load time
    history = points.current().join(touched, KEY, "left_semi")
    table.record(pit_from_points(history, specs, end), batch_id)
    if (batch_id + 1) % compact_every == 0:
        points.compact(batch_id)
        table.compact(batch_id)


def stream_pit_as_of(
    spark: SparkSession,
    tables_dir: str,
    start=_dt.date(2024, 1, 1),
    end=_dt.date(2024, 3, 31),
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    file_globs: tuple[str, str] = ("game_logs.parquet", "game_logs_copy.parquet"),
    satellite_dirs: tuple[str, str] | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Run the upkeep stream over both satellites until they are consumed; return the table.

    ``file_globs`` name each satellite's table in ``tables_dir``; or
    ``satellite_dirs`` gives one folder of Parquet files per satellite.  With
    many files and ``max_files_per_trigger`` the satellites arrive over many
    micro-batches.  Re-running with the same ``work_dir`` resumes from the
    checkpoint and picks up only new files.
    """
    work_dir = work_dir or sinks.new_run_dir(spark, "pit_as_of_stream")
    spec = gamelogs.LOGS
    dirs = satellite_dirs or [gamelogs.stream_path(tables_dir, pattern) for pattern in file_globs]
    file_glob = "*.parquet" if satellite_dirs else "*"
    streams = [(satellite_stream(spark, folder, file_glob, max_files_per_trigger), spec) for folder in dirs]
    updates = change_point_stream(streams, start, end)
    specs = [spec, spec]
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: upkeep_batch(spark, df, batch_id, specs, end, work_dir, compact_every))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return pit_table(spark, work_dir).current()
