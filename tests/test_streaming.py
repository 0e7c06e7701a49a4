"""Streaming upkeep and ingest end equal to their batch answers, in any batching."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from temporal_marts.plans import as_of_jobs
from temporal_marts.plans.reference_sql import load
from temporal_marts.sources import gamelogs, sinks
from temporal_marts.sources.change_table import ChangeTable
from temporal_marts.streaming import as_of_stream, ingest_stream
from tests.compare import assert_same, duck, spark_rows


def _rows(df):
    return sorted(spark_rows(df), key=lambda r: tuple((v is None, str(v)) for v in r))


def _split(df, path: str, files: int, order) -> None:
    """Write ``df`` as ``files`` Parquet files, each a slice of ``order``."""
    df.repartitionByRange(files, order).write.parquet(path)


def _scrambled_satellites(spark, tables_dir: str, root: str, files: int = 6):
    """Both satellites split into files in a scrambled order, so that later
    files hold rows loaded days before rows of earlier files."""
    dirs = []
    for name in ("game_logs", "game_logs_copy"):
        path = f"{root}/{name}"
        df = gamelogs.read(spark, tables_dir, name)
        _split(df, path, files, F.xxhash64("log_file_name", "log_file_row_id", "load_ltz"))
        dirs.append(path)
    return tuple(dirs)


def test_stream_pit_as_of_equals_batch_over_many_batches(spark, sf001):
    root = f"{sinks.work_root(spark)}/tests/stream-{uuid.uuid4().hex[:8]}"
    dirs = _scrambled_satellites(spark, sf001, root)
    streamed = as_of_stream.stream_pit_as_of(
        spark, sf001, work_dir=f"{root}/work", max_files_per_trigger=1, satellite_dirs=dirs, compact_every=4
    )
    assert _rows(streamed) == _rows(as_of_jobs.pit_as_of(spark, sf001))


def test_stream_pit_as_of_restart_adds_late_files(spark, sf001):
    root = f"{sinks.work_root(spark)}/tests/restart-{uuid.uuid4().hex[:8]}"
    first = []
    for name in ("game_logs", "game_logs_copy"):
        df = gamelogs.read(spark, sf001, name).withColumn("_h", F.pmod(F.xxhash64("log_file_name", "log_file_row_id"), F.lit(2)))
        df.where("_h = 0").drop("_h").write.parquet(f"{root}/{name}/part_a")
        df.where("_h = 1").drop("_h").write.parquet(f"{root}/late/{name}")
        first.append(f"{root}/{name}/part_a")
    work = f"{root}/work"
    as_of_stream.stream_pit_as_of(spark, sf001, work_dir=work, satellite_dirs=tuple(first))
    # The second half arrives later, in the same folders the stream watches.
    for name, folder in zip(("game_logs", "game_logs_copy"), first):
        spark.read.parquet(f"{root}/late/{name}").write.mode("append").parquet(folder)
    resumed = as_of_stream.stream_pit_as_of(spark, sf001, work_dir=work, satellite_dirs=tuple(first))
    assert _rows(resumed) == _rows(as_of_jobs.pit_as_of(spark, sf001))


def test_late_row_rewrites_its_own_key_only(spark, sf001, tmp_path):
    work = str(tmp_path / "work")
    dirs = tuple(str(tmp_path / name) for name in ("game_logs", "game_logs_copy"))
    for name, folder in zip(("game_logs", "game_logs_copy"), dirs):
        gamelogs.read(spark, sf001, name).write.parquet(folder)
    before = as_of_stream.stream_pit_as_of(spark, sf001, work_dir=work, satellite_dirs=dirs)
    late = gamelogs.read(spark, sf001, "game_logs").where("log_file_name IS NOT NULL AND load_ltz < '2024-02-01'").limit(1).persist()
    late.write.mode("append").parquet(dirs[0])
    key = late.first().log_file_name
    table = as_of_stream.pit_table(spark, work)
    expected = before.where(F.col("log_file_name") == key).count()
    as_of_stream.stream_pit_as_of(spark, sf001, work_dir=work, satellite_dirs=dirs)
    last = spark.read.parquet(f"{table.path}/changes").agg(F.max("_version")).first()[0]
    change = table.change(last)
    assert change.count() == expected and {r[0] for r in change.select("log_file_name").distinct().collect()} == {key}


def test_change_table_reads_alike_before_and_after_compaction(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(r, "k string, v int")
    table = ChangeTable(spark, str(tmp_path / "table"), rows(("", 0)).schema, ["k"])
    assert table.current().count() == 0
    table.record(rows(("a", 1), ("a", 2), ("b", 1)), 0)
    table.record(rows(("b", 5)), 1)
    expected = [("a", 1), ("a", 2), ("b", 5)]
    assert _rows(table.current()) == expected
    table.compact(1)
    table.record(rows(("b", 5)), 1)  # a replay
    assert _rows(table.current()) == expected
    table.record(rows(("a", 7)), 2)
    assert _rows(table.current()) == [("a", 7), ("b", 5)]


def test_stream_ingest_restart_repeats_nothing(spark, sf001):
    root = f"{sinks.work_root(spark)}/tests/ingest-restart-{uuid.uuid4().hex[:8]}"
    work = f"{root}/work"
    first = ingest_stream.stream_ingest_staged_logs(spark, sf001, work_dir=work)
    n = first.count()
    again = ingest_stream.stream_ingest_staged_logs(spark, sf001, work_dir=work)
    assert again.count() == n
    satellite = spark.read.parquet(f"{work}/game_logs")
    assert satellite.count() == gamelogs.read(spark, sf001, "game_logs").count() + n
