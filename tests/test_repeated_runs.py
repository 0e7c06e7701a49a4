"""Repeated runs and malformed lines, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from temporal_marts.functions.event_time import parse_event_time
from temporal_marts.operators import snapshots
from temporal_marts.operators.ingest import parse_staged
from temporal_marts.plans import ingest_jobs, load_jobs
from temporal_marts.sources import gamelogs, sinks
from temporal_marts.sources.layouts import conform, layout_mismatches, struct_type
from temporal_marts.streaming import as_of_stream


def test_second_backfill_picks_up_new_rows(spark, sf001, tmp_path):
    source = gamelogs.read(spark, sf001, "game_logs").where("load_ltz is not null")
    target = str(tmp_path / "pit")
    gamelogs.read(spark, sf001, "pit_snapshots").write.partitionBy("snapshotdate").parquet(target)
    day = dt.date(2024, 3, 31)
    rebuild = lambda rows: load_jobs.backfill_range(spark, rows, target, day, day).where(F.col("snapshotdate") == day).count()
    half = source.where("log_file_row_id % 2 = 0")
    assert rebuild(half) == half.count()
    assert rebuild(source) == source.count() > half.count()


def test_progress_lasts_until_the_run_ends(spark):
    log = sinks.ProgressLog(spark, f"test {dt.datetime.now()}")
    log.record("a")
    assert log.done() == {"a"}
    log.finish()
    assert log.done() == set()
    log.record("b")
    assert log.done() == {"b"}


def test_only_one_json_object_is_accepted(spark):
    good = '{"datetime_iso8601": "2024-01-01T00:00:00Z", "user_event": "login"}'
    lines = [good, good + "]}", good + '] [{"a":1}', good + "," + good, "[]", "null", ""]
    rows = parse_staged(spark.createDataFrame([(x,) for x in lines], "raw_line string")).select("reason").collect()
    assert [r.reason for r in rows] == [None] + ["not_json"] * 6


def test_event_time_ends_with_the_value(spark):
    times = spark.createDataFrame([("2024-01-01T00:00:00Z",), ("2024-01-01T00:00:00Z\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_event_time(F.col("t"))).collect()] == [False, True]


def test_audit_returns_one_run(spark, sf001, tmp_path):
    runs = [load_jobs.refresh_audit(spark, sf001, audit_table=str(tmp_path / "audit")).count() for _ in range(2)]
    assert runs[0] == runs[1]


def test_second_ingest_repeats_no_rejected_line(spark, sf001, tmp_path):
    satellite, quarantine = str(tmp_path / "satellite"), str(tmp_path / "quarantine")
    gamelogs.read(spark, sf001, "game_logs").write.parquet(satellite)
    stage = ingest_jobs.read_stage(spark, sf001)
    held = []
    for run in ("first", "second"):
        ingest_jobs.ingest_stage(spark, stage, satellite, quarantine, str(tmp_path / run))
        held.append(spark.read.parquet(quarantine).count())
    assert held[0] == held[1] > 0


def test_stream_passes_a_batch_without_names(spark, sf001, tmp_path):
    nameless = gamelogs.read(spark, sf001, "game_logs").withColumn("log_file_name", F.lit(None).cast("string"))
    dirs = tuple(str(tmp_path / name) for name in ("a", "b"))
    for path in dirs:
        nameless.limit(5).write.parquet(path)
    run = lambda: as_of_stream.stream_pit_as_of(spark, sf001, work_dir=str(tmp_path / "work"), satellite_dirs=dirs)
    assert run().count() == 0
    gamelogs.read(spark, sf001, "game_logs").write.mode("append").parquet(dirs[0])
    assert run().count() > 0


def test_first_load_of_an_empty_source_creates_typed_tables(spark, sf001, tmp_path):
    logs = gamelogs.read(spark, sf001, "game_logs")
    for kind, layout in (("pit", gamelogs.PIT), ("snopit", gamelogs.SNOPIT)):
        target = f"{tmp_path}/{kind}"
        assert load_jobs.load_snapshot(spark, logs.limit(0), target, None, kind).count() == 0
        assert not layout_mismatches(spark.read.parquet(target), layout)
        for _ in range(2):
            assert load_jobs.load_snapshot(spark, logs, target, "2024-03-31", kind).count() == logs.count()


def made_up_lines(spark):
    """Lines of seven files and of none, loaded from January to March 2024 and made up for the test."""
    n = F.col("id")
    columns = {
        "log_file_name": F.when(n % 8 > 0, F.concat(F.lit("file "), n % 8)),
        "log_file_row_id": F.floor(n / 8),
        "load_ltz": F.timestamp_seconds(F.lit(1_704_067_200) + (n * 7919) % 7_776_000),
    }
    rows = spark.range(0, 2000, 1, 4).select(*[columns.get(c, F.lit(None)).alias(c) for c, _ in gamelogs.SATELLITE])
    return conform(rows, gamelogs.SATELLITE)


def test_a_range_is_numbered_once(spark, tmp_path, monkeypatch):
    real, calls = snapshots.numbered_versions, []
    monkeypatch.setattr(snapshots, "numbered_versions", lambda *args: calls.append(args) or real(*args))
    found = load_jobs.backfill_range(spark, made_up_lines(spark), f"{tmp_path}/snopit", "2024-03-01", "2024-03-10", "snopit")
    assert len(calls) == 1
    version = ["log_file_name", "log_file_row_id", "load_ltz"]
    assert found.select(*version, "sequence_number").distinct().count() == found.select(*version).distinct().count()


def test_a_rebuilt_date_is_written_without_a_sort(spark):
    pointers = snapshots.loaded_pointers(made_up_lines(spark), gamelogs.LOGS, "2024-03-31")
    # A write by date asks for rows ordered by date; for one date that is no work.
    one = snapshots.snapshot_from_pointers(pointers, gamelogs.LOGS, "2024-03-17").sortWithinPartitions("snapshotdate")
    assert "Sort" not in one._jdf.queryExecution().optimizedPlan().toString()


def test_rebuilt_dates_are_stored_in_version_order(spark, tmp_path):
    made_up_lines(spark).write.parquet(f"{tmp_path}/game_logs.parquet")
    sinks.copy_table(spark.createDataFrame([], struct_type(gamelogs.PIT)), f"{tmp_path}/pit", partition_by="snapshotdate")
    load_jobs.snapshot_catch_up(spark, str(tmp_path), target=f"{tmp_path}/pit")
    last = spark.read.parquet(f"{tmp_path}/pit/snapshotdate=2024-03-31")
    assert last.count() == 2000
    for file in last.inputFiles():
        stored = [(r.log_file_name or "", r.load_ltz) for r in spark.read.parquet(file).coalesce(1).collect()]
        assert stored == sorted(stored)


def test_rebuilt_dates_are_compressed_with_zstd(spark, tmp_path):
    load_jobs.backfill_range(spark, made_up_lines(spark), f"{tmp_path}/pit", "2024-03-31", "2024-03-31")
    files = [f for f in os.listdir(f"{tmp_path}/pit/snapshotdate=2024-03-31") if f.endswith(".parquet")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)
