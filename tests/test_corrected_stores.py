"""Jobs that number, repair, erase from and compact stored tables: restarts, reruns and exact restores."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from temporal_marts.operators.as_of import as_of_pit
from temporal_marts.operators.players import purchase_context
from temporal_marts.plans import compact_jobs, erasure, numbered_jobs, repair
from temporal_marts.plans.common import SPAN_END, SPAN_START
from temporal_marts.sources import gamelogs, sinks
from temporal_marts.sources.layouts import struct_type
from tests.test_maintained_stores import rows, stop_at


def test_numbers_last_when_lines_arrive(spark, sf001, tmp_path):
    tables, store = str(tmp_path / "tables"), str(tmp_path / "store")
    logs = gamelogs.read(spark, sf001, "game_logs")
    late = F.pmod("log_file_row_id", F.lit(3)) == 0
    for name in ("game_logs", "game_logs_copy", "pit_snapshots"):
        gamelogs.read(spark, sf001, name).where(~late).write.parquet(f"{tables}/{name}.parquet")
    numbered_jobs.number_satellites(spark, tables, store)
    stored = lambda: spark.read.parquet(f"{store}/line_numbers")
    first = rows(stored())
    logs.where(late).write.mode("append").parquet(f"{tables}/game_logs.parquet")
    numbered_jobs.number_satellites(spark, tables, store)
    assert set(first) < set(rows(stored()))
    found = stored().groupBy("log_file_name").agg(F.count("*").alias("n"), F.count_distinct("sequence_number").alias("d"), F.max("sequence_number").alias("m"))
    assert found.where("n != d OR n != m").count() == 0
    satellite = spark.read.parquet(f"{store}/game_logs")
    assert satellite.count() == gamelogs.read(spark, tables, "game_logs").count()
    assert satellite.where("sequence_number IS NULL AND log_file_name IS NOT NULL AND log_file_row_id IS NOT NULL").count() == 0


@pytest.mark.parametrize("step", ["appended", sinks.ProgressLog.FINISHED])
def test_repair_leaves_both_tables_in_agreement(spark, sf001, tmp_path, monkeypatch, step):
    store = str(tmp_path)
    first, second = gamelogs.satellites(spark, sf001)
    sats = lambda copy: [(first, gamelogs.LOGS, []), (copy, gamelogs.LOGS, [])]
    sinks.copy_table(second, f"{store}/game_logs_copy")
    sinks.replace_partitions(spark, as_of_pit(sats(second), SPAN_START, SPAN_END), f"{store}/pit_as_of", "as_of")
    expected = rows(repair.repair_second_satellite(spark, sf001))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        stop_at(patch, step)
        repair.repair_second_satellite(spark, sf001, store)
    assert rows(repair.repair_second_satellite(spark, sf001, store)) == expected
    repaired = sinks.read_stored(spark, f"{store}/game_logs_copy", gamelogs.SATELLITE)
    line = ["log_file_name", "log_file_row_id"]
    missed = first.dropna(subset=line).join(second, line, "left_anti").select(*second.columns)
    assert rows(repaired) == rows(second.unionByName(missed))
    corrected = lambda: rows(sinks.read_stored(spark, f"{store}/pit_as_of", gamelogs.TRUE_PIT))
    assert corrected() == rows(as_of_pit(sats(repaired), SPAN_START, SPAN_END))
    assert repair.repair_second_satellite(spark, sf001, store).count() == 0
    assert corrected() == rows(as_of_pit(sats(repaired), SPAN_START, SPAN_END))


def test_erasure_is_finished_after_a_stop(spark, odd, tmp_path, monkeypatch):
    store, login = str(tmp_path), "svc_loadtest_bot"
    for name in erasure.TABLES:
        sinks.copy_table(gamelogs.read(spark, odd, name), f"{store}/{name}", "snapshotdate" if name == "numbered_snapshots" else None)
    expected = erasure.purge_player(spark, odd)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        stop_at(patch, "numbered_events")
        erasure.purge_player(spark, odd, store=store)
    assert rows(erasure.purge_player(spark, odd, store=store)) == rows(expected)
    events = gamelogs.read(spark, odd, "numbered_events").where(F.col("user_login") == login)
    for name, layout in erasure.TABLES.items():
        before = gamelogs.read(spark, odd, name)
        stay = before.join(events.select(*erasure.VERSION), erasure.VERSION, "left_anti").select(*before.columns)
        if name == "numbered_events":
            stay = stay.where(~F.col("user_login").eqNullSafe(F.lit(login)))
        assert rows(sinks.read_stored(spark, f"{store}/{name}", layout)) == rows(stay)
    assert erasure.purge_player(spark, odd, store=store).where("removed_rows > 0").count() == 0


def test_compact_snapshots_restore_exactly(spark, odd, tmp_path):
    compact_jobs.compact_pit_snapshots(spark, odd, str(tmp_path))
    stored = gamelogs.read(spark, odd, "pit_snapshots")
    days = [r[0] for r in stored.select("snapshotdate").distinct().collect()]
    for day in [*days[:4], None, max(d for d in days if d) - dt.timedelta(days=400)]:
        restored = compact_jobs.restore_pit_snapshot(spark, str(tmp_path), day)
        assert rows(restored) == rows(stored.where(F.col("snapshotdate").eqNullSafe(F.lit(day).cast("date"))))


def test_purchase_ignores_what_arrives_later(spark):
    noon = dt.datetime(2024, 1, 5, 12)
    at = lambda hours: noon + dt.timedelta(hours=hours)
    load = lambda hours: at(hours).replace(tzinfo=dt.timezone.utc)
    # Made up for the test: log lines of one player around a purchase at noon.
    lines = [
        ("f", 1, load(-20), at(-30), "login", "p", "1.1.1.1"),
        ("f", 2, load(1), at(-2), "purchase", "p", "2.2.2.2"),
        ("f", 3, load(-1), at(-3), "chat", "p", None),
        ("f", 4, None, at(0), "purchase", "p", "3.3.3.3"),
        ("f", 5, load(0), at(-1), "chat", "p", "4.4.4.4"),
    ]
    events = spark.createDataFrame(lines, struct_type(gamelogs.SATELLITE))
    found = {r.log_file_row_id: r for r in purchase_context(events).collect()}
    assert tuple(found[4])[4:] == (2, 0, at(-3), None)
    assert tuple(found[2])[4:] == (1, 0, at(-30), "1.1.1.1")
