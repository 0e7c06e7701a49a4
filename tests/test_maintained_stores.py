"""Jobs that keep a store from run to run: repeated runs, and restarts after a stop at any step."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from temporal_marts.plans import housekeeping, load_jobs, nightly, numbered_jobs, publish_jobs
from temporal_marts.sources import gamelogs, sinks
from tests.compare import spark_rows


def rows(df):
    return sorted(map(str, spark_rows(df)))


def stop_at(monkeypatch, step: str):
    """Made up for the test: the job dies just before it records ``step``."""
    real = sinks.ProgressLog.record

    def record(self, chunk):
        if chunk == step:
            raise RuntimeError("stopped")
        real(self, chunk)

    monkeypatch.setattr(sinks.ProgressLog, "record", record)


def numbered_store(spark, tables, folder) -> str:
    for name in numbered_jobs.SATELLITES:
        sinks.copy_table(gamelogs.read(spark, tables, name), f"{folder}/{name}")
    return str(folder)


@pytest.mark.parametrize("step", ["numbered_lines", "numbered_events", sinks.ProgressLog.FINISHED])
def test_both_numbered_satellites_get_every_line(spark, sf001, tmp_path, monkeypatch, step):
    store = numbered_store(spark, sf001, tmp_path)
    stored = lambda name: sinks.read_stored(spark, f"{store}/{name}", numbered_jobs.SATELLITES[name])
    before = {name: stored(name).count() for name in numbered_jobs.SATELLITES}
    expected = rows(numbered_jobs.load_numbered_satellites(spark, sf001))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        stop_at(patch, step)
        numbered_jobs.load_numbered_satellites(spark, sf001, store)
    appended = numbered_jobs.load_numbered_satellites(spark, sf001, store)
    assert rows(appended) == expected
    for name in numbered_jobs.SATELLITES:
        assert stored(name).count() == before[name] + len(expected)
        version = ["dv_hashkey_hub_account", "sequence_number", "load_ltz"]
        assert appended.select(*version).exceptAll(stored(name).select(*version)).count() == 0
    assert numbered_jobs.load_numbered_satellites(spark, sf001, store).count() == 0


def snapshot_store(spark, tables, folder) -> str:
    for name in housekeeping.TABLES:
        sinks.copy_table(gamelogs.read(spark, tables, name), f"{folder}/{name}", partition_by="snapshotdate")
    return str(folder)


def test_housekeeping_restart_audits_removed_dates(spark, sf001, tmp_path, monkeypatch):
    store = snapshot_store(spark, sf001, tmp_path)
    expected = rows(housekeeping.snapshot_housekeeping(spark, sf001))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        stop_at(patch, sinks.ProgressLog.FINISHED)
        housekeeping.snapshot_housekeeping(spark, sf001, store=store)
    # All dates are gone by now, and the audit is written.
    assert rows(housekeeping.snapshot_housekeeping(spark, sf001, store=store)) == expected
    audit = spark.read.parquet(f"{store}/snapshot_audit")
    assert audit.count() == len(expected)
    for name, layout in housekeeping.TABLES.items():
        held = gamelogs.read(spark, sf001, name).join(audit.filter("kept").filter(F.col("table_name") == name), "snapshotdate", "left_semi")
        assert rows(sinks.read_stored(spark, f"{store}/{name}", layout)) == rows(held.select(*[c for c, _ in layout]))
    again = housekeeping.snapshot_housekeeping(spark, sf001, store=store)
    assert again.filter("NOT kept").count() == 0


def test_two_nights_on_one_store(spark, sf001, tmp_path):
    nights = [nightly.nightly_refresh(spark, sf001, day, str(tmp_path / "store")) for day in ("2024-03-30", dt.date(2024, 3, 31))]
    first, second = ({r.object_name: r.row_count for r in night.collect()} for night in nights)
    assert second["appended_lines"] == 0 < first["appended_lines"]
    assert first["pit_snapshots"] == second["pit_snapshots"]
    pit = spark.read.parquet(str(tmp_path / "store" / "pit_snapshots"))
    dates = {r[0] for r in pit.select("snapshotdate").distinct().collect()}
    assert {dt.date(2024, 3, 30), dt.date(2024, 3, 31)} <= dates


def test_first_day_of_the_as_of_table(spark, sf001, tmp_path):
    day = dt.date(2024, 1, 1)
    found = load_jobs.pit_as_of_daily_refresh(spark, sf001, day, str(tmp_path / "as_of"))
    whole = load_jobs.pit_as_of_backfill(spark, sf001, start=day, end=day)
    assert rows(found) == rows(whole)


def test_as_of_function_sees_later_rows_and_other_sessions(spark, sf001, tmp_path):
    tables = ("pit_snapshots", "game_logs", "game_logs_copy")
    for name in tables:
        sinks.copy_table(gamelogs.read(spark, sf001, name), f"{tmp_path}/{name}.parquet")
    publish_jobs.register_as_of_function(spark, str(tmp_path))
    call = f"SELECT * FROM {publish_jobs.AS_OF_FUNCTION}(DATE'2024-03-03')"
    ask = lambda: publish_jobs.query_marts(spark.newSession(), call).count()
    before = ask()
    pit = gamelogs.read(spark, sf001, "pit_snapshots").filter("snapshotdate = DATE'2024-03-03'")
    pit.write.mode("append").parquet(f"{tmp_path}/pit_snapshots.parquet")
    assert ask() == 2 * before > 0
    assert spark.catalog.currentDatabase() == "default"


def test_catch_up_writes_changed_dates_only(spark, sf001, tmp_path):
    logs, target = gamelogs.read(spark, sf001, "game_logs"), str(tmp_path / "pit")
    late = (F.col("load_ltz") >= "2024-03-20") & (F.col("load_ltz") < "2024-03-21")
    logs.where(~late | F.col("load_ltz").isNull()).write.parquet(f"{tmp_path}/game_logs.parquet")
    load_jobs.snapshot_catch_up(spark, str(tmp_path), target=target)
    files = lambda: {f.split("snapshotdate=")[1] for f in spark.read.parquet(target).inputFiles()}
    first = files()
    load_jobs.snapshot_catch_up(spark, str(tmp_path), target=target)
    assert files() == first
    logs.where(late).write.mode("append").parquet(f"{tmp_path}/game_logs.parquet")
    found = load_jobs.snapshot_catch_up(spark, str(tmp_path), target=target)
    assert {f[:10] for f in first - files()} == {f"2024-03-{day}" for day in range(20, 32)}
    whole = load_jobs.snapshot_refresh(spark, sf001).where("snapshotdate >= DATE'2024-03-01'")
    assert rows(found) == rows(whole)
