"""Jobs that write stored tables: results, reruns and restarts."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from temporal_marts.plans import (
    compact_jobs,
    erasure,
    housekeeping,
    ingest_jobs,
    load_jobs,
    nightly,
    numbered_jobs,
    player_jobs,
    publish_jobs,
    repair,
)
from temporal_marts.plans.reference_sql import load
from temporal_marts.sources import sinks
from tests.compare import assert_same, duck, spark_rows

WRITE_JOBS = {
    "load_pit_snapshot": load_jobs.load_pit_snapshot,
    "load_snopit_snapshot": load_jobs.load_snopit_snapshot,
    "first_snapshot_load": load_jobs.first_snapshot_load,
    "snapshot_refresh": load_jobs.snapshot_refresh,
    "snapshot_catch_up": load_jobs.snapshot_catch_up,
    "backfill_snopit_range": load_jobs.backfill_snopit_range,
    "snapshot_backfill_weekly": load_jobs.snapshot_backfill_weekly,
    "snapshot_retention": load_jobs.snapshot_retention,
    "retention_weekly": load_jobs.retention_weekly,
    "snapshot_layout": load_jobs.snapshot_layout,
    "refresh_grain_tables": load_jobs.refresh_grain_tables,
    "refresh_audit": load_jobs.refresh_audit,
    "build_calendar_table": load_jobs.build_calendar_table,
    "hub_account_load": load_jobs.hub_account_load,
    "pit_as_of_daily_refresh": load_jobs.pit_as_of_daily_refresh,
    "ingest_staged_logs": ingest_jobs.ingest_staged_logs,
    "quarantine_staged_lines": ingest_jobs.quarantine_staged_lines,
    "sql_as_of_function": publish_jobs.sql_as_of_function,
    "publish_information_marts": publish_jobs.publish_information_marts,
    "verify_snapshot_load": nightly.verify_snapshot_load,
    "week_end_activity": publish_jobs.week_end_activity,
    "load_numbered_satellites": numbered_jobs.load_numbered_satellites,
    "number_satellites": numbered_jobs.number_satellites,
    "repair_second_satellite": repair.repair_second_satellite,
    "purge_player": erasure.purge_player,
    "compact_pit_snapshots": compact_jobs.compact_pit_snapshots,
    "player_address_satellite": player_jobs.player_address_satellite,
    "snapshot_housekeeping": housekeeping.snapshot_housekeeping,
}

# Rows equal in key, load second and row id may swap sequence numbers; on
# the odd tables such repeats carry different payloads, so compare only the
# columns the version order fixes.
TIE_FREE = {}


def _fresh(spark, label):
    return f"{sinks.work_root(spark)}/tests/{label}-{uuid.uuid4().hex[:8]}"


def _copy(spark, tables_dir, name, label):
    return load_jobs._working_copy(spark, tables_dir, name, label)


def _rows(df):
    return sorted(spark_rows(df), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("job,table", [
    (load_jobs.load_pit_snapshot, "pit_snapshots"),
    (load_jobs.load_snopit_snapshot, "snopit_snapshots"),
    (load_jobs.snapshot_refresh, "pit_snapshots"),
    (load_jobs.backfill_snopit_range, "snopit_snapshots"),
    (load_jobs.snapshot_retention, "pit_snapshots"),
])
def test_rerun_leaves_stored_table_unchanged(spark, sf001, job, table):
    target = _copy(spark, sf001, table, "rerun")
    first = _rows(job(spark, sf001, target=target))
    second = _rows(job(spark, sf001, target=target))
    assert first == second


def test_restart_after_stop_equals_uninterrupted_backfill(spark, sf001, monkeypatch):
    whole = _copy(spark, sf001, "pit_snapshots", "whole")
    expected = _rows(load_jobs.snapshot_refresh(spark, sf001, target=whole))

    target = _copy(spark, sf001, "pit_snapshots", "stopped")
    real = sinks.ProgressLog.record
    calls = {"n": 0}

    def stop_after_two(self, chunk):
        calls["n"] += 1
        if calls["n"] > 2:
            raise RuntimeError("stopped")  # made up for the test: a job killed mid-run
        real(self, chunk)

    monkeypatch.setattr(sinks.ProgressLog, "record", stop_after_two)
    with pytest.raises(RuntimeError):
        load_jobs.snapshot_refresh(spark, sf001, target=target)
    monkeypatch.setattr(sinks.ProgressLog, "record", real)
    assert _rows(load_jobs.snapshot_refresh(spark, sf001, target=target)) == expected



def test_as_of_backfill_equals_one_pass_and_survives_a_stop(spark, sf001, monkeypatch):
    from temporal_marts.plans.reference_sql import load
    from tests.compare import assert_same, duck

    whole = load_jobs.pit_as_of_backfill(spark, sf001, target=_fresh(spark, "asof_whole"), chunk_days=10)
    assert_same(whole, duck(sf001), load("pit_as_of"))

    target = _fresh(spark, "asof_stopped")
    real = sinks.ProgressLog.record
    calls = {"n": 0}

    def stop_after_three(self, chunk):
        calls["n"] += 1
        if calls["n"] > 3:
            raise RuntimeError("stopped")  # made up for the test: a job killed mid-run
        real(self, chunk)

    monkeypatch.setattr(sinks.ProgressLog, "record", stop_after_three)
    with pytest.raises(RuntimeError):
        load_jobs.pit_as_of_backfill(spark, sf001, target=target, chunk_days=10)
    monkeypatch.setattr(sinks.ProgressLog, "record", real)
    assert _rows(load_jobs.pit_as_of_backfill(spark, sf001, target=target, chunk_days=10)) == _rows(whole)

def test_ingest_rerun_appends_nothing(spark, sf001):
    sat = _fresh(spark, "sat")
    from temporal_marts.sources import gamelogs

    sinks.copy_table(gamelogs.read(spark, sf001, "game_logs"), sat)
    first = ingest_jobs.ingest_staged_logs(spark, sf001, satellite_path=sat)
    assert first.count() > 0
    again = ingest_jobs.ingest_staged_logs(spark, sf001, satellite_path=sat)
    assert again.count() == 0
    total = spark.read.parquet(sat).count()
    assert total == gamelogs.read(spark, sf001, "game_logs").count() + first.count()


def test_hub_rerun_adds_no_rows(spark, sf001):
    hub = _fresh(spark, "hub")
    n = load_jobs.hub_account_load(spark, sf001, hub_table=hub).count()
    assert load_jobs.hub_account_load(spark, sf001, hub_table=hub).count() == n


def test_as_of_refresh_rerun_is_stable(spark, sf001):
    target = _fresh(spark, "asof")
    first = _rows(load_jobs.pit_as_of_daily_refresh(spark, sf001, target=target))
    assert _rows(load_jobs.pit_as_of_daily_refresh(spark, sf001, target=target)) == first


def test_snopit_load_refuses_null_sequence(spark, sf001):
    from temporal_marts.sources import gamelogs

    target = _copy(spark, sf001, "snopit_snapshots", "nullseq")
    rows = gamelogs.read(spark, sf001, "snopit_snapshots").withColumn("sequence_number", F.lit(None).cast("int"))
    with pytest.raises(Exception, match="NULL sequence"):
        sinks.replace_partitions(spark, load_jobs._no_null_sequence(rows), target, "snapshotdate")


def test_layout_partitions_by_date_and_prunes(spark, sf001):
    target = _fresh(spark, "layout")
    df = load_jobs.snapshot_layout(spark, sf001, target=target)
    one = df.where("snapshotdate = DATE'2024-03-03'")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshotdate" in plan
    assert "= 2024-03-03)]" in plan.split("PartitionFilters:")[1].split("\n")[0]


def test_layout_reads_few_rows_for_one_entity(spark, sf001):
    df = load_jobs.snapshot_layout(spark, sf001, target=_fresh(spark, "layout_entity"), row_group_bytes=16 << 10)
    total, some_key = df.count(), df.agg({"dv_hashkey_hub_account": "min"}).first()[0]

    def rows_and_rows_read(key: bytes) -> tuple[int, int]:
        history = df.where(F.col("dv_hashkey_hub_account") == F.lit(bytearray(key)))
        rows = len(history.collect())
        scan = history._jdf.queryExecution().executedPlan().collectLeaves().head()
        return rows, scan.metrics().apply("numOutputRows").value()

    rows, read = rows_and_rows_read(bytes(some_key))
    assert 0 < rows <= read < total / 2
    assert rows_and_rows_read(bytes([128]) * 16) == (0, 0)
