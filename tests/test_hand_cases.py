"""Hand-sized cases: ties, NULLs, the midnight boundary and a missing copy row.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from temporal_marts.functions.keys import hash_key
from temporal_marts.operators import as_of, checks, ingest, marts, numbered, snapshots
from temporal_marts.plans import mart_jobs
from temporal_marts.sources import gamelogs
from temporal_marts.sources.layouts import struct_type

UTC = dt.timezone.utc
SPEC = gamelogs.LOGS
A_PAYLOAD = gamelogs.FIRST_SATELLITE_PAYLOAD
B_PAYLOAD = gamelogs.SECOND_SATELLITE_PAYLOAD


def ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


# (file, line, load time): two lines tied at 08:00, a line at the first
# instant of a day, one at the last second of a day, a later version, a NULL
# load time and a NULL file name.
LINES = [
    ("a.json", 1, ts(2022, 1, 1, 8, 0, 0)),
    ("a.json", 2, ts(2022, 1, 1, 8, 0, 0)),
    ("a.json", 3, ts(2022, 1, 3, 0, 0, 0)),
    ("b.json", 1, ts(2022, 1, 2, 23, 59, 59)),
    ("b.json", 2, ts(2022, 1, 31, 12, 0, 0)),
    ("c.json", 1, None),
    (None, 1, ts(2022, 1, 2, 10, 0, 0)),
]


def satellite(spark, lines=LINES):
    rows = [
        (f, r, t, dt.datetime(2022, 1, 1, 0, 0, i), f"event{i}", f"login{i}", f"10.0.0.{i}")
        for i, (f, r, t) in enumerate(lines)
    ]
    return spark.createDataFrame(rows, struct_type(gamelogs.SATELLITE))


@pytest.fixture()
def logs(spark):
    return satellite(spark)


@pytest.fixture()
def odd_logs(spark, odd):
    """The small log table with NULLs, repeated lines and repeated keys."""
    return gamelogs.read(spark, odd, "game_logs")


def test_hash_key_of_a_name(spark):
    row = spark.range(1).select(F.lower(F.hex(hash_key(F.lit("a.json")))).alias("h")).first()
    assert row.h == "e5ddac5ced73edd7bfed38b88716496e"


def test_sequence_numbers(logs):
    snap = snapshots.snopit_snapshot(logs, SPEC, dt.date(2022, 1, 31))
    got = {(r.log_file_name, r.log_file_row_id): r.sequence_number for r in snap.collect()}
    assert got == {
        ("a.json", 1): 1, ("a.json", 2): 2, ("a.json", 3): 3,
        ("b.json", 1): 1, ("b.json", 2): 2, ("c.json", 1): 1, (None, 1): 1,
    }


def test_marts_with_identical_copy(logs):
    pit = snapshots.pit_snapshot(logs, SPEC, dt.date(2022, 1, 31), gamelogs.PAYLOAD)
    snopit = snapshots.snopit_snapshot(logs, SPEC, dt.date(2022, 1, 31), gamelogs.PAYLOAD)
    assert marts.pit_mart(pit, logs, logs, SPEC, A_PAYLOAD, B_PAYLOAD).count() == 11
    assert marts.snopit_mart(snopit, logs, logs, SPEC, A_PAYLOAD, B_PAYLOAD).count() == 6


def test_marts_with_missing_copy_row(spark, logs):
    copy = satellite(spark, [line for line in LINES if line[:2] != ("b.json", 1)])
    # Keep the copy's payload aligned with the first satellite's row order.
    pit = snapshots.pit_snapshot(logs, SPEC, dt.date(2022, 1, 31), gamelogs.PAYLOAD)
    snopit = snapshots.snopit_snapshot(logs, SPEC, dt.date(2022, 1, 31), gamelogs.PAYLOAD)
    assert marts.pit_mart(pit, logs, copy, SPEC, A_PAYLOAD, B_PAYLOAD).count() == 10
    mart = marts.snopit_mart(snopit, logs, copy, SPEC, A_PAYLOAD, B_PAYLOAD)
    assert mart.count() == 5
    drift = checks.pointer_drift(snopit, logs, copy, SPEC).first()
    assert (drift.mart_rows, drift.drifted_rows) == (5, 1)


def test_duplicate_versions_after_one_and_two_loads(logs):
    one = snapshots.pit_snapshot(logs, SPEC, dt.date(2022, 1, 31), gamelogs.PAYLOAD)
    assert checks.duplicate_versions(one, SPEC).count() == 1
    assert checks.duplicate_versions(one.unionByName(one), SPEC).count() == 6
    assert checks.duplicate_versions(one.unionByName(one), SPEC, per_snapshot=True).count() == 6


def test_equal_counts_are_sorted_in_several_tasks(spark):
    twice = spark.range(4000).selectExpr(
        "DATE'2024-03-03' AS snapshotdate", "unhex(md5(CAST(id % 2000 AS STRING))) AS dv_hashkey_hub_account",
        "TIMESTAMP'2024-03-01 00:00:00' AS load_ltz",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = checks.duplicate_versions(twice, SPEC, per_snapshot=True)
        held = [n for n in found.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect() if n]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(held) == 2000 and max(held) < 1000


def test_pointers_are_dealt_out_by_their_count(spark):
    lines = spark.range(3000).selectExpr("'a.json' AS log_file_name", "id AS log_file_row_id", "id + 1 AS sequence_number")
    pointers = lines.drop("sequence_number").withColumn("snapshotdate", F.lit(dt.date(2024, 3, 3)))
    found = numbered.number_pointers(pointers.unionByName(pointers), lines, SPEC, rows_per_task=200)
    held = [n for n in found.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect() if n]
    assert sum(held) == 3000 and max(held) < 300


def test_a_filter_on_parsed_lines_does_not_repeat_the_parsing(spark, capsys):
    # Made-up staged lines: one valid, one that is no JSON.
    lines = [("a.json", 1, ts(2024, 3, 1), '{"datetime_iso8601": "2024-03-01T00:00:00Z"}'), ("a.json", 2, ts(2024, 3, 1), "lost")]
    rejected = ingest.parse_staged(spark.createDataFrame(lines, struct_type(gamelogs.STAGE)).repartition(2)).where("reason IS NOT NULL")
    assert [r.reason for r in rejected.collect()] == [ingest.NOT_JSON]
    capsys.readouterr()
    rejected.explain("extended")
    plan = capsys.readouterr().out.partition("== Optimized Logical Plan ==")[2].partition("== Physical Plan ==")[0]
    assert plan.count("sha2(") == 1


def test_as_of_pit_over_three_days(logs):
    sats = [(logs, SPEC, A_PAYLOAD), (logs, SPEC, B_PAYLOAD)]
    pit = as_of.as_of_pit(sats, dt.date(2022, 1, 1), dt.date(2022, 1, 3))
    resolved = as_of.resolve_pointers(pit, sats, by="sequence")
    got = sorted((r.as_of, r.log_file_name, r.log_file_row_id) for r in resolved.collect())
    assert got == [
        (dt.date(2022, 1, 1), "a.json", 2),
        (dt.date(2022, 1, 2), "a.json", 2), (dt.date(2022, 1, 2), "b.json", 1),
        (dt.date(2022, 1, 3), "a.json", 3), (dt.date(2022, 1, 3), "b.json", 1),
    ]
    by_time = as_of.resolve_pointers(pit, sats, by="load_time")
    assert sorted(map(tuple, by_time.collect())) == sorted(map(tuple, resolved.collect()))
    direct = as_of.direct_as_of_range(sats, dt.date(2022, 1, 1), dt.date(2022, 1, 3)).select(*resolved.columns)
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, resolved.collect()))



def test_interval_resolution_equals_resolving_every_date(logs, odd_logs):
    """Resolving intervals before expanding dates gives the per-date rows, at every grain."""
    for frame in (logs, odd_logs):
        sats = [(frame, SPEC, A_PAYLOAD), (frame, SPEC, B_PAYLOAD)]
        for grain, end in (("day", dt.date(2024, 3, 31)), ("week", dt.date(2024, 3, 31)), ("month", dt.date(2024, 6, 30))):
            start = dt.date(2021, 12, 30)
            per_date = as_of.resolve_pointers(as_of.as_of_pit(sats, start, end, grain=grain), sats)
            by_interval = as_of.resolved_as_of(sats, start, end, grain=grain).select(*per_date.columns)
            assert per_date.exceptAll(by_interval).count() == 0
            assert by_interval.exceptAll(per_date).count() == 0
            assert by_interval.count() == per_date.count()


def test_equivalence_check_sees_lost_repeated_and_altered_rows(logs, odd_logs):
    start, end = dt.date(2021, 12, 30), dt.date(2024, 3, 31)
    for frame in (logs, odd_logs):
        sats = [(frame, SPEC, A_PAYLOAD), (frame, SPEC, B_PAYLOAD)]
        assert {r.mismatched_rows for r in as_of.equivalence_by_day(sats, start, end).collect()} == {0}
        direct = as_of.direct_as_of_range(sats, end, end)
        one = direct.orderBy("log_file_name").limit(1)
        rest, n = direct.exceptAll(one), direct.count()
        altered = one.withColumn("ip_address", F.lit("altered"))
        for via_pit, found in [(rest, (n - 1, n, 1)), (direct.unionAll(one), (n + 1, n, 1)), (rest.unionAll(altered), (n, n, 2))]:
            assert tuple(as_of.compare_answers(via_pit, direct).first())[1:] == found


def test_effectivity_intervals(spark, logs):
    base = logs.where(F.col("log_file_name").isNotNull() & F.col("load_ltz").isNotNull())
    from temporal_marts.operators.sequence import with_sequence

    got = with_sequence(base, "log_file_name", "load_ltz", "log_file_row_id", next_order="valid_to").collect()
    ends = {(r.log_file_name, r.sequence_number): r.valid_to for r in got}
    assert ends[("a.json", 3)] is None and ends[("b.json", 2)] is None
    a1 = next(r for r in got if (r.log_file_name, r.sequence_number) == ("a.json", 1))
    assert a1.valid_to == a1.load_ltz  # tied second: an empty interval


def test_bucketed_mart_joins_without_a_shuffle(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = mart_jobs.bucketed_sequence_mart(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan


def test_preview_goes_on_until_it_has_enough_rows(spark, sf001):
    whole = mart_jobs.mart_pit(spark, sf001)
    first = whole.groupBy("snapshotdate").count().orderBy("snapshotdate").first()["count"]
    n = first + 5  # more than the earliest date holds
    assert mart_jobs.mart_preview(spark, sf001, n).select("snapshotdate").distinct().count() == 2
