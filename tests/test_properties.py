"""Property tests against brute-force Python answers on small generated tables.

Rows are generated for the test: few keys (NULL included), few load seconds
(ties and NULLs included) and repeated rows, so ties and NULL groups occur
in almost every example.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from temporal_marts.functions.keys import SourceSpec
from temporal_marts.operators import as_of, checks, snapshots
from temporal_marts.operators.sequence import with_sequence
from temporal_marts.sources import gamelogs
from temporal_marts.sources.layouts import struct_type

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, tzinfo=UTC)
SPEC = SourceSpec(key="k", load_ts="t", row_id="r")
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.sampled_from(["a", "b", "c", None])
# Seconds cluster on a few values spread over days, so ties and day changes both occur.
seconds = st.one_of(st.none(), st.sampled_from([0, 1, 3600, 86_399, 86_400, 3 * 86_400 + 5, 6 * 86_400]))
row_ids = st.one_of(st.none(), st.integers(1, 4))
rows = st.lists(st.tuples(keys, seconds, row_ids), min_size=0, max_size=40)


def frame(spark, data):
    out = [(k, None if s is None else BASE + dt.timedelta(seconds=s), r) for k, s, r in data]
    return spark.createDataFrame(out, "k string, t timestamp, r bigint")


def _seconds(value):
    """Seconds after BASE of a collected timestamp (naive values are UTC)."""
    if value is None:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return int((value - BASE).total_seconds())


def _gap_rows(rows):
    """Gap rows in a total order; the NULL hash key sorts first."""
    out = [((None if h is None else bytes(h)), a, b, c) for h, a, b, c in rows]
    return sorted(out, key=lambda g: (g[0] is not None, g[0] or b"", g[1:]))


def _sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _version(row):
    _, s, r = row
    return (s is None, s if s is not None else 0, r is None, r if r is not None else 0)


@SETTINGS
@given(data=rows)
def test_sequence_numbers_follow_version_order(spark, data):
    got = with_sequence(frame(spark, data), "k", "t", "r").collect()
    by_key: dict = {}
    for row in got:
        by_key.setdefault(row.k, []).append(row)
    for key, members in by_key.items():
        members.sort(key=lambda x: x.sequence_number)
        assert [m.sequence_number for m in members] == list(range(1, len(members) + 1))
        expected = sorted((d for d in data if d[0] == key), key=_version)
        actual = [(m.k, _seconds(m.t), m.r) for m in members]
        assert [_version(a) for a in actual] == [_version(e) for e in expected]


@SETTINGS
@given(data=st.lists(st.tuples(keys, st.integers(1, 30)), max_size=40), block=st.sampled_from([2, 4, 1 << 16]))
def test_sequence_gaps_match_brute_force(spark, data, block):
    snap = spark.createDataFrame(
        [(None if k is None else k.encode(), s) for k, s in data], "dv_hashkey_hub_account binary, sequence_number int"
    )
    spec = SourceSpec(key="k", load_ts="t", row_id="r", hash_key="dv_hashkey_hub_account")
    got = [
        (r.dv_hashkey_hub_account, r.gap_before, r.gap_after, r.gap_size)
        for r in checks.sequence_gaps(snap, spec, block=block).collect()
    ]
    expected = []
    for key in {k for k, _ in data}:
        nums = sorted({s for k, s in data if k == key})
        for lo, hi in zip(nums, nums[1:]):
            if hi - lo > 1:
                expected.append((None if key is None else key.encode(), lo, hi, hi - lo))
    assert _gap_rows(got) == _gap_rows(expected)


@SETTINGS
@given(first=rows, second=rows)
def test_as_of_pit_matches_brute_force(spark, first, second):
    start, end = dt.date(2024, 1, 2), dt.date(2024, 1, 5)
    sats = [(frame(spark, first), SPEC, ["r"]), (frame(spark, second), SPEC, ["r"])]
    got = {(r.as_of, r.k): (r.s1_t, r.s1_sequence, r.s2_t, r.s2_sequence) for r in as_of.as_of_pit(sats, start, end).collect()}
    expected = {}
    day = start
    while day <= end:
        limit = dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + dt.timedelta(days=1)
        for key in {k for k, s, _ in first + second if k is not None and s is not None}:
            state = []
            for data in (first, second):
                loaded = [BASE + dt.timedelta(seconds=s) for k, s, _ in data if k == key and s is not None and BASE + dt.timedelta(seconds=s) < limit]
                state += [max(loaded) if loaded else None, len(loaded) or None]
            if state[1] or state[3]:
                expected[(day, key)] = tuple(state)
        day += dt.timedelta(days=1)
    norm = {k: tuple(v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) and v.tzinfo is None else v for v in vals) for k, vals in got.items()}
    assert norm == expected


@SETTINGS
@given(data=rows)
def test_backfill_equals_daily_loads_and_ignores_partitioning(spark, data):
    src = frame(spark, data)
    start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 7)
    filled = snapshots.backfill(src, SPEC, start, end)
    daily = None
    day = start
    while day <= end:
        limit = dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + dt.timedelta(days=1)
        one = snapshots.pit_snapshot(src.where(F.col("t").isNotNull() & (F.col("t") < F.lit(limit))), SPEC, day)
        daily = one if daily is None else daily.unionByName(one)
        day += dt.timedelta(days=1)
    shuffled = snapshots.backfill(src.repartition(5), SPEC, start, end)
    assert _sorted_rows(filled) == _sorted_rows(daily) == _sorted_rows(shuffled)


def test_declared_layout_reads_satellite(spark, sf001):
    df = gamelogs.read(spark, sf001, "game_logs")
    assert df.schema == struct_type(gamelogs.SATELLITE)
