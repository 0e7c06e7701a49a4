"""Full-copy PIT and SNOPIT snapshots, backfills and their grain cuts.

A full-copy snapshot stamps every satellite row's pointer -- hash key, key,
row id and load second -- with the snapshot date.  It is a projection, so a
daily load costs one scan and no shuffle; the SNOPIT load adds the sequence
number from :mod:`temporal_marts.operators.sequence`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporal_marts.functions.dates import grain_dates
from temporal_marts.functions.keys import SourceSpec, as_date, hash_key, load_second, loaded_by, utc_date
from temporal_marts.operators.sequence import with_sequence
from temporal_marts.sources.layouts import Layout, pit_layout, snopit_layout


def _layout_select(columns: dict[str, Column], layout: Layout) -> list[Column]:
    return [
        (columns[n] if n in columns else F.lit(None)).cast(t).alias(n)
        for n, t in layout
    ]


def pit_snapshot(src: DataFrame, spec: SourceSpec, snapshot_date, payload: Layout = (), narrow: bool = False) -> DataFrame:
    """One pointer row per source row, stamped with ``snapshot_date``.

    Repeats, NULL keys and NULL load times are all kept; payload columns of
    the wide layout are typed NULLs.
    """
    cols = {
        spec.hash_key: hash_key(spec.key),
        spec.key: F.col(spec.key),
        spec.row_id: F.col(spec.row_id),
        spec.load_ts: load_second(spec.load_ts),
        spec.snapshot_date: F.lit(as_date(snapshot_date)),
    }
    return src.select(*_layout_select(cols, pit_layout(spec, payload, narrow)))


def numbered_versions(src: DataFrame, spec: SourceSpec) -> DataFrame:
    """Key, row id, load second and the shared per-key sequence number."""
    base = src.select(spec.key, spec.row_id, load_second(spec.load_ts).alias(spec.load_ts))
    return with_sequence(base, spec.key, spec.load_ts, spec.row_id, out=spec.sequence)


def snopit_snapshot(src: DataFrame, spec: SourceSpec, snapshot_date, payload: Layout = (), narrow: bool = False) -> DataFrame:
    """A PIT snapshot plus each row's sequence number within its key."""
    numbered = numbered_versions(src, spec)
    cols = {
        spec.hash_key: hash_key(spec.key),
        spec.sequence: F.col(spec.sequence),
        spec.key: F.col(spec.key),
        spec.row_id: F.col(spec.row_id),
        spec.load_ts: F.col(spec.load_ts),
        spec.snapshot_date: F.lit(as_date(snapshot_date)),
    }
    return numbered.select(*_layout_select(cols, snopit_layout(spec, payload, narrow)))


def grain_dates_between(lo: Column, hi: Column, grain: str) -> Column:
    """Array of the dates in ``[lo, hi]`` that end a grain (``day``/``week``/``month``).

    Weeks end on Sunday, months on their last day.  An empty range gives an
    empty array (``sequence`` would otherwise count backwards).
    """
    empty = F.array().cast("array<date>")
    if grain == "day":
        return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(empty)
    if grain == "week":
        first = F.date_add(lo, ((F.lit(8) - F.dayofweek(lo)) % 7).cast("int"))
        return F.when(first <= hi, F.sequence(first, hi, F.expr("INTERVAL 7 DAYS"))).otherwise(empty)
    if grain == "month":
        first = F.last_day(lo)
        ends = F.transform(F.sequence(first, hi, F.expr("INTERVAL 1 MONTH")), lambda x: F.last_day(x))
        return F.when(first <= hi, F.filter(ends, lambda x: x <= hi)).otherwise(empty)
    raise ValueError(f"unknown grain {grain!r}; expected day, week or month")


def loaded_pointers(src: DataFrame, spec: SourceSpec, day, kind: str = "pit") -> DataFrame:
    """Pointers to the rows loaded by the end of ``day``, numbered for ``kind='snopit'``.

    Later loads have later load seconds, so these numbers also hold for the
    snapshot of every earlier date.
    """
    loaded = src.where(F.col(spec.load_ts).isNotNull() & loaded_by(spec.load_ts, as_date(day)))
    if kind == "pit":
        base = loaded.select(spec.key, spec.row_id, load_second(spec.load_ts).alias(spec.load_ts))
    elif kind == "snopit":
        base = numbered_versions(loaded, spec)
    else:
        raise ValueError("kind must be 'pit' or 'snopit'")
    return base.select(hash_key(spec.key).alias(spec.hash_key), "*")


def snapshot_from_pointers(pointers: DataFrame, spec: SourceSpec, snapshot_date, payload: Layout = (), kind: str = "pit") -> DataFrame:
    """The snapshot as loaded at the end of ``snapshot_date``, from pointers that reach at least that far."""
    day = as_date(snapshot_date)
    cols = {c: F.col(c) for c in pointers.columns} | {spec.snapshot_date: F.lit(day)}
    layout = pit_layout(spec, payload) if kind == "pit" else snopit_layout(spec, payload)
    return pointers.where(loaded_by(spec.load_ts, day)).select(*_layout_select(cols, layout))


def backfill(
    src: DataFrame,
    spec: SourceSpec,
    start,
    end,
    payload: Layout = (),
    kind: str = "pit",
    grain: str = "day",
) -> DataFrame:
    """Snapshots for every grain date in ``[start, end]`` as if loaded at each day's end.

    A row with a non-NULL load time appears on every date from its UTC load
    date on.  For ``kind='snopit'`` rows are numbered once over everything
    loaded by ``end``, and a version keeps its number on every later date.
    Each row is expanded with ``explode(sequence(...))`` -- no join against a
    date table.
    """
    first, last = as_date(start), as_date(end)
    base = loaded_pointers(src, spec, last, kind)
    layout = pit_layout(spec, payload) if kind == "pit" else snopit_layout(spec, payload)
    lo = F.greatest(utc_date(spec.load_ts), F.lit(first))
    dates = grain_dates_between(lo, F.lit(last), grain)
    exploded = base.select("*", F.explode(dates).alias(spec.snapshot_date))
    return exploded.select(*_layout_select({c: F.col(c) for c in exploded.columns}, layout))


def at_grain(snap: DataFrame, cal: DataFrame, grain: str, date_col: str = "snapshotdate") -> DataFrame:
    """Keep snapshot rows dated on the last day of a calendar grain.

    Rows stay whole; dates outside the calendar and NULL dates drop out.  The
    calendar side is a ``spark.range`` with exact statistics, so the planner
    broadcasts it on its own when it is small.
    """
    ends = grain_dates(cal, grain).withColumnRenamed("snapshotdate", date_col)
    return snap.join(ends, on=date_col, how="left_semi").select(*snap.columns)


def current_snapshot(snap: DataFrame, date_col: str = "snapshotdate") -> DataFrame:
    """Rows of the table-wide latest date (a scalar subquery, not a driver round trip)."""
    return snap.where(F.col(date_col) == snap.agg(F.max(date_col)).scalar())


def retain(snap: DataFrame, cal: DataFrame, today, keep_days: int, keep_grains: tuple[str, ...] = ("month",), date_col: str = "snapshotdate") -> DataFrame:
    """Rows kept by a retention policy: the last ``keep_days`` days up to ``today``,
    plus older dates that end one of ``keep_grains`` within the calendar.

    NULL dates and every other date are dropped; kept rows stay whole.
    """
    t = as_date(today)
    recent_from = t - _dt.timedelta(days=int(keep_days) - 1)
    d = F.col(date_col)
    recent = snap.where((d >= F.lit(recent_from)) & (d <= F.lit(t)))
    if not keep_grains:
        return recent
    ends = None
    for grain in keep_grains:
        g = grain_dates(cal, grain)
        ends = g if ends is None else ends.unionByName(g)
    older = snap.where(d < F.lit(recent_from)).join(
        ends.distinct().withColumnRenamed("snapshotdate", date_col), on=date_col, how="left_semi"
    )
    return recent.unionByName(older.select(*snap.columns))
