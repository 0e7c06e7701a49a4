"""True point-in-time tables: each satellite's latest version per key and date.

Spark has no as-of join, and a join on ``load_date <= as_of`` plans as a
nested loop.  Instead every satellite row is reduced to a *change point* --
the day from which it is visible -- and rows are aggregated per ``(key,
day)`` with a partial (map-side) aggregation.  A window per key then carries
the running count and latest load second forward, ``lead`` closes each
interval, and ``explode(sequence(...))`` emits one row per date of the
interval.  The window holds at most one row per key and day, so a key with a
huge number of versions costs no more than any other key once aggregated.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from temporal_marts.functions.keys import (
    SourceSpec,
    as_date,
    day_start_utc,
    hash_key,
    load_second,
    loaded_by,
    utc_date,
    version_key,
)
from temporal_marts.operators.sequence import payload_ties, with_sequence
from temporal_marts.operators.snapshots import grain_dates_between

# A satellite for the as-of operators: its frame, column roles and the
# payload columns it contributes when pointers are resolved.
Satellite = tuple[DataFrame, SourceSpec, Sequence[str]]

KEY = "_key"
DAY = "_day"


def _versioned(sat: DataFrame, spec: SourceSpec, payload: Sequence[str]) -> Column:
    """Struct ordered like versions, carrying the payload for ``max``."""
    vk = version_key(load_second(spec.load_ts), spec.row_id)
    return F.struct(vk.alias("v"), *[F.col(c).alias(c) for c in payload])


def change_points(sats: Sequence[Satellite], start, end) -> DataFrame:
    """Per ``(key, day)``: for each satellite k the rows first visible that day
    (``n{k}``) and their greatest load second (``m{k}``).

    Rows loaded before ``start`` count from ``start``; rows with a NULL key or
    load time, or loaded after ``end``, are ignored.
    """
    first, last = as_date(start), as_date(end)
    parts = []
    for k, (df, spec, _) in enumerate(sats, 1):
        cols = [
            F.col(spec.key).alias(KEY),
            F.greatest(utc_date(spec.load_ts), F.lit(first)).alias(DAY),
            F.lit(k).alias("_sat"),
            load_second(spec.load_ts).alias("_sec"),
        ]
        parts.append(
            df.where(F.col(spec.key).isNotNull() & F.col(spec.load_ts).isNotNull() & loaded_by(spec.load_ts, last)).select(*cols)
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    aggs = []
    for k in range(1, len(sats) + 1):
        aggs.append(F.count_if(F.col("_sat") == k).alias(f"n{k}"))
        aggs.append(F.max(F.when(F.col("_sat") == k, F.col("_sec"))).alias(f"m{k}"))
    return rows.groupBy(KEY, DAY).agg(*aggs)


def _intervals(points: DataFrame, n_sats: int, end) -> DataFrame:
    """Running state per key from its change points: one row per interval
    ``[_day, _to]`` over which no satellite gains a version for the key."""
    last = as_date(end)
    ordered = Window.partitionBy(KEY).orderBy(DAY)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = [F.col(KEY), F.col(DAY)]
    for k in range(1, n_sats + 1):
        state.append(F.sum(f"n{k}").over(running).alias(f"_tot{k}"))
        state.append(F.max(f"m{k}").over(running).alias(f"_max{k}"))
    state.append(F.coalesce(F.date_sub(F.lead(DAY).over(ordered), 1), F.lit(last)).alias("_to"))
    totals = points.select(*state)
    # A second projection turns running totals into counts (NULL before the
    # first version) without evaluating each window function twice.
    return totals.select(
        "*", *[F.when(F.col(f"_tot{k}") > 0, F.col(f"_tot{k}")).cast("int").alias(f"_cnt{k}") for k in range(1, n_sats + 1)]
    )


def _carry_forward(points: DataFrame, n_sats: int, end, grain: str) -> DataFrame:
    """Running state per key from its change points, exploded over grain dates."""
    carried = _intervals(points, n_sats, end)
    return carried.select(
        "*", F.explode(grain_dates_between(F.col(DAY), F.col("_to"), grain)).alias("_as_of")
    )


def as_of_pit(
    sats: Sequence[Satellite],
    start,
    end,
    grain: str = "day",
    key_name: str | None = None,
    hash_name: str | None = None,
) -> DataFrame:
    """The true PIT table: one row per key and grain date in ``[start, end]``.

    For satellite k, ``s{k}_<load_ts>`` is the greatest load second of its
    rows for the key loaded by that date (UTC load date on or before it) and
    ``s{k}_sequence`` how many such rows there are -- repeats counted -- which
    is the latest version's sequence number.  Both are NULL until the
    satellite has a row for the key.  Keys appear from the first date any
    satellite has a row for them.
    """
    points = change_points(sats, start, end)
    return pit_from_points(points, [spec for _, spec, _ in sats], end, grain, key_name, hash_name)


def pit_from_points(
    points: DataFrame,
    specs: Sequence[SourceSpec],
    end,
    grain: str = "day",
    key_name: str | None = None,
    hash_name: str | None = None,
) -> DataFrame:
    """True PIT rows from change points (``_key, _day, n{k}, m{k}``).

    Shared by the batch build and the streaming upkeep, which keeps change
    points as streaming state.
    """
    key_name = key_name or specs[0].key
    hash_name = hash_name or specs[0].hash_key
    rows = _carry_forward(points, len(specs), end, grain)
    cols = [
        F.col("_as_of").alias("as_of"),
        hash_key(KEY).alias(hash_name),
        F.col(KEY).alias(key_name),
    ]
    for k, spec in enumerate(specs, 1):
        cols.append(F.col(f"_max{k}").alias(f"s{k}_{spec.load_ts}"))
        cols.append(F.col(f"_cnt{k}").alias(f"s{k}_sequence"))
    return rows.select(*cols)


def _payload_columns(k: int, struct_col: str, sats: Sequence[Satellite]) -> list[Column]:
    _, _, payload = sats[k - 1]
    return [F.col(f"{struct_col}.{c}").alias(c) for c in payload]


def direct_as_of_range(sats: Sequence[Satellite], start, end, grain: str = "day", key_name: str | None = None, hash_name: str | None = None) -> DataFrame:
    """Each satellite's latest row per key and date, straight from the satellites.

    The last version of each key and load day counts for every later date; the
    latest of them wins.  This shares no step with the PIT tables, so it is an
    independent answer to compare stored pointers against.
    """
    first, last = as_date(start), as_date(end)
    spec0 = sats[0][1]
    combined = None
    for k, (df, spec, payload) in enumerate(sats, 1):
        loaded = df.where(F.col(spec.key).isNotNull() & F.col(spec.load_ts).isNotNull() & loaded_by(spec.load_ts, last))
        version = F.max(_versioned(df, spec, payload)).alias("_last")
        days = loaded.groupBy(F.col(spec.key).alias(KEY), F.greatest(utc_date(spec.load_ts), F.lit(first)).alias(DAY)).agg(version)
        later = F.explode(grain_dates_between(F.col(DAY), F.lit(last), grain)).alias("as_of")
        latest = days.select(KEY, later, "_last").groupBy(KEY, "as_of").agg(F.max("_last").alias(f"_ver{k}"))
        combined = latest if combined is None else combined.join(latest, on=[KEY, "as_of"], how="full_outer")
    cols = [F.col("as_of"), hash_key(KEY).alias(hash_name or spec0.hash_key), F.col(KEY).alias(key_name or spec0.key)]
    for k in range(1, len(sats) + 1):
        cols += _payload_columns(k, f"_ver{k}", sats)
    return combined.select(*cols)


def direct_as_of(sats: Sequence[Satellite], as_of, key_name: str | None = None, hash_name: str | None = None) -> DataFrame:
    """One date's answer without any PIT table: per key, each satellite's last
    version loaded by ``as_of``, combined with a full outer join on the key."""
    day = as_date(as_of)
    spec0 = sats[0][1]
    key_name = key_name or spec0.key
    hash_name = hash_name or spec0.hash_key
    combined = None
    for k, (df, spec, payload) in enumerate(sats, 1):
        latest = (
            df.where(F.col(spec.key).isNotNull() & F.col(spec.load_ts).isNotNull() & loaded_by(spec.load_ts, day))
            .groupBy(F.col(spec.key).alias(KEY))
            .agg(F.max(_versioned(df, spec, payload)).alias(f"_ver{k}"))
        )
        combined = latest if combined is None else combined.join(latest, on=KEY, how="full_outer")
    cols = [F.lit(day).alias("as_of"), hash_key(KEY).alias(hash_name), F.col(KEY).alias(key_name)]
    for k in range(1, len(sats) + 1):
        cols += _payload_columns(k, f"_ver{k}", sats)
    return combined.select(*cols)


def numbered_satellite(df: DataFrame, spec: SourceSpec, payload: Sequence[str], seq_name: str = "_seq") -> DataFrame:
    """A satellite's rows with a non-NULL key and load time, numbered per key."""
    keep = [c for c in payload if c not in (spec.key, spec.row_id, spec.load_ts)]
    base = df.where(F.col(spec.key).isNotNull() & F.col(spec.load_ts).isNotNull()).select(
        spec.key, spec.row_id, load_second(spec.load_ts).alias("_sec"), *keep
    )
    return with_sequence(base, spec.key, "_sec", payload_ties(spec.row_id, keep), out=seq_name)


def resolve_pointers(
    pit: DataFrame,
    sats: Sequence[Satellite],
    by: str = "sequence",
    hash_name: str | None = None,
    keep: Sequence[str] = ("as_of",),
) -> DataFrame:
    """Turn a true PIT table's pointers into business columns.

    ``by='sequence'`` joins each satellite, numbered per key, on ``(hash key,
    s{k}_sequence)``; ``by='load_time'`` joins on ``(hash key,
    s{k}_<load_ts>)`` and takes the last row in version order at that second.
    A NULL pointer gives NULL payload.  Output: the ``keep`` columns (``as_of``
    by default), hash key, key, then each satellite's payload columns in order.
    """
    spec0 = sats[0][1]
    hash_name = hash_name or spec0.hash_key
    out = pit
    payload_cols: list[str] = []
    for k, (df, spec, payload) in enumerate(sats, 1):
        if by == "sequence":
            numbered = numbered_satellite(df, spec, payload)
            right = numbered.select(
                hash_key(spec.key).alias(f"_hk{k}"),
                F.col("_seq").alias(f"_ptr{k}"),
                *[F.col(c).alias(f"_p{k}_{c}") for c in payload],
            )
            pointer = F.col(f"s{k}_sequence")
        elif by == "load_time":
            right = (
                df.where(F.col(spec.key).isNotNull() & F.col(spec.load_ts).isNotNull())
                .groupBy(hash_key(spec.key).alias(f"_hk{k}"), load_second(spec.load_ts).alias(f"_ptr{k}"))
                .agg(F.max(_versioned(df, spec, payload)).alias("_last"))
                .select(f"_hk{k}", f"_ptr{k}", *[F.col(f"_last.{c}").alias(f"_p{k}_{c}") for c in payload])
            )
            pointer = F.col(f"s{k}_{spec.load_ts}")
        else:
            raise ValueError("by must be 'sequence' or 'load_time'")
        cond = (F.col(hash_name) == F.col(f"_hk{k}")) & (pointer == F.col(f"_ptr{k}"))
        out = out.join(right, on=cond, how="left").drop(f"_hk{k}", f"_ptr{k}")
        payload_cols += [f"_p{k}_{c}" for c in payload]
    key_name = spec0.key
    return out.select(
        *keep, hash_name, key_name,
        *[F.col(c).alias(c.split("_", 2)[2]) for c in payload_cols],
    )


def resolved_as_of(sats: Sequence[Satellite], start, end, grain: str = "day", by: str = "sequence") -> DataFrame:
    """True PIT pointers resolved into business columns, one row per key and grain date.

    The same rows as :func:`resolve_pointers` over :func:`as_of_pit`, but each
    interval of unchanged pointers is resolved once and only then expanded
    into its dates.  The joins with the satellites see one row per key and
    change day instead of one per key and date, which on a long calendar of
    rarely changing keys is most of the difference in shuffle volume.
    """
    spec0 = sats[0][1]
    points = change_points(sats, start, end)
    intervals = _intervals(points, len(sats), end)
    pointers = [F.col(KEY).alias(spec0.key), hash_key(KEY).alias(spec0.hash_key),
                grain_dates_between(F.col(DAY), F.col("_to"), grain).alias("_dates")]
    for k, (_, spec, _) in enumerate(sats, 1):
        pointers.append(F.col(f"_max{k}").alias(f"s{k}_{spec.load_ts}"))
        pointers.append(F.col(f"_cnt{k}").alias(f"s{k}_sequence"))
    dated = intervals.select(*pointers)
    if grain != "day":
        dated = dated.where(F.size("_dates") > 0)
    resolved = resolve_pointers(dated, sats, by=by, keep=("_dates",))
    return resolved.select(F.explode("_dates").alias("as_of"), *[c for c in resolved.columns if c != "_dates"])


def refresh_day(previous: DataFrame, sats: Sequence[Satellite], day) -> DataFrame:
    """The PIT rows of ``day`` from the rows of the day before and ``day``'s loads only.

    ``previous`` holds the PIT rows for ``day - 1``.  Only satellite rows
    whose UTC load date is ``day`` are read (a pushed-down range filter), so a
    daily refresh costs one day of loads plus one day of PIT rows, not the
    whole history.
    """
    d = as_date(day)
    lo, hi = day_start_utc(d), day_start_utc(d + _dt.timedelta(days=1))
    spec0 = sats[0][1]
    parts = []
    for k, (df, spec, _) in enumerate(sats, 1):
        parts.append(
            df.where(F.col(spec.key).isNotNull() & (F.col(spec.load_ts) >= lo) & (F.col(spec.load_ts) < hi))
            .select(F.col(spec.key).alias(KEY), F.lit(k).alias("_sat"), load_second(spec.load_ts).alias("_sec"))
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    aggs = []
    for k in range(1, len(sats) + 1):
        aggs.append(F.count_if(F.col("_sat") == k).alias(f"n{k}"))
        aggs.append(F.max(F.when(F.col("_sat") == k, F.col("_sec"))).alias(f"m{k}"))
    today = rows.groupBy(KEY).agg(*aggs)
    prev = previous.select(F.col(spec0.key).alias(KEY), *[c for c in previous.columns if c.startswith("s")])
    merged = prev.join(today, on=KEY, how="full_outer")
    cols = [F.lit(d).alias("as_of"), hash_key(KEY).alias(spec0.hash_key), F.col(KEY).alias(spec0.key)]
    for k, (_, spec, _) in enumerate(sats, 1):
        load_col, seq_col = f"s{k}_{spec.load_ts}", f"s{k}_sequence"
        total = F.coalesce(F.col(seq_col), F.lit(0)) + F.coalesce(F.col(f"n{k}"), F.lit(0))
        cols.append(F.greatest(F.col(load_col), F.col(f"m{k}")).alias(load_col))
        cols.append(F.when(total > 0, total).cast("int").alias(seq_col))
    return merged.select(*cols)


def compare_answers(via_pit: DataFrame, direct: DataFrame) -> DataFrame:
    """Per date: rows of either answer, and rows in one but not the other.

    Repeated rows count each time, and NULL equals NULL.  Both answers need the
    same columns, ``as_of`` among them.
    """
    sides = via_pit.select("*", F.lit(1).alias("_pit"), F.lit(0).alias("_direct")).unionByName(
        direct.select("*", F.lit(0).alias("_pit"), F.lit(1).alias("_direct"))
    )
    rows = sides.groupBy(*via_pit.columns).agg(F.sum("_pit").alias("_pit"), F.sum("_direct").alias("_direct"))
    return rows.groupBy("as_of").agg(
        F.sum("_pit").alias("rows_via_pit"),
        F.sum("_direct").alias("rows_direct"),
        F.sum(F.abs(F.col("_pit") - F.col("_direct"))).alias("mismatched_rows"),
    )


def equivalence_by_day(sats: Sequence[Satellite], start, end) -> DataFrame:
    """Per date in ``[start, end]`` that has rows: the answer resolved through
    sequence pointers against the one straight from the satellites."""
    return compare_answers(resolved_as_of(sats, start, end), direct_as_of_range(sats, start, end))
