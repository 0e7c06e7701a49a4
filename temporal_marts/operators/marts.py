"""Information marts: stored snapshot pointers resolved into business columns.

The PIT mart joins pointers to the satellites on ``(key, load second)``.
The row id is not part of that key, so pointers into a second shared by
several lines multiply (``p * a * b`` rows per group); ``match_row_id=True``
adds the row id to the join.  The SNOPIT mart numbers both satellites when
read and joins on ``(hash key, sequence)``, trusting stored numbers as they
are.  All joins are equi-joins on the same keys, so Spark shuffles each
input once and chains the joins on one partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temporal_marts.functions.keys import SourceSpec, as_date, hash_key, load_second
from temporal_marts.operators.sequence import payload_ties, with_sequence

SEC = "_sec"
RID = "_rid"


def _pointer_side(pit: DataFrame, spec: SourceSpec, match_row_id: bool) -> DataFrame:
    cond = F.col(spec.key).isNotNull() & F.col(spec.load_ts).isNotNull()
    cols = [spec.snapshot_date, spec.hash_key, spec.key, load_second(spec.load_ts).alias(SEC)]
    if match_row_id:
        cond = cond & F.col(spec.row_id).isNotNull()
        cols.append(F.col(spec.row_id).alias(RID))
    return pit.where(cond).select(*cols)


def _satellite_side(sat: DataFrame, spec: SourceSpec, payload: Sequence[str], match_row_id: bool) -> DataFrame:
    cond = F.col(spec.key).isNotNull() & F.col(spec.load_ts).isNotNull()
    cols = [spec.key, load_second(spec.load_ts).alias(SEC)]
    if match_row_id:
        cond = cond & F.col(spec.row_id).isNotNull()
        cols.append(F.col(spec.row_id).alias(RID))
    return sat.where(cond).select(*cols, *payload)


def pit_mart(
    pit: DataFrame,
    sat_a: DataFrame,
    sat_b: DataFrame,
    spec: SourceSpec,
    a_payload: Sequence[str],
    b_payload: Sequence[str],
    match_row_id: bool = False,
) -> DataFrame:
    """One row per (pointer, first-satellite row, second-satellite row) that share
    key and load second (and row id with ``match_row_id``).

    NULL keys, load times (and row ids when matched) join nothing.  Columns:
    snapshot date, hash key, key, the shared load second, ``a_payload`` from
    the first satellite and ``b_payload`` from the second.
    """
    keys = [spec.key, SEC] + ([RID] if match_row_id else [])
    p = _pointer_side(pit, spec, match_row_id)
    a = _satellite_side(sat_a, spec, a_payload, match_row_id)
    b = _satellite_side(sat_b, spec, b_payload, match_row_id)
    joined = p.join(a, on=keys, how="inner").join(b, on=keys, how="inner")
    return joined.select(
        spec.snapshot_date, spec.hash_key, spec.key, F.col(SEC).alias(spec.load_ts), *a_payload, *b_payload
    )


def mart_as_of(
    pit: DataFrame,
    sat_a: DataFrame,
    sat_b: DataFrame,
    spec: SourceSpec,
    a_payload: Sequence[str],
    b_payload: Sequence[str],
    as_of,
) -> DataFrame:
    """The PIT mart for the snapshots dated exactly ``as_of`` (no nearest date).

    The date filter sits on the pointer scan, so on a date-partitioned table
    it prunes to one partition.  The load time is not returned.
    """
    day = as_date(as_of)
    dated = pit.where(F.col(spec.snapshot_date) == F.lit(day))
    mart = pit_mart(dated, sat_a, sat_b, spec, a_payload, b_payload)
    return mart.select(F.lit(day).alias("as_of"), spec.hash_key, spec.key, *a_payload, *b_payload)


def numbered_for_mart(sat: DataFrame, spec: SourceSpec, payload: Sequence[str]) -> DataFrame:
    """A satellite numbered at read time: hash key, ``_seq`` and payload.

    Only rows with a non-NULL key are numbered; NULL load times sort last.
    """
    keep = [c for c in payload if c != spec.row_id]
    base = sat.where(F.col(spec.key).isNotNull()).select(
        spec.key, spec.row_id, load_second(spec.load_ts).alias(SEC), *keep
    )
    numbered = with_sequence(base, spec.key, SEC, payload_ties(spec.row_id, keep), out="_seq")
    return numbered.select(hash_key(spec.key).alias("_hk"), "_seq", *payload)


def snopit_mart(
    snopit: DataFrame,
    sat_a: DataFrame,
    sat_b: DataFrame,
    spec: SourceSpec,
    a_payload: Sequence[str],
    b_payload: Sequence[str],
) -> DataFrame:
    """SNOPIT pointers resolved against satellites renumbered when read.

    A lost or late satellite row shifts every later number, so a stored
    number can pair two different records; :func:`pointer_drift` measures
    how often.  NULL keys match nothing.
    """
    s = snopit.where(F.col(spec.hash_key).isNotNull()).select(
        spec.snapshot_date,
        F.col(spec.hash_key).alias("_hk"),
        spec.key,
        F.col(spec.sequence).alias("_seq"),
    )
    a = numbered_for_mart(sat_a, spec, a_payload)
    b = numbered_for_mart(sat_b, spec, b_payload)
    joined = s.join(a, on=["_hk", "_seq"], how="inner").join(b, on=["_hk", "_seq"], how="inner")
    return joined.select(
        spec.snapshot_date,
        F.col("_hk").alias(spec.hash_key),
        spec.key,
        F.col("_seq").alias(spec.sequence),
        *a_payload,
        *b_payload,
    )


def stored_sequence_mart(
    pointers: DataFrame, sat_a: DataFrame, sat_b: DataFrame, spec: SourceSpec, a_payload: Sequence[str], b_payload: Sequence[str]
) -> DataFrame:
    """SNOPIT pointers resolved against satellites that store their own numbers.

    Nothing is renumbered, so a lost satellite row removes its own mart rows
    and shifts no other.  Repeats multiply; NULL keys match nothing.
    """
    on = [spec.hash_key, spec.sequence]
    a, b = sat_a.select(*on, *a_payload), sat_b.select(*on, *b_payload)
    columns = [spec.snapshot_date, spec.hash_key, spec.key, spec.sequence, *a_payload, *b_payload]
    return pointers.select(*columns[:4]).join(a, on).join(b, on).select(*columns)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in a fixed order, NULLs last (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def with_calendar(mart: DataFrame, cal: DataFrame, columns: Sequence[str], date_col: str = "snapshotdate") -> DataFrame:
    """Add calendar attributes of each row's date; dates outside the calendar drop."""
    attrs = cal.select(F.col("as_of").alias(date_col), *columns)
    return mart.join(attrs, on=date_col, how="inner").select(*mart.columns, *columns)


def week_start(day_col) -> F.Column:
    """The Monday on or before a date."""
    return F.date_sub(day_col, F.weekday(day_col))


def events_by_week(
    pit: DataFrame,
    sat_a: DataFrame,
    sat_b: DataFrame,
    spec: SourceSpec,
    as_of,
    event_time: str,
    event_type: str,
) -> DataFrame:
    """Row counts of the as-of mart by event week and event type.

    Equal to grouping the materialised mart, but each side is first reduced
    to counts per ``(key, load second, attribute)`` and the products summed,
    so the fan-out of tied load seconds is never materialised.
    """
    day = as_date(as_of)
    ok = F.col(spec.key).isNotNull() & F.col(spec.load_ts).isNotNull()
    p = (
        pit.where((F.col(spec.snapshot_date) == F.lit(day)) & ok)
        .groupBy(spec.key, load_second(spec.load_ts).alias(SEC))
        .agg(F.count(F.lit(1)).alias("_pn"))
    )
    a = (
        sat_a.where(ok)
        .groupBy(spec.key, load_second(spec.load_ts).alias(SEC), week_start(F.to_date(event_time)).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("_an"))
    )
    b = (
        sat_b.where(ok)
        .groupBy(spec.key, load_second(spec.load_ts).alias(SEC), F.col(event_type))
        .agg(F.count(F.lit(1)).alias("_bn"))
    )
    joined = p.join(a, on=[spec.key, SEC]).join(b, on=[spec.key, SEC])
    return joined.groupBy("week_start", event_type).agg(
        F.sum(F.col("_pn") * F.col("_an") * F.col("_bn")).cast("bigint").alias("event_rows")
    )
