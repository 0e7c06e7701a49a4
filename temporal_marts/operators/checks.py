"""Data checks over calendars, snapshot tables, marts and satellites.

Every check returns a DataFrame.  Checks that only need counts compute them
from aggregates -- for example the PIT mart's size is the sum over ``(key,
load second)`` groups of ``p * a * b`` -- so a check never materialises the
fan-out it is meant to warn about.  Per-key scans that would sort one huge
key in one task (sequence gaps) are split into bounded blocks first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from temporal_marts.functions.keys import SourceSpec, as_date, hash_key, load_second, utc_date
from temporal_marts.operators.sequence import with_sequence
from temporal_marts.sources.layouts import Layout, schema_pairs

# Sequence numbers are cut into blocks of this many values for gap detection;
# a window then never holds more than one block of one key.
GAP_BLOCK = 1 << 16


def calendar_profile(cal: DataFrame) -> DataFrame:
    """Day count, first and last day, and month-end, week-end and week-start counts."""
    return cal.agg(
        F.count(F.lit(1)).alias("total_dates"),
        F.min("as_of").alias("start_date"),
        F.max("as_of").alias("end_date"),
        F.sum("month_lastday").cast("bigint").alias("month_end_count"),
        F.sum("week_lastday").cast("bigint").alias("week_end_count"),
        F.sum("week_firstday").cast("bigint").alias("week_start_count"),
    )


def dates_outside_calendar(cal: DataFrame, tables: Mapping[str, DataFrame], date_col: str = "snapshotdate") -> DataFrame:
    """Non-NULL snapshot dates of each table that the calendar lacks."""
    days = cal.select(F.col("as_of").alias(date_col))
    out = None
    for name, df in tables.items():
        found = (
            df.where(F.col(date_col).isNotNull())
            .select(date_col)
            .distinct()
            .join(days, on=date_col, how="left_anti")
            .select(F.lit(name).alias("table_name"), date_col)
        )
        out = found if out is None else out.unionByName(found)
    return out


def pit_profile(pit: DataFrame, spec: SourceSpec, prefix: str = "pit") -> DataFrame:
    """Rows, distinct non-NULL hash keys, earliest and latest snapshot date."""
    return pit.agg(
        F.count(F.lit(1)).alias(f"{prefix}_record_count"),
        F.count_distinct(spec.hash_key).alias(f"{prefix}_entity_count"),
        F.min(spec.snapshot_date).alias(f"{prefix}_snapshot_date"),
        F.max(spec.snapshot_date).alias(f"{prefix}_latest_date"),
    )


def snopit_profile(snopit: DataFrame, spec: SourceSpec) -> DataFrame:
    """As :func:`pit_profile`, plus the sequence range."""
    return snopit.agg(
        F.count(F.lit(1)).alias("snopit_record_count"),
        F.count_distinct(spec.hash_key).alias("snopit_entity_count"),
        F.min(spec.sequence).alias("min_sequence"),
        F.max(spec.sequence).alias("max_sequence"),
        F.min(spec.snapshot_date).alias("snopit_snapshot_date"),
        F.max(spec.snapshot_date).alias("snopit_latest_date"),
    )


def sequence_distribution(snopit: DataFrame, spec: SourceSpec, k: int = 10) -> DataFrame:
    """The ``k`` hash keys with most rows (NULL keys as one group), with sequence range.

    Ties are broken by hash key as unsigned bytes, NULL last, so the top k is
    a total order; Spark plans it as a partial top-k, never a global sort.
    """
    return (
        snopit.groupBy(spec.hash_key)
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.min(spec.sequence).alias("min_sequence"),
            F.max(spec.sequence).alias("max_sequence"),
        )
        .orderBy(F.col("record_count").desc(), F.col(spec.hash_key).asc_nulls_last())
        .limit(k)
    )


def row_counts(spark: SparkSession, **frames: DataFrame) -> DataFrame:
    """One row of ``<name> = count(frame)``, each count a scalar subquery."""
    return spark.range(1).select(
        *[df.agg(F.count(F.lit(1))).scalar().alias(name) for name, df in frames.items()]
    )


def entity_history(snap: DataFrame, spec: SourceSpec, columns: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Every row of the smallest non-NULL hash key, in the given order (NULLs last).

    The sample key is a scalar subquery (``min`` over the key column), so the
    table is filtered in place without a round trip through the driver.
    """
    sample = snap.agg(F.min(spec.hash_key)).scalar()
    return (
        snap.where(F.col(spec.hash_key) == sample)
        .select(*columns)
        .orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    )


def duplicate_versions(pit: DataFrame, spec: SourceSpec, per_snapshot: bool = False) -> DataFrame:
    """``(hash key, load time)`` groups -- per date if asked -- holding more than one row.

    Most groups share a few counts.  Ordering equal counts by the group too lets
    Spark spread them over many tasks instead of sorting each count in one.
    """
    keys = ([spec.snapshot_date] if per_snapshot else []) + [spec.hash_key, spec.load_ts]
    return (
        pit.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("record_count"))
        .where(F.col("record_count") > 1)
        .orderBy(F.col("record_count").desc(), *keys)
    )


def sequence_gaps(snopit: DataFrame, spec: SourceSpec, per_snapshot: bool = False, block: int = GAP_BLOCK) -> DataFrame:
    """Neighbouring stored sequence numbers of a key that differ by more than one.

    Numbers are reduced to distinct ``(key, number)`` values and cut into
    blocks of :data:`GAP_BLOCK`.  Gaps inside a block come from a window over
    that block; gaps between blocks from a window over per-block min and max,
    which has at most one row per non-empty block of a key.  Equal neighbours
    never count, and missing first or last numbers are not gaps.
    """
    keys = ([spec.snapshot_date] if per_snapshot else []) + [spec.hash_key]
    seq = F.col(spec.sequence)
    distinct = (
        snopit.where(seq.isNotNull())
        .groupBy(*keys, spec.sequence)
        .agg(F.lit(1).alias("_one"))
        .select(*keys, spec.sequence, F.floor(seq / int(block)).alias("_block"))
    )
    in_block = Window.partitionBy(*keys, "_block").orderBy(spec.sequence)
    inner = distinct.select(
        *keys,
        F.lag(spec.sequence).over(in_block).alias("gap_before"),
        F.col(spec.sequence).alias("gap_after"),
    )
    blocks = distinct.groupBy(*keys, "_block").agg(F.min(spec.sequence).alias("_lo"), F.max(spec.sequence).alias("_hi"))
    across = Window.partitionBy(*keys).orderBy("_block")
    outer = blocks.select(
        *keys,
        F.lag("_hi").over(across).alias("gap_before"),
        F.col("_lo").alias("gap_after"),
    )
    gaps = inner.unionByName(outer).where((F.col("gap_after") - F.col("gap_before")) > 1)
    return gaps.select(
        *keys,
        F.col("gap_before").cast("int").alias("gap_before"),
        F.col("gap_after").cast("int").alias("gap_after"),
        (F.col("gap_after") - F.col("gap_before")).cast("int").alias("gap_size"),
    ).orderBy(F.col("gap_size").desc(), *keys, "gap_after")  # most gaps share a few sizes: spread them over many tasks


def _group_counts(df: DataFrame, spec: SourceSpec, name: str, extra: Sequence[str] = ()) -> DataFrame:
    return (
        df.where(F.col(spec.key).isNotNull() & F.col(spec.load_ts).isNotNull())
        .groupBy(*extra, spec.key, load_second(spec.load_ts).alias("_sec"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def mart_fanout(pit: DataFrame, sat_a: DataFrame, sat_b: DataFrame, spec: SourceSpec) -> DataFrame:
    """Per snapshot date: predicted PIT mart rows, the largest group product and
    how many ``(key, load second)`` groups multiply beyond their pointer count."""
    p = _group_counts(pit.where(F.col(spec.snapshot_date).isNotNull()), spec, "_p", [spec.snapshot_date])
    a = _group_counts(sat_a, spec, "_a")
    b = _group_counts(sat_b, spec, "_b")
    ab = a.join(b, on=[spec.key, "_sec"], how="inner")
    groups = p.join(ab, on=[spec.key, "_sec"], how="left")
    product = F.coalesce(F.col("_p") * F.col("_a") * F.col("_b"), F.lit(0))
    per_date = groups.groupBy(spec.snapshot_date).agg(
        F.sum(product).cast("bigint").alias("predicted_rows"),
        F.max(product).cast("bigint").alias("largest_group"),
        F.count_if(product > F.col("_p")).cast("bigint").alias("fanout_groups"),
    )
    # A date whose pointers all lack a key or load time still gets its row.
    dates = pit.select(spec.snapshot_date).where(F.col(spec.snapshot_date).isNotNull()).distinct()
    return dates.join(per_date, spec.snapshot_date, "left").fillna(0)


def mart_counts(
    spark: SparkSession, pit: DataFrame, snopit: DataFrame, sat_a: DataFrame, sat_b: DataFrame, spec: SourceSpec
) -> DataFrame:
    """Row counts of the PIT and SNOPIT marts, computed from aggregates.

    PIT: the sum of ``p * a * b`` over ``(key, load second)`` groups.
    SNOPIT: satellites are numbered 1..n per non-NULL key, so a stored
    ``(hash key, number)`` matches exactly one row of each satellite when
    ``1 <= number <= n``; the count is the stored rows within both ranges.
    """
    p = _group_counts(pit, spec, "_p")
    a = _group_counts(sat_a, spec, "_a")
    b = _group_counts(sat_b, spec, "_b")
    pit_rows = p.join(a, on=[spec.key, "_sec"]).join(b, on=[spec.key, "_sec"]).agg(
        F.coalesce(F.sum(F.col("_p") * F.col("_a") * F.col("_b")), F.lit(0)).cast("bigint")
    )

    def sizes(sat: DataFrame, name: str) -> DataFrame:
        return sat.where(F.col(spec.key).isNotNull()).groupBy(hash_key(spec.key).alias("_hk")).agg(
            F.count(F.lit(1)).alias(name)
        )

    stored = snopit.where(F.col(spec.hash_key).isNotNull()).groupBy(
        F.col(spec.hash_key).alias("_hk"), F.col(spec.sequence).alias("_seq")
    ).agg(F.count(F.lit(1)).alias("_s"))
    within = stored.join(sizes(sat_a, "_na"), on="_hk").join(sizes(sat_b, "_nb"), on="_hk").where(
        (F.col("_seq") >= 1) & (F.col("_seq") <= F.least(F.col("_na"), F.col("_nb")))
    )
    snopit_rows = within.agg(F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint"))
    return spark.range(1).select(
        pit_rows.scalar().alias("pit_mart_count"), snopit_rows.scalar().alias("snopit_mart_count")
    )


def pointer_drift(
    snopit: DataFrame, sat_a: DataFrame, sat_b: DataFrame, spec: SourceSpec
) -> DataFrame:
    """Per snapshot date: SNOPIT mart rows, and those pairing two different lines
    (row ids differ, load seconds differ, or only one load time is NULL)."""
    key = spec.key
    base_a = sat_a.where(F.col(key).isNotNull()).select(key, spec.row_id, load_second(spec.load_ts).alias("_sec"))
    base_b = sat_b.where(F.col(key).isNotNull()).select(key, spec.row_id, load_second(spec.load_ts).alias("_sec"))
    na = with_sequence(base_a, key, "_sec", spec.row_id, out="_seq").select(
        hash_key(key).alias("_hk"), "_seq", F.col(spec.row_id).alias("_ra"), F.col("_sec").alias("_la")
    )
    nb = with_sequence(base_b, key, "_sec", spec.row_id, out="_seq").select(
        hash_key(key).alias("_hk"), "_seq", F.col(spec.row_id).alias("_rb"), F.col("_sec").alias("_lb")
    )
    stored = snopit.where(F.col(spec.hash_key).isNotNull()).groupBy(
        spec.snapshot_date, F.col(spec.hash_key).alias("_hk"), F.col(spec.sequence).alias("_seq")
    ).agg(F.count(F.lit(1)).alias("_s"))
    joined = stored.join(na, on=["_hk", "_seq"]).join(nb, on=["_hk", "_seq"])
    differs = ~F.col("_ra").eqNullSafe(F.col("_rb")) | ~F.col("_la").eqNullSafe(F.col("_lb"))
    return joined.groupBy(spec.snapshot_date).agg(
        F.sum("_s").cast("bigint").alias("mart_rows"),
        F.coalesce(F.sum(F.when(differs, F.col("_s"))), F.lit(0)).cast("bigint").alias("drifted_rows"),
    )


def pit_consistency(pit: DataFrame, sat: DataFrame, spec: SourceSpec) -> DataFrame:
    """Per snapshot date: pointers, dangling pointers, pointers loaded after the
    date, and satellite lines loaded by the date that the snapshot misses.

    A line is a distinct ``(key, row id, load second)``; missing lines are
    counted as (lines loaded by the date) minus (those with a pointer that
    date), both from aggregates, so no line is paired with every date.
    """
    dated = pit.where(F.col(spec.snapshot_date).isNotNull())
    lines = (
        sat.where(F.col(spec.key).isNotNull() & F.col(spec.load_ts).isNotNull())
        .select(F.col(spec.key).alias("_k"), F.col(spec.row_id).alias("_r"), load_second(spec.load_ts).alias("_l"))
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    pointers = dated.groupBy(
        spec.snapshot_date,
        F.col(spec.key).alias("_k"),
        F.col(spec.row_id).alias("_r"),
        load_second(spec.load_ts).alias("_l"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    matched = pointers.join(lines, on=["_k", "_r", "_l"], how="left")
    future = F.col("_l").isNotNull() & (utc_date("_l") > F.col(spec.snapshot_date))
    per_date = matched.groupBy(spec.snapshot_date).agg(
        F.sum("_n").cast("bigint").alias("pointer_count"),
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("dangling_count"),
        F.coalesce(F.sum(F.when(future, F.col("_n"))), F.lit(0)).cast("bigint").alias("future_count"),
        F.count_if(F.col("_found").isNotNull() & (utc_date("_l") <= F.col(spec.snapshot_date))).cast("bigint").alias("_covered"),
    )
    dates = dated.select(spec.snapshot_date).distinct()
    by_day = lines.groupBy(utc_date("_l").alias("_day")).agg(F.count(F.lit(1)).alias("_lines"))
    expected = dates.join(by_day, on=F.col("_day") <= F.col(spec.snapshot_date), how="left").groupBy(spec.snapshot_date).agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("_expected")
    )
    return per_date.join(expected, on=spec.snapshot_date).select(
        spec.snapshot_date,
        "pointer_count",
        "dangling_count",
        "future_count",
        (F.col("_expected") - F.col("_covered")).cast("bigint").alias("missing_count"),
    )


def hash_key_consistency(tables: Mapping[str, DataFrame], spec: SourceSpec) -> DataFrame:
    """Per table and date: rows, rows with a NULL key, and rows whose stored
    hash key is NULL or differs from the MD5 of the stored key."""
    out = None
    for name, df in tables.items():
        bad = F.col(spec.key).isNotNull() & (
            F.col(spec.hash_key).isNull() | (F.col(spec.hash_key) != hash_key(spec.key))
        )
        agg = (
            df.where(F.col(spec.snapshot_date).isNotNull())
            .groupBy(spec.snapshot_date)
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(spec.key).isNull()).cast("bigint").alias("null_key_count"),
                F.count_if(bad).cast("bigint").alias("mismatch_count"),
            )
            .select(F.lit(name).alias("table_name"), spec.snapshot_date, "row_count", "null_key_count", "mismatch_count")
        )
        out = agg if out is None else out.unionByName(agg)
    return out


def schema_check(spark: SparkSession, tables: Mapping[str, tuple[DataFrame, Layout]]) -> DataFrame:
    """Per table and declared-or-present column: declared and actual type, and a match flag.

    Only schemas are read (no data scan); names compare case-insensitively.
    """
    rows = []
    for name, (df, layout) in tables.items():
        declared = [(n.lower(), t) for n, t in layout]
        actual = {n.lower(): t for n, t in schema_pairs(df)}
        seen = set()
        for col, typ in declared:
            seen.add(col)
            rows.append((name, col, typ, actual.get(col)))
        for col, typ in schema_pairs(df):
            if col.lower() not in seen:
                rows.append((name, col.lower(), None, typ))
    df = spark.createDataFrame(rows, "table_name string, column_name string, declared_type string, actual_type string")
    return df.select(
        "*",
        (F.col("declared_type").isNotNull() & F.col("actual_type").isNotNull() & (F.col("declared_type") == F.col("actual_type"))).alias("matches"),
    )


def snapshot_diff(pit: DataFrame, spec: SourceSpec, earlier, later) -> DataFrame:
    """Per key: pointers ``(row id, load time)`` added and removed between two dates,
    as multisets (repeats count, NULL equals NULL)."""
    e, l_ = as_date(earlier), as_date(later)
    d = F.col(spec.snapshot_date)
    counts = (
        pit.where(F.col(spec.key).isNotNull() & d.isin(e, l_))
        .groupBy(spec.key, spec.row_id, spec.load_ts)
        .agg(F.count_if(d == F.lit(e)).alias("_e"), F.count_if(d == F.lit(l_)).alias("_l"))
    )
    return (
        counts.groupBy(spec.key)
        .agg(
            F.sum(F.greatest(F.col("_l") - F.col("_e"), F.lit(0))).cast("bigint").alias("added_count"),
            F.sum(F.greatest(F.col("_e") - F.col("_l"), F.lit(0))).cast("bigint").alias("removed_count"),
        )
        .where((F.col("added_count") > 0) | (F.col("removed_count") > 0))
    )


def satellite_reconcile(sat_a: DataFrame, sat_b: DataFrame, spec: SourceSpec) -> DataFrame:
    """Lines ``(key, row id)`` whose multisets of load seconds differ between two
    satellites, with row counts and first load second on each side."""
    def side(df: DataFrame, k: int) -> DataFrame:
        return df.where(F.col(spec.key).isNotNull()).select(
            spec.key, spec.row_id, load_second(spec.load_ts).alias("_sec"), F.lit(k).alias("_side")
        )

    per_second = side(sat_a, 1).unionByName(side(sat_b, 2)).groupBy(spec.key, spec.row_id, "_sec").agg(
        F.count_if(F.col("_side") == 1).alias("_c1"), F.count_if(F.col("_side") == 2).alias("_c2")
    )
    per_line = per_second.groupBy(spec.key, spec.row_id).agg(
        F.sum("_c1").cast("bigint").alias("s1_rows"),
        F.sum("_c2").cast("bigint").alias("s2_rows"),
        F.min(F.when(F.col("_c1") > 0, F.col("_sec"))).alias("s1_first_load"),
        F.min(F.when(F.col("_c2") > 0, F.col("_sec"))).alias("s2_first_load"),
        F.max((F.col("_c1") != F.col("_c2")).cast("int")).alias("_differs"),
    )
    return per_line.where(F.col("_differs") == 1).drop("_differs")


def instant_literal(value) -> Column:
    """A timestamp literal from an aware (or UTC-naive) datetime, session-zone free."""
    if isinstance(value, Column):
        return value
    ts = value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(ts.timestamp())))


def refresh_audit(snap: DataFrame, spec: SourceSpec, table_name: str, refreshed_at) -> DataFrame:
    """Per snapshot date: rows, distinct hash keys, latest load time, refresh time."""
    stamp = instant_literal(refreshed_at)
    return (
        snap.where(F.col(spec.snapshot_date).isNotNull())
        .groupBy(spec.snapshot_date)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(spec.hash_key).alias("entity_count"),
            F.max(spec.load_ts).alias("latest_load_ltz"),
        )
        .select(
            F.lit(table_name).alias("table_name"), spec.snapshot_date, "row_count", "entity_count",
            "latest_load_ltz", stamp.alias("refreshed_at"),
        )
    )


def approx_entity_profile(snap: DataFrame, spec: SourceSpec, rsd: float = 0.01) -> DataFrame:
    """Per date: exact rows and a HyperLogLog++ estimate of distinct hash keys.

    With ``rsd=0.01`` the estimate's relative standard error is 1%, so it
    stays well inside a 5% bound; sketches merge map-side, so the cost does
    not grow with the number of distinct keys.
    """
    return (
        snap.where(F.col(spec.snapshot_date).isNotNull())
        .groupBy(spec.snapshot_date)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.approx_count_distinct(spec.hash_key, rsd).cast("bigint").alias("approx_entity_count"),
        )
    )


def heavy_keys(sat: DataFrame, spec: SourceSpec, k: int = 10) -> DataFrame:
    """The ``k`` keys with most rows, for skew monitoring.

    Counts are combined map-side before the shuffle, so a key holding a large
    share of the rows costs one partial count per task; the result is exact,
    which is within any approximation bound.
    """
    return (
        sat.where(F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(F.count(F.lit(1)).alias("approx_rows"))
        .orderBy(F.col("approx_rows").desc(), F.col(spec.key).asc())
        .limit(k)
    )

