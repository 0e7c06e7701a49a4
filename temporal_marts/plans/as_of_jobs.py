"""True point-in-time jobs over both satellites."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporal_marts.functions.keys import hash_key
from temporal_marts.operators import as_of
from temporal_marts.operators.sequence import with_sequence
from temporal_marts.plans.common import SPAN_END, SPAN_START, log_satellites
from temporal_marts.sources import gamelogs

RESOLVED_COLUMNS = [
    "as_of", "dv_hashkey_hub_account", "log_file_name", "log_file_row_id",
    "datetime_iso8601", "ip_address", "user_event", "user_login",
]


def pit_as_of(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Per file and day: each satellite's latest load second and version count."""
    return as_of.as_of_pit(log_satellites(spark, tables_dir), start, end)


def pit_as_of_weekly(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """The true PIT table at Sundays only (expanded over Sundays, not days)."""
    return as_of.as_of_pit(log_satellites(spark, tables_dir), start, end, grain="week")


def pit_as_of_monthly(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """The true PIT table at month ends only."""
    return as_of.as_of_pit(log_satellites(spark, tables_dir), start, end, grain="month")


def mart_by_hash_key(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """True PIT pointers resolved by hash key and stored sequence number."""
    return as_of.resolved_as_of(log_satellites(spark, tables_dir), start, end, by="sequence").select(*RESOLVED_COLUMNS)


def mart_by_load_time(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """True PIT pointers resolved by hash key and load second: the last line of
    that second in version order, with no sequence numbers involved."""
    return as_of.resolved_as_of(log_satellites(spark, tables_dir), start, end, by="load_time").select(*RESOLVED_COLUMNS)


def mart_without_pit(spark: SparkSession, tables_dir: str, as_of_date=_dt.date(2024, 3, 15)) -> DataFrame:
    """One date's as-of answer straight from the satellites, without a PIT table."""
    return as_of.direct_as_of(log_satellites(spark, tables_dir), as_of_date).select(*RESOLVED_COLUMNS)


def as_of_equivalence_check(spark: SparkSession, tables_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Per day: rows via resolved PIT pointers, rows straight from the satellites,
    and rows in one answer but not the other (NULL equal to NULL)."""
    per_day = as_of.equivalence_by_day(log_satellites(spark, tables_dir), start, end)
    days = spark.range((end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("as_of"))
    return days.join(per_day, on="as_of", how="left").select(
        "as_of",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_via_pit", "rows_direct", "mismatched_rows")],
    )


def satellite_effectivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each first-satellite version with its validity interval ``[valid_from, valid_to)``."""
    spec = gamelogs.LOGS
    a = gamelogs.read(spark, tables_dir, "game_logs")
    base = a.where(F.col(spec.key).isNotNull() & F.col(spec.load_ts).isNotNull()).select(
        spec.key, spec.row_id, as_of.load_second(spec.load_ts).alias("valid_from")
    )
    numbered = with_sequence(base, spec.key, "valid_from", spec.row_id, out=spec.sequence, next_order="valid_to")
    return numbered.select(
        hash_key(spec.key).alias(spec.hash_key), spec.key, spec.row_id, spec.sequence, "valid_from", "valid_to"
    )
