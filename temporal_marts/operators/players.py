"""Player histories by event time: address versions, and what was known before a moment.

Both need each row's predecessors within its player, and one busy player can
hold a large share of all rows.  So histories are cut into hours.  One small
aggregate per player and hour is carried forward over the hours, and enters
each hour as a marker row that sorts before the hour's own rows.  No task sorts
more than one player's hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from temporal_marts.functions.keys import hash_key
from temporal_marts.operators.sequence import with_sequence

HOUR = "_hour"


def hour_number(wall_clock: str) -> Column:
    """Hours since 1970 of a ``timestamp_ntz`` column."""
    return F.unix_date(F.col(wall_clock).cast("date")) * 24 + F.hour(wall_clock)


def utc_wall_clock(instant: str) -> Column:
    """An instant as UTC ``timestamp_ntz``, whatever the session time zone."""
    seconds = (F.unix_micros(instant).cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def address_versions(
    events: DataFrame, login: str = "user_login", at: str = "datetime_iso8601", address: str = "ip_address"
) -> DataFrame:
    """One row per stretch of a login's events with the same address, in event order.

    Rows lacking login, time or address are left out.  Events at the same time
    are ordered by address.  ``valid_to`` is the next version's start.
    """
    rows = events.where(F.col(login).isNotNull() & F.col(at).isNotNull() & F.col(address).isNotNull()).select(
        login, at, address, hour_number(at).alias(HOUR), F.lit(False).alias("_carried")
    )
    hours = rows.groupBy(login, HOUR).agg(F.max(F.struct(at, address)).alias("_last"))
    earlier = F.lag("_last").over(Window.partitionBy(login).orderBy(HOUR))
    carried = hours.withColumn("_last", earlier).where(F.col("_last").isNotNull())
    markers = carried.select(login, f"_last.{at}", f"_last.{address}", HOUR, F.lit(True).alias("_carried"))
    before = F.lag(address).over(Window.partitionBy(login, HOUR).orderBy(at, address))
    changes = rows.unionByName(markers).withColumn("_before", before).where(~F.col("_carried") & ~F.col(address).eqNullSafe(F.col("_before")))
    versions = with_sequence(changes.select(login, at, address), login, at, address, next_order="valid_to")
    return versions.select(
        hash_key(login).alias("dv_hashkey_player"), login, "sequence_number", address, F.col(at).alias("valid_from"), "valid_to"
    )


def purchase_context(
    events: DataFrame,
    purchase: str = "purchase",
    login: str = "user_login",
    at: str = "datetime_iso8601",
    load_ts: str = "load_ltz",
    keep: tuple[str, ...] = ("log_file_name", "log_file_row_id"),
) -> DataFrame:
    """Every purchase with what had happened *and* been loaded for its player before it.

    An event is known from the later of its own time and its load time, so the
    known events of a purchase are those whose ``_since`` precedes it, and
    their figures are running totals in that order.
    """
    is_purchase = F.col("user_event").eqNullSafe(F.lit(purchase))
    usable = events.where(F.col(login).isNotNull() & F.col(at).isNotNull())
    latest = F.struct(F.col(at).alias("at"), F.col("ip_address").alias("ip"))
    # At equal times a purchase (0) comes before the facts (1): only earlier ones are known.
    facts = usable.where(F.col(load_ts).isNotNull()).select(
        login,
        F.greatest(at, utc_wall_clock(load_ts)).alias("_since"),
        F.lit(1).alias("_kind"),
        F.lit(1).cast("long").alias("known_rows"),
        is_purchase.cast("long").alias("known_purchases"),
        latest.alias("_latest"),
    )
    purchases = usable.where(is_purchase).select(*keep, login, F.col(at).alias("_since"), F.lit(0).alias("_kind"))
    rows = purchases.unionByName(facts, allowMissingColumns=True).withColumn(HOUR, hour_number("_since"))

    def totals(window=None) -> list[Column]:
        found = {"known_rows": F.sum("known_rows"), "known_purchases": F.sum("known_purchases"), "_latest": F.max("_latest")}
        return [(total if window is None else total.over(window)).alias(name) for name, total in found.items()]

    earlier_hours = Window.partitionBy(login).orderBy(HOUR).rowsBetween(Window.unboundedPreceding, -1)
    markers = rows.groupBy(login, HOUR).agg(*totals()).select(login, HOUR, F.lit(-1).alias("_kind"), *totals(earlier_hours))
    so_far = (
        Window.partitionBy(login, HOUR)
        .orderBy(F.col("_since").asc_nulls_first(), "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = rows.unionByName(markers, allowMissingColumns=True).select(*keep, login, "_since", "_kind", *totals(so_far))
    return counted.where("_kind = 0").select(
        *keep,
        login,
        F.col("_since").alias("purchased_at"),
        F.coalesce("known_rows", F.lit(0)).cast("long").alias("known_rows"),
        F.coalesce("known_purchases", F.lit(0)).cast("long").alias("known_purchases"),
        F.col("_latest.at").alias("last_event"),
        F.col("_latest.ip").alias("last_ip_address"),
    )
