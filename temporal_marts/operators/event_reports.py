"""Weekly reports that show what was known about events at each week end.

A line counts from the first Sunday on or after its load date.  Each distinct
thing is therefore counted once, at the Sunday it became known, and running
totals over at most one row per Sunday give every later figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from temporal_marts.functions.keys import SourceSpec, as_date, hash_key, utc_date


def week_end(day: Column) -> Column:
    """The Sunday on or after ``day``."""
    return F.next_day(F.date_sub(day, 1), "SUN")


def event_week_restatement(
    src: DataFrame, spec: SourceSpec, start, end, event_ts: str = "datetime_iso8601", login: str = "user_login"
) -> DataFrame:
    """Distinct lines and logins of each event week as known at every Sunday from its own to ``end``.

    ``start`` is a Monday and ``end`` a Sunday.  Rows without a key, row id,
    load time or event time are left out; weeks without lines report zeros.
    """
    first, last = F.lit(as_date(start)), F.lit(as_date(end))
    event_end = week_end(F.to_date(event_ts))
    rows = (
        src.dropna(subset=[spec.key, spec.row_id, spec.load_ts, event_ts])
        .select(
            F.date_sub(event_end, 6).alias("week_start"),
            F.greatest(event_end, week_end(utc_date(spec.load_ts))).alias("as_of"),
            spec.key,
            spec.row_id,
            login,
        )
        .where((F.col("week_start") >= first) & (F.col("as_of") <= last))
    )

    def newly_known(things: list[str], name: str) -> DataFrame:
        known_from = rows.dropna(subset=things).groupBy("week_start", *things).agg(F.min("as_of").alias("as_of"))
        return known_from.groupBy("week_start", "as_of").agg(F.count("*").alias(name))

    week = F.expr("INTERVAL 7 DAYS")
    grid = (
        src.sparkSession.range(1)
        .select(F.explode(F.sequence(first, last, week)).alias("week_start"))
        .select("week_start", F.explode(F.sequence(F.date_add("week_start", 6), last, week)).alias("as_of"))
    )
    so_far = Window.partitionBy("week_start").orderBy("as_of")
    added = F.coalesce("lines", F.lit(0))
    return (
        grid.join(newly_known([spec.key, spec.row_id], "lines"), ["week_start", "as_of"], "left")
        .join(newly_known([login], "logins"), ["week_start", "as_of"], "left")
        .select(
            "week_start",
            "as_of",
            F.sum(added).over(so_far).alias("known_lines"),
            F.sum(F.coalesce("logins", F.lit(0))).over(so_far).alias("known_logins"),
            added.alias("added_lines"),
        )
    )


def player_states(
    src: DataFrame,
    spec: SourceSpec,
    first_week_end,
    last_week_end,
    login: str = "user_login",
    event_ts: str = "datetime_iso8601",
    event: str = "user_event",
    address: str = "ip_address",
) -> DataFrame:
    """Per Sunday and login, the number of known events, their time span and the latest one.

    The latest event is the greatest by event time, load time, key, row id,
    event and address, NULLs first.  A login stays present on every later
    Sunday.  Rows without a login, load time or event time are left out.
    """
    first, last = F.lit(as_date(first_week_end)), F.lit(as_date(last_week_end))
    by_week = (
        src.dropna(subset=[login, spec.load_ts, event_ts])
        .withColumn("as_of", F.greatest(first, week_end(utc_date(spec.load_ts))))
        .where(F.col("as_of") <= last)
        .groupBy(login, "as_of")
        .agg(
            F.count("*").alias("n"),
            F.min(event_ts).alias("first_event"),
            F.max(F.struct(event_ts, spec.load_ts, spec.key, spec.row_id, event, address)).alias("latest"),
        )
    )
    weeks = Window.partitionBy(login).orderBy("as_of")
    so_far = weeks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("as_of").over(weeks), 7), last)
    return by_week.select(
        login,
        F.sum("n").over(so_far).alias("event_rows"),
        F.min("first_event").over(so_far).alias("first_event"),
        F.max("latest").over(so_far).alias("latest"),
        F.sequence("as_of", until, F.expr("INTERVAL 7 DAYS")).alias("week_ends"),
    ).select(
        F.explode("week_ends").alias("as_of"),
        hash_key(login).alias("dv_hashkey_player"),
        login,
        "event_rows",
        "first_event",
        F.col(f"latest.{event_ts}").alias("last_event"),
        F.col(f"latest.{event}").alias("last_user_event"),
        F.col(f"latest.{address}").alias("last_ip_address"),
    )
