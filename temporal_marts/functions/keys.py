"""Hash keys, load seconds and UTC dates as Spark Column expressions.

All helpers here are independent of ``spark.sql.session.timeZone``: load
times are instants, and their seconds and UTC calendar dates are computed from
epoch seconds, so the same job gives the same answer on any cluster setting.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class SourceSpec:
    """Column roles of a satellite.

    ``key`` is the business key whose hash identifies the hub entity,
    ``load_ts`` orders versions, and ``row_id`` breaks ties between versions
    loaded in the same second.  The remaining names are the columns the
    snapshot layouts write.
    """

    key: str
    load_ts: str
    row_id: str
    hash_key: str = "dv_hashkey_hub_account"
    snapshot_date: str = "snapshotdate"
    sequence: str = "sequence_number"


def _col(c: str | Column) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def hash_key(c: str | Column) -> Column:
    """16-byte MD5 digest of the UTF-8 text of ``c``; NULL stays NULL.

    The value is hashed exactly as stored: case, white space and Unicode form
    all change the key.
    """
    return F.unhex(F.md5(_col(c).cast("string")))


def hash_hex(c: str | Column) -> Column:
    """The same digest as 32 lower-case hexadecimal digits."""
    return F.md5(_col(c).cast("string"))


def link_hash_key(*cols: str | Column) -> Column:
    """One collision-safe MD5 key for a multi-column business key.

    Every part is written as its UTF-8 byte length, ``':'`` and the text; a
    NULL part is written ``'-1:'``.  The encoding is prefix-free, so distinct
    tuples -- including ones that differ only in where NULLs or separators
    fall -- always hash different texts.
    """
    parts = []
    for c in cols:
        text = _col(c).cast("string")
        parts.append(
            F.when(text.isNull(), F.lit("-1:")).otherwise(
                F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
            )
        )
    return F.unhex(F.md5(F.concat(*parts)))


def load_second(c: str | Column) -> Column:
    """Truncate an instant to its whole second (floor), keeping TimestampType."""
    return F.timestamp_seconds(F.unix_seconds(_col(c)))


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / SECONDS_PER_DAY).cast("int"))


def day_start_utc(day: _dt.date) -> Column:
    """Literal instant of 00:00:00 UTC on ``day``.

    Filtering ``load_ts < day_start_utc(d + 1)`` keeps rows whose UTC load
    date is on or before ``d`` and, unlike a filter on ``utc_date``, is pushed
    down to the Parquet scan as a plain timestamp predicate.
    """
    epoch = _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc).timestamp()
    return F.timestamp_seconds(F.lit(int(epoch)))


def loaded_by(load_ts: str | Column, day: _dt.date) -> Column:
    """True where the load instant's UTC date is on or before ``day``."""
    return _col(load_ts) < day_start_utc(day + _dt.timedelta(days=1))


def as_date(value: str | _dt.date | None) -> _dt.date:
    """Accept ``date`` objects or ISO ``YYYY-MM-DD`` text; None is today in UTC."""
    if value is None:
        return _dt.datetime.now(_dt.timezone.utc).date()
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def version_key(load_sec: str | Column, row_id: str | Column) -> Column:
    """A struct that sorts in version order: load second then row id, NULLs last.

    ``max`` over it picks the last version, which lets "latest row per key"
    run as a partial aggregation instead of a window over a whole key.
    """
    sec = _col(load_sec)
    rid = _col(row_id)
    return F.struct(
        sec.isNull().alias("_sec_null"),
        sec.alias("_sec"),
        rid.isNull().alias("_rid_null"),
        rid.alias("_rid"),
    )
