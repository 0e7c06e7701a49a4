"""ISO-8601 event-time text to a UTC wall-clock ``timestamp_ntz``.

Accepted form: ``YYYY-MM-DD``, ``T`` or one space, ``hh:mm:ss``, an optional
fraction of 1 to 9 digits and an optional ``Z`` or ``+hh:mm``/``-hh:mm``
offset (none means UTC).  Everything is built-in string and date functions;
impossible dates and times give NULL through ``try_make_timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"


def parse_event_time(text: Column) -> Column:
    """UTC wall-clock time of an ISO-8601 string, microseconds (more digits dropped).

    NULL when the text does not have the accepted form or names an impossible
    date, time or offset.  The parts stand at fixed places from either end, so
    one pattern match suffices; ``text`` should be a plain column, as it is
    used many times.
    """
    matches = text.rlike(ISO_PATTERN)
    part = lambda start, length: F.substring(text, start, length).try_cast("int")
    year, month, day, hour, minute, second = part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    fraction = F.rpad(F.regexp_extract(text, r"\.(\d+)", 1), 6, "0")
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), fraction).try_cast("decimal(8,6)")
    sign = F.substring(text, -6, 1)
    has_offset = sign.isin("+", "-")
    off_hours, off_minutes = part(-5, 2), part(-2, 2)
    shift = F.when(has_offset, F.when(sign == "-", -1).otherwise(1) * (off_hours * 60 + off_minutes)).otherwise(F.lit(0))
    sane = (
        (hour <= 23)
        & (minute <= 59)
        & (second <= 59)
        & (~has_offset | ((off_hours <= 23) & (off_minutes <= 59)))
    )
    local = F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds)
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), shift)
    return F.when(matches & sane, utc)
