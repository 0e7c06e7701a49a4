"""Calendar dimension, fiscal extension and the grain dates used by cuts.

The calendar is generated by ``spark.range`` and built-in date functions, so
its size is exactly the number of days asked for.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from temporal_marts.functions.keys import as_date

CALENDAR_COLUMNS = [
    "as_of", "year", "month", "month_name", "day_of_month", "day_of_week",
    "day_name", "week_of_year", "day_of_year", "month_lastday", "week_lastday",
    "week_firstday",
]

# Flag column of the calendar that marks the last day of each grain.
GRAIN_FLAGS = {
    "week": "week_lastday",
    "month": "month_lastday",
    "fiscal_period": "fiscal_period_lastday",
    "fiscal_quarter": "fiscal_quarter_lastday",
    "fiscal_year": "fiscal_year_lastday",
}


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("smallint")


def calendar(spark: SparkSession, start: str | _dt.date, days: int) -> DataFrame:
    """One row per day from ``start``: date parts and end-of-period flags.

    Columns follow the declared calendar layout: numeric parts and flags are
    ``smallint``; ``month_name``/``day_name`` are three-letter English
    abbreviations; ``day_of_week`` is the text ``'0'``..``'6'`` with ``'0'``
    for Sunday; ``week_of_year`` is the ISO-8601 week; weeks run Monday to
    Sunday, so ``week_lastday`` marks Sundays and ``week_firstday`` Mondays.
    """
    first = as_date(start)
    day = F.date_add(F.lit(first), F.col("id").cast("int")).alias("as_of")
    d = F.col("as_of")
    return spark.range(int(days)).select(day).select(
        d,
        F.year(d).cast("smallint").alias("year"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.dayofmonth(d).cast("smallint").alias("day_of_month"),
        (F.dayofweek(d) - 1).cast("string").alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        F.weekofyear(d).cast("smallint").alias("week_of_year"),
        F.dayofyear(d).cast("smallint").alias("day_of_year"),
        _flag(d == F.last_day(d)).alias("month_lastday"),
        _flag(F.dayofweek(d) == 1).alias("week_lastday"),
        _flag(F.dayofweek(d) == 2).alias("week_firstday"),
    )


def with_fiscal(cal: DataFrame, start_month: int = 7) -> DataFrame:
    """Add fiscal year, quarter and period with their end flags.

    A fiscal year starts on the first day of ``start_month`` and is named for
    the calendar year in which it ends.  Periods are months numbered from the
    start month, quarters are three periods.
    """
    if not 1 <= start_month <= 12:
        raise ValueError("start_month must be 1..12")
    d = F.col("as_of")
    period = ((F.month(d) - F.lit(start_month) + F.lit(12)) % F.lit(12)) + F.lit(1)
    month_end = d == F.last_day(d)
    shift = (12 - (start_month - 1)) % 12
    return cal.select(
        *cal.columns,
        F.year(F.add_months(d, shift)).cast("smallint").alias("fiscal_year"),
        (F.floor((period - 1) / 3) + 1).cast("smallint").alias("fiscal_quarter"),
        period.cast("smallint").alias("fiscal_period"),
        _flag(month_end).alias("fiscal_period_lastday"),
        _flag(month_end & (period % 3 == 0)).alias("fiscal_quarter_lastday"),
        _flag(month_end & (period == 12)).alias("fiscal_year_lastday"),
    )


def fiscal_calendar(spark: SparkSession, start: str | _dt.date, days: int, start_month: int = 7) -> DataFrame:
    """The fiscal columns of :func:`with_fiscal` for a generated calendar."""
    return with_fiscal(calendar(spark, start, days), start_month).select(
        "as_of", "fiscal_year", "fiscal_quarter", "fiscal_period",
        "fiscal_period_lastday", "fiscal_quarter_lastday", "fiscal_year_lastday",
    )


def grain_dates(cal: DataFrame, grain: str) -> DataFrame:
    """The ``as_of`` dates of ``cal`` that end a grain (``'day'`` keeps all)."""
    if grain == "day":
        return cal.select(F.col("as_of").alias("snapshotdate"))
    flag = GRAIN_FLAGS.get(grain)
    if flag is None:
        raise ValueError(f"unknown grain {grain!r}; expected day or one of {sorted(GRAIN_FLAGS)}")
    if flag not in cal.columns:
        cal = with_fiscal(cal)
    return cal.where(F.col(flag) == 1).select(F.col("as_of").alias("snapshotdate"))


def date_range(start: str | _dt.date, end: str | _dt.date) -> list[_dt.date]:
    """Dates from ``start`` to ``end`` inclusive (a driver-side parameter list)."""
    a, b = as_date(start), as_date(end)
    return [a + _dt.timedelta(days=i) for i in range((b - a).days + 1)]
