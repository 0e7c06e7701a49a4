"""Calendar dimension jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from temporal_marts.functions.dates import calendar, fiscal_calendar as make_fiscal
from temporal_marts.operators import checks
from temporal_marts.plans.common import CALENDAR_DAYS, CALENDAR_START, FISCAL_START_MONTH, report_dates_outside


def calendar_dimension(spark: SparkSession, tables_dir: str, start=CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """The calendar dimension; reports stored snapshot dates it does not cover."""
    cal = calendar(spark, start, days)
    report_dates_outside(spark, tables_dir, cal)
    return cal


def calendar_profile(spark: SparkSession, tables_dir: str, start=CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Day count, first/last day and month-end, week-end and week-start counts."""
    cal = calendar(spark, start, days)
    report_dates_outside(spark, tables_dir, cal)
    return checks.calendar_profile(cal)


def fiscal_calendar(
    spark: SparkSession, tables_dir: str, start=CALENDAR_START, days: int = CALENDAR_DAYS, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Fiscal year, quarter and period with end flags (fiscal years start in July)."""
    cal = calendar(spark, start, days)
    report_dates_outside(spark, tables_dir, cal)
    return make_fiscal(spark, start, days, start_month)
