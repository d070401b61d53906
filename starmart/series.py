"""Helpers for building district and province time series from reports.

``report_date`` is parsed from the ISO date prefix of ``tanggal``. Reports without a valid date or
without an area code are excluded.

Reports are aggregated per area and period before any window is applied. Each series then has at
most one row per calendar day regardless of report volume, which keeps window partitions small.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_date,
    date_add,
    explode,
    isnotnull,
    lit,
    unix_date,
)

from starmart.functions.dates import parse_date_prefix, week_start

# Weekly cases per 100,000 residents at or above which a district has high incidence.
HIGH_INCIDENCE_THRESHOLD = 100

# Earliest plausible report date. The latest is tomorrow.
EPIDEMIC_START = date(2019, 12, 1)

# Window functions sort all series in a task at once, using about 400 bytes of memory per daily row.
_REPORTS_PER_TASK = 400_000

_CODE_COLUMNS = {
    "district_id": "kode_kab",
    "province_id": "kode_prov",
    "site_code": "site_code",
}


def select_dated_reports(reports: DataFrame, area: str = "district_id") -> DataFrame:
    """Add the ``report_date`` and ``area`` columns, dropping reports where either is null."""
    with_area = reports.withColumn(area, col(_CODE_COLUMNS[area])).filter(
        isnotnull(area)
    )
    # Without the explode, the date would be parsed twice: in the filter and in the projection.
    report_date = explode(array(parse_date_prefix("tanggal")))
    return with_area.withColumn("report_date", report_date).filter(
        isnotnull("report_date")
    )


def is_plausible_day(min_date: date = EPIDEMIC_START) -> Column:
    """Check that ``report_date`` is in range, to catch mistyped years such as 1970 or 2201."""
    return col("report_date").between(lit(min_date), date_add(current_date(), 1))


def daily_totals(
    reports: DataFrame, area: str = "district_id", **columns: str
) -> DataFrame:
    """Sum the given columns per area and ``report_date``, aliasing each sum to its keyword."""
    return (
        select_dated_reports(reports, area)
        .groupBy(area, "report_date")
        .agg(*_sum_exprs(columns))
    )


def weekly_totals(reports: DataFrame, **columns: str) -> DataFrame:
    """Sum the given columns per district and ``week_start`` (Monday)."""
    week = week_start("report_date").alias("week_start")
    return (
        select_dated_reports(reports)
        .groupBy("district_id", week)
        .agg(*_sum_exprs(columns))
    )


def spread_series(
    days: DataFrame, reports: DataFrame, area: str = "district_id"
) -> DataFrame:
    """Repartition ``days`` by area, scaling the partition count with the number of ``reports``.

    This replaces the shuffle that windows over the area need anyway. Spark would size that shuffle
    by compressed bytes, leaving a task with millions of daily rows to hold in each sort.
    """
    parallelism = days.sparkSession.sparkContext.defaultParallelism
    return days.repartition(
        max(parallelism, reports.count() // _REPORTS_PER_TASK + 1), area
    )


def daily_window(area: str = "district_id") -> WindowSpec:
    """Return a per-area window ordered by date. Range frames count calendar days, not rows."""
    return Window.partitionBy(area).orderBy(unix_date("report_date"))


def with_population(districts: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``population`` from the register; null if not positive or the district is missing."""
    populations = register.filter(col("population") > 0).select(
        col("kode_kab").alias("district_id"), "population"
    )
    return districts.join(populations, "district_id", "left")


def is_high_incidence(threshold: int = HIGH_INCIDENCE_THRESHOLD) -> Column:
    """Check whether ``cases`` per 100,000 ``population`` reach the threshold, without rounding."""
    cases, population = (
        col(name).cast("decimal(20, 0)") for name in ("cases", "population")
    )
    return cases * 100_000 >= population * threshold


def _sum_exprs(columns: dict[str, str]) -> list[Column]:
    return [F.sum(column).alias(name) for name, column in columns.items()]
