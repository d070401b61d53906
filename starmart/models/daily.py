"""Shared transformations for models of daily district time series."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    date_add,
    datediff,
    expr,
    lead,
    lit,
    log1p,
    unix_date,
    when,
    zeroifnull,
)

from starmart.functions.numbers import safe_ratio

# Number of zero-valued pseudo-observations used to shrink each weekday effect toward zero.
_WEEKDAY_PRIOR_DAYS = 3


def mean_log_level(count_col: str) -> Column:
    """Aggregate to ``ln(1 + mean count)``, excluding negative counts, which are corrections."""
    return log1p(avg(when(col(count_col) >= 0, col(count_col))))


def district_day_window() -> WindowSpec:
    """Return a per-district window ordered by ``day``. All steps use it to share a single sort."""
    return Window.partitionBy("district_id").orderBy("day")


def numbered_days(days: DataFrame) -> DataFrame:
    """Add ``day``: the ``report_date`` as days since the Unix epoch."""
    return days.withColumn("day", unix_date("report_date"))


def remove_weekly_seasonality(days: DataFrame) -> DataFrame:
    """Subtract each district's weekday effects from the log ``level`` and store them in ``rhythm``.

    ``rhythm`` is an array from Monday to Sunday. Effects are measured against a centred 7-day
    moving average, so that epidemic waves are not mistaken for seasonality.
    """
    window = district_day_window()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def estimate_weekday_effect(weekday: int) -> Column:
        residual = expr(f"CASE WHEN _weekday = {weekday} THEN _excess END")
        smoothed_count = count(residual).over(full_window) + _WEEKDAY_PRIOR_DAYS
        return zeroifnull(F.sum(residual).over(full_window) / smoothed_count)

    moving_avg = avg("level").over(window.rangeBetween(-3, 3))
    return (
        days.withColumns(
            {"_excess": col("level") - moving_avg, "_weekday": F.weekday("report_date")}
        )
        .withColumn("rhythm", array(*map(estimate_weekday_effect, range(7))))
        .withColumn("level", expr("level - rhythm[_weekday]"))
        .drop("_excess", "_weekday")
    )


def fill_calendar(days: DataFrame) -> DataFrame:
    """Fill in missing dates so row offsets equal day offsets. Filter out implausible dates first.

    On inserted rows, ``is_reported`` is false, ``level`` is linearly interpolated, and other
    columns are forward-filled from the last reported day.
    """
    window = district_day_window()
    offset = col("_offset")
    return (
        days.withColumn("_step", lead("day").over(window) - col("day"))
        .withColumn("_rise", lead("level").over(window) - col("level"))
        .withColumn("_offset", expr("explode(sequence(0, ifnull(_step, 1) - 1))"))
        .withColumns(
            {
                "day": col("day") + offset,
                "report_date": date_add("report_date", offset),
                "is_reported": offset == 0,
                "level": expr("level + ifnull(_rise * _offset / _step, 0)"),
            }
        )
        .drop("_step", "_rise", "_offset")
    )


def interpolate_log_level(neighbours: Column, day: Column) -> Column:
    """Estimate a day's log level by inverse distance weighting of ``(report_date, level)`` pairs."""
    observed = F.filter(neighbours, lambda point: point["level"].isNotNull())

    def weighted_sum(value_fn: Callable[[Column], Column]) -> Column:
        def accumulate(acc: Column, point: Column) -> Column:
            return acc + value_fn(point) / (
                F.pow(datediff(day, point["report_date"]), 2) + 4
            )

        return aggregate(observed, lit(0.0), accumulate)

    return safe_ratio(
        weighted_sum(lambda point: point["level"]), weighted_sum(lambda _: lit(1.0))
    )
