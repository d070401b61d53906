"""Estimate the daily reproduction number: the average number of people each case infects.

Applies the renewal estimator of Cori et al., "A New Framework and Software to Estimate Time-Varying
Reproduction Numbers During Epidemics" (2013), to series corrected for reporting artifacts.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expm1,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    lit,
    log,
    log1p,
    rint,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from starmart.functions.numbers import clamp_non_negative, safe_ratio
from starmart.models.daily import (
    district_day_window,
    fill_calendar,
    numbered_days,
    remove_weekly_seasonality,
)
from starmart.schema import CASES
from starmart.series import select_dated_reports, is_plausible_day, spread_series

# Length of the trailing window that each estimate is pooled over.
SMOOTHING_WINDOW_DAYS = 7

# Backlog thresholds: the minimum case count, and the ratio to the highest nearby day.
_BACKLOG_CASES, _BACKLOG_FACTOR = 10, 2.5

# A weak gamma prior with a mean of one.
_PRIOR_SHAPE = _PRIOR_RATE = 1.0
# The z-score for a two-sided 95% interval.
_Z_95 = 1.959964


def serial_interval_weights(
    mean: float = 4.7, stddev: float = 2.9, max_days: int = 14
) -> list[float]:
    """Return serial interval probabilities for 1 to ``max_days`` days, from a gamma density.

    The defaults are the COVID-19 estimates of Nishiura et al. (2020).
    """
    shape = (mean / stddev) ** 2
    rate = mean / stddev**2
    density = [
        day ** (shape - 1) * math.exp(-rate * day) for day in range(1, max_days + 1)
    ]
    return [value / sum(density) for value in density]


def correct_reporting_artifacts(reports: DataFrame) -> DataFrame:
    """Return a corrected daily series for each district, from its first report to its last.

    Reports are deduplicated to the latest received per site and day. A day with fewer reports than
    usual, because some are late or lost, is scaled up, and ``observed`` is the fraction received.
    Days without a count are interpolated. ``incidence`` is the result without weekly seasonality.

    Negative corrections and backlogs belong to unknown earlier days, so they are redistributed
    proportionally over all earlier days. The restated case count is ``incidence * restated``.
    """
    daily_df = remove_weekly_seasonality(_aggregate_district_days(reports)).drop(
        "rhythm"
    )
    filled_df = fill_calendar(_with_restatements(daily_df))
    return filled_df.select(
        "district_id",
        "day",
        "report_date",
        clamp_non_negative(expm1("level")).alias("incidence"),
        "restated",
        when(col("is_reported"), col("observed")).otherwise(0.0).alias("observed"),
    )


def reproduction_numbers(
    reports: DataFrame, interval: list[float] | None = None, as_of: date | None = None
) -> DataFrame:
    """Return ``cases`` and the trailing-week ``r_mean`` with a 95% interval, per district and day.

    Every day from a district's first report to its last has a row. Each day is weighted by its own
    reporting completeness and that of the preceding serial interval, and noisy series are
    downweighted. Late reports, gaps, noise and low counts therefore widen the interval, at most to
    that of the prior. Restating earlier days changes their level but not their growth rate, so it
    introduces no spurious trend change.

    If ``as_of`` is given, reports received after that date are excluded.
    """
    if as_of:
        reports = reports.filter(
            coalesce(col("received_at").cast("date") <= as_of, lit(True))
        )
    lag_weights = interval or serial_interval_weights()
    window = district_day_window()
    incidence = col("incidence")
    observed = col("observed")

    def weighted_lag_sum(value: Column) -> Column:
        lagged = (
            lag(value, offset, 0.0).over(window)
            for offset in range(1, len(lag_weights) + 1)
        )
        return sum(
            lag_weight * lag_value for lag_weight, lag_value in zip(lag_weights, lagged)
        )

    def rolling_sum(value: Column) -> Column:
        return zeroifnull(
            F.sum(value).over(window.rowsBetween(1 - SMOOTHING_WINDOW_DAYS, 0))
        )

    prev_incidence = lag(incidence).over(window)
    daily_df = correct_reporting_artifacts(reports).withColumns(
        {
            "infectious": safe_ratio(
                weighted_lag_sum(incidence), weighted_lag_sum(lit(1.0))
            ),
            "weight": observed
            * weighted_lag_sum(observed)
            * least("restated", lit(1.0)),
            # For Poisson counts this has a mean of one; any excess is overdispersion from reporting.
            "jumpiness": safe_ratio(
                F.pow(incidence - prev_incidence, 2), incidence + prev_incidence
            ),
        }
    )
    weight = when(col("infectious") > 0, col("weight"))
    noise = avg(when(observed > 0, col("jumpiness")))
    dispersion = greatest(
        noise.over(window.rowsBetween(1 - 3 * SMOOTHING_WINDOW_DAYS, 0)), lit(1.0)
    )
    posteriors = daily_df.withColumns(
        {
            "days_observed": rolling_sum((observed > 0).cast("int")).cast("int"),
            "shape": _PRIOR_SHAPE + rolling_sum(weight * incidence) / dispersion,
            "rate": _PRIOR_RATE + rolling_sum(weight * col("infectious")) / dispersion,
        }
    )
    return posteriors.select(
        "district_id",
        "report_date",
        (incidence * col("restated")).alias("cases"),
        "days_observed",
        (col("shape") / col("rate")).alias("r_mean"),
        _gamma_quantile(-_Z_95).alias("r_low"),
        _gamma_quantile(_Z_95).alias("r_high"),
    )


def _aggregate_district_days(reports: DataFrame) -> DataFrame:
    """Return the log case ``level`` and the sum of ``corrections`` per district and day."""
    # Reports without a site code cannot be deduplicated, so each counts as a separate site.
    has_site = isnotnull("site_code")
    cases = col("latest")[CASES]
    copies = col("copies")
    site_daily_df = (
        select_dated_reports(reports)
        .filter(is_plausible_day())
        .groupBy("district_id", "report_date", "site_code", when(~has_site, col(CASES)))
        .agg(
            F.max(struct(isnotnull(CASES), "received_at", CASES)).alias("latest"),
            when(has_site, 1).otherwise(count("*")).cast("double").alias("copies"),
        )
    )
    daily_df = site_daily_df.groupBy("district_id", "report_date").agg(
        F.sum(when(cases >= 0, cases * copies)).alias("total"),
        F.sum(when(cases >= 0, copies)).alias("reports"),
        F.sum(when(cases < 0, cases * copies)).alias("corrections"),
    )
    expected_reports = rint(
        avg("reports").over(district_day_window().rangeBetween(-14, 0))
    )
    completeness = col("reports") / expected_reports
    return numbered_days(spread_series(daily_df, reports)).withColumns(
        {
            "level": log1p(col("total") / completeness),
            "observed": least(completeness, lit(1.0)),
        }
    )


def _with_restatements(df: DataFrame) -> DataFrame:
    """Smooth backlog spikes and add ``restated``, the factor by which later days revise each day.

    A backlog is an isolated spike. An outbreak does not qualify because the following days are also
    high, nor does a spike on the latest day, which has no following days to compare with.
    """
    window = district_day_window()
    level = col("level")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    max_before, max_after = (
        F.max(level).over(window.rangeBetween(*bounds)) for bounds in ((-3, -1), (1, 3))
    )
    threshold = level - math.log(_BACKLOG_FACTOR)
    is_backlog = (
        (threshold > max_before)
        & (threshold > max_after)
        & (level >= math.log1p(_BACKLOG_CASES))
    )
    df = df.withColumn("own", when(~is_backlog.eqNullSafe(True), level))

    local_mean = avg("own").over(window.rangeBetween(-3, 3))
    smoothed = coalesce(
        "own", local_mean, last("own", ignorenulls=True).over(preceding), lit(0.0)
    )
    df = df.withColumn("steady", smoothed).withColumns(
        {
            "moved": zeroifnull(exp(level) - exp("steady")) + zeroifnull("corrections"),
            "level": col("steady"),
            "observed": when(isnotnull("own"), col("observed")).otherwise(0.0),
        }
    )
    preceding_cases = F.sum(expm1(level) + col("moved")).over(preceding)
    scale_factor = greatest(
        1 + zeroifnull(safe_ratio("moved", preceding_cases)), lit(1e-9)
    )
    df = df.withColumn("step", log(scale_factor))
    cumulative_log_factor = F.sum("step").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_log_factor = F.sum("step").over(Window.partitionBy("district_id"))
    restated = exp(total_log_factor - cumulative_log_factor).alias("restated")
    return df.select("district_id", "day", "report_date", "level", "observed", restated)


def _gamma_quantile(z: float) -> Column:
    """Approximate a gamma quantile with Wilson-Hilferty, which treats the cube root as normal."""
    variance = 1 / (9 * col("shape"))
    cube_root = clamp_non_negative(1 - variance + z * sqrt(variance))
    return col("shape") / col("rate") * F.pow(cube_root, 3)
