"""Detect sustained changes in a district's case trend or reporting pattern.

Uses the moving-sum (MOSUM) method of Eichinger and Kirch (2018): compare the windows before and
after each day, and keep the days on which they differ most. Window sums are differences of
cumulative sums, so the cost per day is independent of the window length.
"""

from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    exp,
    expm1,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from starmart.functions.numbers import safe_ratio
from starmart.models.daily import (
    district_day_window,
    fill_calendar,
    mean_log_level,
    numbered_days,
)
from starmart.schema import CASES
from starmart.series import select_dated_reports, is_plausible_day, spread_series

# Minimum effect sizes: in daily growth of log cases, in a log count, and in a share of days.
MIN_GROWTH_CHANGE = 0.03
MIN_LEVEL_CHANGE = 0.4
MIN_SHARE_CHANGE = 0.3

# Variance floor that keeps scores finite for a noise-free series.
_MIN_VARIANCE = 1e-4

# Longer gaps are treated as outages, which do not reflect a district's normal reporting regularity.
_MAX_REGULAR_GAP_DAYS = 7

# Expressions summed over the windows before and after each day. x is the day number, y log cases.
_TERMS = {
    "open": "is_open",
    "reported": "is_reported",
    "reports": "reports",
    "squared_reports": "reports * reports",
    "timed": "on_time IS NOT NULL",
    "punctual": "on_time",
    "n": "y IS NOT NULL",
    "x": "x",
    "y": "y",
    "xx": "x * x",
    "xy": "x * y",
    "yy": "y * y",
}


def change_points(
    reports: DataFrame,
    as_of: date | None = None,
    weeks: int = 4,
    min_score: float = 4.5,
) -> DataFrame:
    """Return each change point's ``change_date``, ``kind``, ``before``, ``after`` and ``score``.

    A change must persist for ``weeks`` weeks and measure at least ``min_score`` standard errors.
    Windows span whole weeks so that weekly seasonality is not mistaken for a change. The kinds are:

    - ``growth``: the daily growth factor of cases changed.
    - ``level``: cases per report shifted to a new level.
    - ``sites``: the number of reports per day changed, e.g. because a site joined or left.
    - ``silence``: a district that reported on most days stopped. If it has not resumed, this is
      detected only when ``as_of`` gives the end of the observation period.
    - ``regularity``: the share of days with a report changed.
    - ``punctuality``: the share of reports received by their report date changed.
    """
    window_days = 7 * weeks
    sums = _with_past_and_future_sums(
        _build_district_calendar(reports, as_of), window_days
    )
    fits = _with_linear_fit(_with_linear_fit(sums, "past"), "future")
    tests = [
        _detect_case_change(window_days),
        _detect_site_count_change(window_days),
        _detect_reporting_gap(window_days),
        _detect_share_change(
            "regularity", "reported", "open", min_whole=window_days / 2
        ),
        _detect_share_change(
            "punctuality", "punctual", "timed", min_whole=window_days / 4
        ),
    ]
    candidates = (
        _with_case_scores(fits)
        .select(
            "district_id", "day", posexplode(array(*tests)).alias("test", "finding")
        )
        .select("district_id", "day", "test", "finding.*")
        .filter(col("score") >= min_score)
    )

    # Non-maximum suppression: days near a change point all score high, so keep only the peak.
    peak_window = (
        Window.partitionBy("district_id", "test")
        .orderBy("day")
        .rangeBetween(-window_days, window_days)
    )
    best_day = max_by("day", struct("score", -col("day"))).over(peak_window)
    changes = candidates.withColumn("best_day", best_day).filter(
        col("day") == col("best_day")
    )
    # A "silence" change is detected on the last reported day, so it starts one day later.
    change_date = expr(
        "date_from_unix_date(day + int(kind = 'silence')) AS change_date"
    )
    return changes.select(
        "district_id", change_date, "kind", "before", "after", "score"
    )


def get_last_active_day(reports: DataFrame) -> date | None:
    """Return the last arrival date with multiple reports and at least 10% of the median volume.

    This marks the end of the observation period and is robust to outlier arrival timestamps.
    """
    arrivals = reports.select(col("received_at").cast("date").alias("report_date"))
    daily_counts = arrivals.filter(is_plausible_day()).groupBy("report_date").count()
    counts = dict(daily_counts.filter(col("count") > 1).collect())
    median_count = median(counts.values()) if counts else 0
    return max(
        (day for day, count in counts.items() if count >= median_count / 10),
        default=None,
    )


def _build_district_calendar(reports: DataFrame, as_of: date | None) -> DataFrame:
    """Build gap-filled daily metrics for each district, from its first report to its last."""
    is_on_time = col("received_at").cast("date") <= col("report_date")
    daily = (
        select_dated_reports(reports)
        .filter(is_plausible_day())
        .groupBy("district_id", "report_date")
        .agg(
            mean_log_level(CASES).alias("level"),
            avg(is_on_time.cast("int")).alias("on_time"),
            F.count("*").cast("double").alias("reports"),
        )
        .transform(spread_series, reports)
    )
    next_report = lead("report_date").over(district_day_window())
    gap_ends = {
        "gap": next_report,
        "silent_days": least(next_report, lit(as_of).cast("date")),
    }
    daily = numbered_days(daily).withColumns(
        {name: datediff(end, "report_date") - 1 for name, end in gap_ends.items()}
    )
    return fill_calendar(daily).selectExpr(
        "district_id",
        "day",
        "is_reported",
        f"is_reported OR gap <= {_MAX_REGULAR_GAP_DAYS} AS is_open",
        "CASE WHEN is_reported THEN silent_days END AS silent_days",
        "CASE WHEN is_reported THEN reports END AS reports",
        "CASE WHEN is_reported THEN on_time END AS on_time",
        "CASE WHEN is_reported THEN level END AS y",
        "CASE WHEN is_reported AND level IS NOT NULL THEN double(day) END AS x",
    )


def _with_past_and_future_sums(calendar: DataFrame, window_days: int) -> DataFrame:
    """Sum each term over the windows before (``past_*``) and starting on (``future_*``) each day.

    Days with insufficient history are dropped. Sums over an incomplete future window are null.
    """
    window = district_day_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    running_sums = [
        expr(f"sum(ifnull(double({term}), 0))").over(cumulative_window).alias(name)
        for name, term in _TERMS.items()
    ]
    boundary_sums = calendar.withColumn("running", struct(*running_sums)).select(
        "district_id",
        "day",
        "silent_days",
        lag("running", window_days + 1).over(window).alias("opening"),
        lag("running").over(window).alias("eve"),
        lead("running", window_days - 1).over(window).alias("closing"),
    )
    return boundary_sums.dropna(subset="opening").selectExpr(
        "district_id",
        "day",
        "silent_days",
        *(f"eve.{name} - opening.{name} AS past_{name}" for name in _TERMS),
        *(f"closing.{name} - eve.{name} AS future_{name}" for name in _TERMS),
    )


def _with_linear_fit(sums: DataFrame, side: str) -> DataFrame:
    """Fit a least-squares line to one side's log cases and extrapolate it to the split point."""
    steps = (
        {"mean_x": "try_divide({0}_x, {0}_n)", "mean_y": "try_divide({0}_y, {0}_n)"},
        {
            "scatter_x": "nullif({0}_xx - {0}_x * {0}_mean_x, 0)",
            "scatter_xy": "{0}_xy - {0}_x * {0}_mean_y",
            "reach": "day - 0.5D - {0}_mean_x",
        },
        {"slope": "{0}_scatter_xy / {0}_scatter_x"},
        {
            "level": "{0}_mean_y + {0}_slope * {0}_reach",
            "level_spread": "try_divide(1, {0}_n) + {0}_reach * {0}_reach / {0}_scatter_x",
            "squared_error": "{0}_yy - {0}_y * {0}_mean_y - {0}_slope * {0}_scatter_xy",
        },
    )
    for step in steps:
        exprs = (f"{sql.format(side)} AS {side}_{name}" for name, sql in step.items())
        sums = sums.selectExpr("*", *exprs)
    return sums


def _with_case_scores(fits: DataFrame) -> DataFrame:
    """Add the absolute slope change (``bend``), level shift (``jump``) and their t-statistics."""
    variance = (
        "try_divide(past_squared_error + future_squared_error, past_n + future_n - 4)"
    )
    return fits.selectExpr(
        "*",
        f"greatest({variance}, {_MIN_VARIANCE}) AS variance",
        "abs(future_slope - past_slope) AS bend",
        "abs(future_level - past_level) AS jump",
    ).selectExpr(
        "*",
        "bend / sqrt(variance * (1 / past_scatter_x + 1 / future_scatter_x)) AS bend_score",
        "jump / sqrt(variance * (past_level_spread + future_level_spread)) AS jump_score",
    )


def _detect_case_change(window_days: int) -> Column:
    growth = _change_point_struct(
        "growth", exp("past_slope"), exp("future_slope"), col("bend_score")
    )
    level = _change_point_struct(
        "level", expm1("past_level"), expm1("future_level"), col("jump_score")
    )
    return (
        when(least("past_n", "future_n") < window_days / 2, None)
        .when(
            expr("jump_score > bend_score"),
            when(col("jump") >= MIN_LEVEL_CHANGE, level),
        )
        .when(col("bend") >= MIN_GROWTH_CHANGE, growth)
    )


def _detect_site_count_change(window_days: int) -> Column:
    def estimate_mean_with_variance(side: str) -> tuple[Column, Column]:
        count = col(f"{side}_reported")
        mean = when(count >= window_days / 2, col(f"{side}_reports") / count)
        return mean, safe_ratio(
            safe_ratio(f"{side}_squared_reports", count) - mean * mean, count
        )

    (before, past_variance), (after, future_variance) = map(
        estimate_mean_with_variance, ("past", "future")
    )
    variance = greatest(past_variance + future_variance, lit(_MIN_VARIANCE))
    change = _change_point_struct(
        "sites", before, after, F.abs(after - before) / sqrt(variance)
    )
    return when(F.abs(log(after / before)) >= MIN_LEVEL_CHANGE, change)


def _detect_reporting_gap(window_days: int) -> Column:
    before = col("past_reported") / window_days
    # Two-proportion z-score, simplified for a share that drops to zero.
    change = _change_point_struct(
        "silence", before, lit(0.0), sqrt(2 * window_days * before / (2 - before))
    )
    return when(col("silent_days") >= window_days, change)


def _detect_share_change(
    kind: str, numerator: str, denominator: str, min_whole: float
) -> Column:
    past_total = col(f"past_{denominator}")
    future_total = col(f"future_{denominator}")
    past_count = col(f"past_{numerator}")
    future_count = col(f"future_{numerator}")
    before = safe_ratio(past_count, past_total)
    after = safe_ratio(future_count, future_total)
    pooled = safe_ratio(past_count + future_count, past_total + future_total)
    variance_factor = safe_ratio(past_total + future_total, past_total * future_total)
    score = try_divide(
        F.abs(after - before), sqrt(pooled * (1 - pooled) * variance_factor)
    )
    has_enough_data = least(past_total, future_total) >= min_whole
    meets_min_effect = F.abs(after - before) >= MIN_SHARE_CHANGE
    return when(
        has_enough_data & meets_min_effect,
        _change_point_struct(kind, before, after, score),
    )


def _change_point_struct(
    kind: str, before: Column, after: Column, score: Column
) -> Column:
    fields = [before.alias("before"), after.alias("after"), score.alias("score")]
    return struct(lit(kind).alias("kind"), *fields)
