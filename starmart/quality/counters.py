"""Correct case time series using cumulative site counters and redistribute negative counts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    last,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    trunc,
    when,
    zeroifnull,
)

from starmart.functions.dates import period_label
from starmart.functions.numbers import clamp_non_negative
from starmart.schema import CASES
from starmart.series import (
    EPIDEMIC_START,
    daily_totals,
    select_dated_reports,
    daily_window,
    is_plausible_day,
    spread_series,
)
from starmart.sources.store import Store

ADJUSTED_TABLE = "adjusted_cases"
IMPLAUSIBLE_TABLE = "implausible_reports"

_CUMULATIVE_COLUMN = "confirmation_cumulative"


def counter_increments(reports: DataFrame) -> DataFrame:
    """Return the cumulative counter increment and the reported cases per site and day.

    Uses the latest report of each day. A drop below half the previous value is treated as a reset
    to zero (``restarted``); a smaller drop is a correction and yields a negative ``increment``.
    """
    counter = col(_CUMULATIVE_COLUMN)
    previous = col("previous")
    latest_reports = _latest_per_site_day(reports.filter(counter.isNotNull()))
    is_reset = coalesce(counter < previous - shiftright(previous, 1), lit(False))
    increment = when(is_reset, counter).otherwise(zeroifnull(counter - previous))
    return latest_reports.select(
        "site_code",
        "report_date",
        is_reset.alias("restarted"),
        increment.alias("increment"),
        zeroifnull(CASES).alias("cases"),
    )


def reconcile_cumulative_counts(reports: DataFrame) -> DataFrame:
    """Compare counter-derived cases with the sum of daily reported cases per site and month."""
    monthly_totals = (
        counter_increments(reports)
        .groupBy("site_code", trunc("report_date", "month").alias("month"))
        .agg(
            count("*").alias("days"),
            count_if("restarted").alias("restarts"),
            F.sum("increment").alias("derived_cases"),
            F.sum("cases").alias("reported_cases"),
        )
    )
    return monthly_totals.withColumn("month", period_label("month", "month"))


def cases_of_skipped_days(
    reports: DataFrame, first_day: date = EPIDEMIC_START
) -> DataFrame:
    """Impute each site's missing daily case counts from its cumulative counter.

    The counter includes unreported days. Its increase between consecutive readings, minus the cases
    reported in that interval, is distributed evenly over the missing days, with no limit on gap
    length. Counts are integers, and any remainder goes to the earliest days. Intervals where the
    increase is less than the reported cases are skipped. Dates before ``first_day`` or in the
    future are excluded; :func:`implausible_reports` lists those.
    """
    site_window = daily_window("site_code")
    preceding_window = site_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_date = lag("report_date").over(site_window)
    daily_reports = _latest_per_site_day(
        reports, is_plausible_day(first_day)
    ).withColumns(
        {
            "since": previous_date,
            "blank": datediff("report_date", previous_date)
            - isnotnull(CASES).cast("int"),
            "span": count(_CUMULATIVE_COLUMN).over(preceding_window),
            "opening": last(_CUMULATIVE_COLUMN, ignorenulls=True).over(
                preceding_window
            ),
        }
    )
    # A span is the interval from the day after one counter reading through the day of the next.
    span_window = Window.partitionBy("site_code", "span")
    counter_delta = F.max(_CUMULATIVE_COLUMN).over(span_window) - col("opening")
    with_span_stats = daily_reports.withColumns(
        {
            "missed": counter_delta - zeroifnull(F.sum(CASES).over(span_window)),
            "blanks": F.sum("blank").over(span_window),
            "before": F.sum("blank").over(span_window.orderBy("report_date"))
            - col("blank"),
        }
    )
    return (
        with_span_stats.filter("blank > 0 AND missed >= 0")
        .withColumn("offset", explode(sequence(lit(1), "blank")))
        .select(
            "site_code",
            date_add("since", "offset").alias("report_date"),
            expr("(missed + blanks - before - offset) DIV blanks AS cases"),
        )
    )


def implausible_reports(
    reports: DataFrame, first_day: date = EPIDEMIC_START
) -> DataFrame:
    """Return site reports dated before ``first_day`` or in the future."""
    return select_dated_reports(reports, "site_code").filter(
        ~is_plausible_day(first_day)
    )


def redistribute_negative_counts(
    daily_cases: DataFrame, keep_total: bool = True
) -> DataFrame:
    """Add ``adjusted``: daily district ``cases`` with negative counts deducted from earlier days.

    Adjusted counts are never negative. Any remaining deficit carries forward to later days, which
    preserves the district's total unless it is negative. If ``keep_total`` is false, the remaining
    deficit is discarded instead.

    Each day's value is the amount by which its reverse cumulative sum exceeds those of all
    later days.
    """
    reverse_window = Window.partitionBy("district_id").orderBy(desc("report_date"))
    suffix_sum = F.sum("cases").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    if keep_total:
        full_window = reverse_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        suffix_sum = least(suffix_sum, F.sum("cases").over(full_window))
    max_later_sum = F.max("_rest").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_cases.withColumn("_rest", suffix_sum)
        .withColumn(
            "adjusted",
            clamp_non_negative(col("_rest") - clamp_non_negative(max_later_sum)),
        )
        .drop("_rest")
    )


def write_adjusted_cases(reports: DataFrame, store: Store) -> None:
    """Overwrite the table of daily district cases, before and after redistributing negatives."""
    daily_cases = daily_totals(reports, cases=CASES).fillna({"cases": 0})
    store.replace(ADJUSTED_TABLE, redistribute_negative_counts(daily_cases))


def _latest_per_site_day(
    reports: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Return the latest report per site and day, with the ``previous`` reported day's counter."""
    return (
        select_dated_reports(reports, "site_code")
        .filter(lit(condition))
        .groupBy("site_code", "report_date")
        .agg(F.max(struct("received_at", _CUMULATIVE_COLUMN, CASES)).alias("latest"))
        .select("site_code", "report_date", "latest.*")
        .transform(spread_series, reports, "site_code")
        .withColumn("previous", lag(_CUMULATIVE_COLUMN).over(daily_window("site_code")))
    )
