"""Nowcast final case counts for recent days, accounting for late-arriving reports."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_size,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expm1,
    get,
    isnotnull,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from starmart.functions.numbers import clamp_non_negative
from starmart.models.daily import (
    district_day_window,
    interpolate_log_level,
    mean_log_level,
    numbered_days,
    remove_weekly_seasonality,
)
from starmart.schema import CASES
from starmart.series import daily_totals, select_dated_reports
from starmart.workspace import checkpoint

# The nowcast horizon, the lookback within which a district must have reported to be included,
# and the age at which a day is considered settled (all of its reports have arrived).
HORIZON_DAYS = 7
ACTIVE_DAYS = 30
SETTLED_DAYS = 14

# Weight, in days, of the prior that shrinks a district's late-report rate toward the global rate.
_PRIOR_DAYS = 5


class ReportingProbabilities(NamedTuple):
    """Probabilities per district-day, estimated from the settled days of all districts."""

    pending: list[float]
    skipped: float
    outage: float


def nowcast_cases(reports: DataFrame, as_of: date) -> DataFrame:
    """Return each district's ``known_cases`` and final ``estimate`` for the week before ``as_of``.

    Only reports received before ``as_of`` are used. A missing report may be late, skipped, or part
    of an outage. The probabilities depend on the district's late-report rate, the age of the day
    and the length of the reporting gap. If the report is more likely than not to arrive, a count
    interpolated from the surrounding days is added.
    """
    districts = checkpoint(_summarize_district_history(reports, as_of))
    probs = _estimate_reporting_probabilities(districts)

    ages = explode(sequence(lit(0), lit(HORIZON_DAYS - 1)))
    age = col("age")
    recent = col("recent")
    today = col("today")
    day = date_sub(lit(as_of), age + 1)
    daily_df = (
        districts.filter(array_size(recent) > 0)
        .withColumn("age", ages)
        .withColumn("today", get(F.filter(recent, lambda x: x["age"] == age), 0))
    )
    nearby_days = F.filter(recent, lambda x: x["age"] <= age + HORIZON_DAYS)
    level = interpolate_log_level(nearby_days, day) + zeroifnull(
        col("rhythm")[F.weekday(day)]
    )
    missing_reports = clamp_non_negative(
        F.round("usual_reports") - zeroifnull(today["reports"])
    )
    pending_cases = when(
        _arrival_probability(probs) > 0.5, missing_reports * expm1(level)
    )
    known_cases = zeroifnull(today["cases"])
    return daily_df.select(
        "district_id",
        day.alias("report_date"),
        known_cases.alias("known_cases"),
        clamp_non_negative(known_cases + clamp_non_negative(pending_cases)).alias(
            "estimate"
        ),
    )


def backtest_nowcast(reports: DataFrame, as_of: date) -> DataFrame:
    """Run the nowcast as of a past date and join it to the actual ``final_cases``."""
    # ISO dates sort lexicographically, so this filter can be pushed down to the Parquet reader.
    in_horizon = col("tanggal").between(
        str(as_of - timedelta(days=HORIZON_DAYS)), str(as_of)
    )
    actuals = daily_totals(
        reports.filter(in_horizon & isnotnull("received_at")), final_cases=CASES
    )
    joined = nowcast_cases(reports, as_of).join(
        actuals, ["district_id", "report_date"], "left"
    )
    return joined.fillna({"final_cases": 0}).select(
        "district_id", "report_date", "known_cases", "final_cases", "estimate"
    )


def _summarize_district_history(reports: DataFrame, as_of: date) -> DataFrame:
    """Return one row per district with ``recent`` days (up to ``ACTIVE_DAYS``) and report stats."""
    arrival_date = col("received_at").cast("date")
    age = col("age")
    gap = col("gap")
    daily_df = (
        select_dated_reports(reports)
        .filter((arrival_date < as_of) & (col("report_date") < as_of))
        .groupBy("district_id", "report_date")
        .agg(
            count("*").alias("reports"),
            F.sum(CASES).alias("cases"),
            mean_log_level(CASES).alias("level"),
            F.min(datediff(arrival_date, "report_date")).alias("delay"),
        )
        .withColumn("age", datediff(lit(as_of), "report_date") - 1)
        .transform(numbered_days)
        .withColumn("gap", age - lead(age, default=-1).over(district_day_window()) - 1)
    )
    is_recent = age < ACTIVE_DAYS
    is_settled = age >= SETTLED_DAYS
    weekday_effects = [F.max(col("rhythm")[weekday]) for weekday in range(7)]
    late_counts = [
        count_if(is_settled & (col("delay") > n)) for n in range(SETTLED_DAYS)
    ]
    day_struct = struct("age", "report_date", "reports", "cases", "level")
    return (
        remove_weekly_seasonality(daily_df)
        .groupBy("district_id")
        .agg(
            sort_array(collect_list(when(is_recent, day_struct))).alias("recent"),
            avg(when(is_recent, col("reports"))).alias("usual_reports"),
            array(*weekday_effects).alias("rhythm"),
            count_if(is_settled).alias("settled_days"),
            array(*late_counts).alias("late_days"),
            count_if(is_settled & gap.between(1, 2)).alias("skips"),
            count_if(is_settled & (gap > 2)).alias("outages"),
        )
    )


def _estimate_reporting_probabilities(districts: DataFrame) -> ReportingProbabilities:
    late_counts = [F.sum(col("late_days")[age]) for age in range(SETTLED_DAYS)]
    totals = districts.agg(
        F.sum("settled_days"), F.sum("skips"), F.sum("outages"), *late_counts
    ).first()
    # A pseudocount of 0.5 keeps probabilities above zero when the history is short or has no events.
    skipped, outage, *pending = (
        ((n or 0) + 0.5) / ((totals[0] or 0) + 1) for n in totals[1:]
    )
    return ReportingProbabilities(pending, skipped, outage)


def _arrival_probability(probs: ReportingProbabilities) -> Column:
    """Return the probability that a report still missing at ``age`` will eventually arrive."""
    district_late_rate = (col("late_days")[0] + _PRIOR_DAYS * probs.pending[0]) / (
        col("settled_days") + _PRIOR_DAYS
    )

    def p_pending(age: Column) -> Column:
        return district_late_rate * lit(probs.pending)[age] / probs.pending[0]

    age = col("age")
    reported_ages = col("recent.age")
    newer_age = array_max(array_append(F.filter(reported_ages, lambda x: x <= age), -1))
    older_age = array_min(
        array_append(F.filter(reported_ages, lambda x: x >= age), ACTIVE_DAYS)
    )
    gap_ages = F.filter(
        lit(list(range(SETTLED_DAYS))), lambda x: (newer_age < x) & (x < older_age)
    )
    # Probability that every day in the reporting gap is independently late or skipped.
    p_independent = aggregate(
        gap_ages, lit(1.0), lambda acc, x: acc * (p_pending(x) + probs.skipped)
    )
    return (
        p_independent
        / (p_independent + probs.outage)
        * p_pending(age)
        / (p_pending(age) + probs.skipped)
    )
