"""Weekly forecasting features per district, built only from days before the target week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    lag,
    lit,
    log,
    log1p,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from starmart.functions.dates import week_start
from starmart.functions.numbers import clamp_non_negative
from starmart.schema import CASES, DEATHS, RECOVERED
from starmart.series import select_dated_reports

# Quarantined contacts and isolated suspects lead cases; deaths and recoveries lag them.
SIGNALS = ("closecontact_dikarantina", "suspect_diisolasi", CASES, DEATHS, RECOVERED)

# Three levels per signal, three reporting metrics, and the cumulative death-to-recovery ratio.
FEATURE_COUNT = 3 * len(SIGNALS) + 4

_FRIDAY, _SUNDAY = 4, 6


def build_weekly_features(reports: DataFrame) -> DataFrame:
    """Return one row per district and week that directly follows a week with reports.

    ``cases`` and ``deaths`` are the week's outcomes. ``previous_cases``, ``previous_deaths`` and
    the feature array ``history`` come only from days before ``week_start``.
    """
    window = Window.partitionBy("district_id").orderBy(unix_date("week_start"))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)

    feature_exprs = []
    for signal in SIGNALS:
        level = zeroifnull(signal)
        prev_level = coalesce(lag(signal).over(window), level)
        feature_exprs += [level, prev_level, coalesce(f"{signal}_lately", level)]
    cumulative_deaths, cumulative_recovered = (
        F.sum(clamp_non_negative(outcome)).over(cumulative_window)
        for outcome in ("deaths", "recovered")
    )
    feature_exprs += [
        log("reports"),
        log(avg("reports").over(window.rowsBetween(-7, 0))),
        (_SUNDAY - col("last_weekday")).cast("double"),
        log((cumulative_deaths + 1) / (cumulative_recovered + 25)),
    ]
    weekly_df = _aggregate_weekly(reports).withColumn("state", array(*feature_exprs))

    prev_week = lag(struct("week_start", "cases", "deaths", "state")).over(window)
    return (
        weekly_df.withColumn("previous", prev_week)
        .filter(datediff("week_start", "previous.week_start") == 7)
        .select(
            "district_id",
            "week_start",
            "cases",
            "deaths",
            col("previous.cases").alias("previous_cases"),
            col("previous.deaths").alias("previous_deaths"),
            col("previous.state").alias("history"),
        )
    )


def _aggregate_weekly(reports: DataFrame) -> DataFrame:
    weekday = F.weekday("report_date")

    def log_level(signal: str, day_filter: Column) -> Column:
        # A per-report mean is robust to missing days, duplicate reports and corrections.
        return log1p(7 * avg(when(day_filter & (col(signal) >= 0), col(signal))))

    return (
        select_dated_reports(reports)
        .groupBy("district_id", week_start("report_date").alias("week_start"))
        .agg(
            count("*").alias("reports"),
            F.max(weekday).alias("last_weekday"),
            F.sum(CASES).alias("cases"),
            F.sum(DEATHS).alias("deaths"),
            F.sum(RECOVERED).alias("recovered"),
            *(log_level(signal, lit(True)).alias(signal) for signal in SIGNALS),
            *(
                log_level(signal, weekday >= _FRIDAY).alias(f"{signal}_lately")
                for signal in SIGNALS
            ),
        )
    )
