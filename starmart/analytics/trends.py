"""Daily, weekly and monthly trends in district and province counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    covar_pop,
    datediff,
    dayofmonth,
    exp,
    expr,
    first,
    inline,
    isnotnull,
    log1p,
    month,
    regr_intercept,
    regr_slope,
    stddev_pop,
    struct,
    trunc,
    year,
)

from starmart.functions.dates import iso_week, period_label, week_start
from starmart.functions.numbers import clamp_non_negative, per_100k, safe_ratio
from starmart.operators.reshape import sum_measures, unpivot_by_catalog
from starmart.schema import CASES, DEATHS, MEASURES
from starmart.series import (
    daily_totals,
    select_dated_reports,
    daily_window,
    with_population,
)


def incidence_by_week(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Return days reported, cases, deaths and incidence per 100,000 by district and ISO week."""
    # A weekday bitmask counts the distinct days in a week without a second aggregation.
    day_bit = expr("shiftleft(1, weekday(report_date))")
    weekly_counts = (
        select_dated_reports(reports)
        .groupBy("district_id", week_start("report_date").alias("week_start"))
        .agg(
            bit_count(bit_or(day_bit)).alias("days_reported"),
            F.sum(CASES).alias("cases"),
            F.sum(DEATHS).alias("deaths"),
        )
    )
    return with_population(weekly_counts, register).select(
        "district_id",
        "week_start",
        iso_week("week_start").alias("iso_week"),
        "days_reported",
        "cases",
        "deaths",
        per_100k("cases", "population").alias("incidence"),
    )


def province_running_totals(reports: DataFrame) -> DataFrame:
    """Return daily, year-to-date and cumulative totals per province, day and case."""
    keys = ["province_id", "report_date"]
    daily_counts = sum_measures(
        select_dated_reports(reports, "province_id"), keys, MEASURES
    )

    def build_running_sums(*partition_keys: Column | str) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy("report_date")
        window = window.rowsBetween(Window.unboundedPreceding, 0)
        return struct(
            *(F.sum(measure).over(window).alias(measure) for measure in MEASURES)
        )

    daily_counts = daily_counts.withColumn("year", year("report_date")).withColumns(
        {
            "this_year": build_running_sums("province_id", "year"),
            "ever": build_running_sums("province_id"),
        }
    )
    return unpivot_by_catalog(
        daily_counts,
        keys,
        total="{column}",
        year_to_date="this_year.{column}",
        cumulative="ever.{column}",
    )


def seven_day_totals(reports: DataFrame) -> DataFrame:
    """Return rolling case and death totals over seven calendar days, per district and day.

    The mean covers only days with a case count; missing days are not treated as zero.
    """
    rolling_window = daily_window().rangeBetween(-6, 0)
    return (
        daily_totals(reports, cases=CASES, deaths=DEATHS)
        .select(
            "district_id",
            "report_date",
            "cases",
            F.sum("cases").over(rolling_window).alias("cases_7d"),
            F.sum("deaths").over(rolling_window).alias("deaths_7d"),
            count("cases").over(rolling_window).cast("int").alias("days_7d"),
        )
        .withColumn("mean_cases_7d", safe_ratio("cases_7d", "days_7d"))
    )


def monthly_changes(reports: DataFrame) -> DataFrame:
    """Return month-over-month and year-over-year changes per district, month and case.

    If the comparison month has no reports, the change is null, with no fallback to an older month.
    """
    first_day = trunc("report_date", "month").alias("first_day")
    monthly_totals = sum_measures(
        select_dated_reports(reports), ["district_id", first_day], MEASURES
    ).select(
        "district_id",
        period_label("first_day", "month").alias("month"),
        (year("first_day") * 12 + month("first_day")).alias("month_number"),
        struct(*MEASURES).alias("now"),
    )
    month_window = Window.partitionBy("district_id").orderBy("month_number")
    monthly_totals = monthly_totals.withColumns(
        {
            "month_ago": first("now").over(month_window.rangeBetween(-1, -1)),
            "year_ago": first("now").over(month_window.rangeBetween(-12, -12)),
        }
    )
    case_totals = unpivot_by_catalog(
        monthly_totals,
        ["district_id", "month"],
        total="now.{column}",
        previous_month="month_ago.{column}",
        previous_year="year_ago.{column}",
    )

    def compute_relative_change(previous_column: str) -> Column:
        return safe_ratio(col("total") - col(previous_column), previous_column)

    return case_totals.withColumns(
        {
            "month_change": compute_relative_change("previous_month"),
            "year_change": compute_relative_change("previous_year"),
        }
    )


def monthly_growth(reports: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit a least-squares exponential trend to 1 + daily cases, per district and month.

    ``start_level`` is the fitted value on the first day of the month. A ``daily_factor`` above 1
    indicates growth.
    """
    daily_cases = daily_totals(reports, cases=CASES).filter(isnotnull("cases"))
    y = log1p(clamp_non_negative("cases"))
    x = dayofmonth("report_date") - 1
    fits = daily_cases.groupBy(
        "district_id", trunc("report_date", "month").alias("month")
    ).agg(
        count("*").cast("int").alias("days"),
        exp(regr_intercept(y, x)).alias("start_level"),
        exp(regr_slope(y, x)).alias("daily_factor"),
    )
    return fits.filter(col("days") >= min_days).withColumn(
        "month", period_label("month", "month")
    )


def lagged_death_correlation(
    reports: DataFrame, max_lag: int = 28, min_pairs: int = 30
) -> DataFrame:
    """Correlate daily cases with deaths ``lag_days`` later, per province and lag.

    The lag with the highest correlation estimates the delay between cases and deaths. The
    correlation is null if either series is constant.
    """
    daily_counts = daily_totals(reports, "province_id", cases=CASES, deaths=DEATHS)
    # The array is bounded: one entry per calendar day in the window frame, so at most max_lag + 1.
    future_deaths = collect_list(struct("report_date", "deaths")).over(
        daily_window("province_id").rangeBetween(0, max_lag)
    )
    pairs = (
        daily_counts.withColumn("ahead", future_deaths)
        .select(
            "province_id",
            "report_date",
            "cases",
            inline("ahead").alias("later", "deaths"),
        )
        .dropna()
    )
    stddev_product = stddev_pop("cases") * stddev_pop("deaths")
    return (
        pairs.groupBy("province_id", datediff("later", "report_date").alias("lag_days"))
        .agg(
            count("*").alias("pairs"),
            safe_ratio(covar_pop("cases", "deaths"), stddev_product).alias(
                "correlation"
            ),
        )
        .filter(col("pairs") >= min_pairs)
    )
