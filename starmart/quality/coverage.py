"""Detect missing district and site reports that cause totals to be undercounted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    unix_date,
)

from starmart.changes.revisions import get_valid_revisions
from starmart.functions.dates import period_label
from starmart.series import select_dated_reports, daily_window
from starmart.session import task_count


def find_reporting_gaps(reports: DataFrame) -> DataFrame:
    """Return each range of missing days between a district's consecutive report dates."""
    report_dates = (
        select_dated_reports(reports).select("district_id", "report_date").distinct()
    )
    next_date = lead("report_date").over(daily_window())
    return (
        report_dates.withColumn("next_date", next_date)
        .select(
            "district_id",
            date_add("report_date", 1).alias("gap_start"),
            date_sub("next_date", 1).alias("gap_end"),
            (datediff("next_date", "report_date") - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def completeness(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Count expected, reporting and on-time districts per province and calendar day.

    Each unmerged district in the register is expected under its registered province. The calendar
    spans the earliest to the latest arrival date across all reports. A report is on time if it
    arrived on or before its report date.
    """
    expected_districts = register.filter(
        isnull("merged_into") & isnotnull("kode_prov")
    ).select(
        col("kode_kab").alias("district_id"), col("kode_prov").alias("province_id")
    )
    arrival_date = col("received_at").cast("date")
    reported_counts = (
        select_dated_reports(reports)
        .groupBy("district_id", "report_date")
        .agg(F.min(arrival_date).alias("first_arrival"))
        .join(expected_districts, "district_id")
        .groupBy("province_id", "report_date")
        .agg(
            count("*").alias("reported"),
            count_if(col("first_arrival") <= col("report_date")).alias("on_time"),
        )
    )
    date_range = reports.select(
        struct(F.min(arrival_date).alias("first"), F.max(arrival_date).alias("last"))
    )
    epoch_days = sequence(unix_date("span.first"), unix_date("span.last"))
    # Each province row explodes into a full calendar, so partitions must not be sized by bytes.
    date_spine = (
        expected_districts.groupBy("province_id")
        .agg(count("*").alias("expected"))
        .repartition(task_count(register.sparkSession))
        .withColumn("span", date_range.scalar())
        .withColumn("day", explode(epoch_days))
        .select(
            "province_id", date_from_unix_date("day").alias("report_date"), "expected"
        )
    )
    return (
        date_spine.join(reported_counts, ["province_id", "report_date"], "left")
        .fillna(0, ["reported", "on_time"])
        .withColumn("completeness", col("reported") / col("expected"))
    )


def build_site_scorecard(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count reported, on-time, resent and revised days per site and month.

    Identifies which sites to contact when a district's figures are late or change frequently. A day
    that appears only in a revision counts as revised but not as reported.
    """
    keys = ["site_code", "report_date"]
    submitted = select_dated_reports(reports, "site_code").select(
        *keys, "received_at", lit(1).alias("reports")
    )
    revised = select_dated_reports(get_valid_revisions(revisions), "site_code").select(
        *keys, lit(True).alias("revised")
    )
    daily_stats = (
        submitted.unionByName(revised, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count("reports").alias("reports"),
            datediff(F.min("received_at").cast("date"), "report_date").alias(
                "days_late"
            ),
            F.max("revised").alias("revised"),
        )
    )
    monthly_stats = daily_stats.groupBy(
        "site_code", trunc("report_date", "month").alias("month")
    ).agg(
        count_if(col("reports") > 0).alias("days_reported"),
        count_if(col("days_late") <= 0).alias("days_on_time"),
        count_if(col("reports") > 1).alias("days_resent"),
        count_if("revised").alias("days_revised"),
        F.max("days_late").alias("longest_delay_days"),
    )
    return monthly_stats.withColumn("month", period_label("month", "month"))
