"""Point-in-time monthly totals and the slowly changing district dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    isnull,
    lag,
    last_day,
    lead,
    row_number,
    trunc,
    when,
)

from starmart.functions.dates import period_label
from starmart.operators.picks import most_frequent
from starmart.operators.reshape import sum_measures, unpivot_by_catalog
from starmart.schema import MEASURES
from starmart.series import select_dated_reports
from starmart.sources.store import Store

DISTRICT_HISTORY_TABLE = "dim_district_history"

# Maps each vintage of a monthly total to its cutoff, in days after month end.
VINTAGES = {"at_close": 0, "after_7_days": 7, "after_30_days": 30}


def monthly_vintages(reports: DataFrame) -> DataFrame:
    """Return province monthly totals as of each vintage cutoff, along with ``final_total``.

    A report without an arrival time counts only toward the final total.
    """
    days_late = datediff(col("received_at").cast("date"), last_day("report_date"))
    # Aggregate each report once, under the earliest vintage cutoff that it meets.
    earliest_cutoff = coalesce(
        *(when(days_late <= days, days) for days in VINTAGES.values())
    )
    month = trunc("report_date", "month").alias("month")
    totals_by_cutoff = sum_measures(
        select_dated_reports(reports, "province_id"),
        ["province_id", month, earliest_cutoff.alias("known_by")],
        MEASURES,
    )
    totals_by_cutoff = totals_by_cutoff.withColumn(
        "month", period_label("month", "month")
    )
    vintage_aggs = [
        F.sum(when(col("known_by") <= days, col("total"))).alias(name)
        for name, days in VINTAGES.items()
    ]
    return (
        unpivot_by_catalog(totals_by_cutoff, ["province_id", "month", "known_by"])
        .groupBy("province_id", "month", "case_id")
        .agg(*vintage_aggs, F.sum("total").alias("final_total"))
    )


def district_history(reports: DataFrame) -> DataFrame:
    """Build the SCD Type 2 district dimension, with a new version per name or province change.

    Each day uses its most frequently reported name and province, so one misspelling among several
    reports does not create a version. ``valid_to`` is exclusive, and null for the current version.
    """
    complete_reports = select_dated_reports(reports).dropna(
        subset=["kode_prov", "nama_kab"]
    )
    daily_states = (
        complete_reports.groupBy("district_id", "report_date", "kode_prov", "nama_kab")
        .count()
        .groupBy("district_id", "report_date")
        .agg(most_frequent(col("count"), "kode_prov", "nama_kab").alias("state"))
    )
    district_window = Window.partitionBy("district_id").orderBy("report_date")
    is_new_version = ~col("state").eqNullSafe(lag("state").over(district_window))
    versions = daily_states.withColumn("is_new", is_new_version).filter("is_new")
    return versions.select(
        "district_id",
        row_number().over(district_window).alias("version"),
        col("state.kode_prov").alias("province_id"),
        col("state.nama_kab").alias("district_name"),
        col("report_date").alias("valid_from"),
        lead("report_date").over(district_window).alias("valid_to"),
    ).withColumn("is_current", isnull("valid_to"))


def load_district_history(reports: DataFrame, mart: Store) -> None:
    """Rebuild and overwrite the district history dimension."""
    mart.replace(DISTRICT_HISTORY_TABLE, district_history(reports))
