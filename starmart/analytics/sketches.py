"""Approximate distinct counts and quantiles, computed from mergeable per-task sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    minute,
    percentile_approx,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)

from starmart.functions.dates import month_of, period_label, year_of_month
from starmart.operators.reshape import unpivot_by_catalog
from starmart.schema import MEASURES
from starmart.series import select_dated_reports
from starmart.sources.store import Store

SITE_SKETCHES_TABLE = "site_sketches"

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error below 1%.
_HLL_BITS = 14
# A KLL sketch of this size has a rank error of about 0.04%.
_KLL_SIZE = 8192
# KLL sketches are large and every task builds several per month, so they are merged in two stages,
# first into this many buckets per month.
_MERGE_BUCKETS = 256
# percentile_approx has a relative rank error of at most 1 / accuracy.
_DELAY_ACCURACY = 1000

_MINUTES_PER_DAY = 24 * 60


def store_site_sketches(reports: DataFrame, store: Store) -> None:
    """Overwrite the site sketch table with one bounded-size HLL sketch per province and month."""
    # Hash the site code because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("site_code"), _HLL_BITS)
    monthly_sketches = (
        select_dated_reports(reports, "province_id")
        .filter(isnotnull("site_code"))
        .groupBy("province_id", trunc("report_date", "month").alias("month"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )
    store.replace(
        SITE_SKETCHES_TABLE,
        monthly_sketches.withColumn("month", period_label("month", "month")),
    )


def estimate_distinct_sites(store: Store) -> DataFrame:
    """Estimate distinct sites per month, year and ``all`` time, using only the stored sketches.

    Rows with a null ``province_id`` cover all provinces. A site is counted once per rollup group,
    even if it was active in multiple months or provinces.
    """
    provinces = explode(array("province_id", lit(None)))
    periods = explode(array("month", year_of_month("month"), lit("all")))
    return (
        store.read(SITE_SKETCHES_TABLE)
        .withColumn("province_id", provinces)
        .withColumn("period", periods)
        .groupBy("province_id", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("sites"),
        )
    )


def estimate_count_quantiles(reports: DataFrame) -> DataFrame:
    """Return the value count, maximum and approximate p50, p90 and p99 per month and case.

    Each quantile is an actual reported value, with full 64-bit precision.
    """
    summary_exprs = [
        struct(
            count(measure).alias("value_count"),
            F.max(measure).alias("maximum"),
            kll_sketch_agg_bigint(measure, _KLL_SIZE).alias("sketch"),
        ).alias(measure)
        for measure in MEASURES
    ]
    bucket_summaries = (
        reports.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(month_of("tanggal").alias("month"), "lane")
        .agg(*summary_exprs)
    )
    merged_summaries = (
        unpivot_by_catalog(bucket_summaries, ["month"], summary="{column}")
        .filter(col("summary.value_count") > 0)
        .groupBy("month", "case_id")
        .agg(
            F.sum("summary.value_count").alias("value_count"),
            F.max("summary.maximum").alias("maximum"),
            kll_merge_agg_bigint("summary.sketch", _KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        f"p{percentile}": kll_sketch_get_quantile_bigint(
            "sketch", lit(percentile / 100)
        )
        for percentile in (50, 90, 99)
    }
    return merged_summaries.withColumns(quantiles).drop("sketch")


def estimate_delay_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate the median and p95 reporting delay per province and month.

    Delay is measured in minutes from the start of the report date. ``late_rows`` is the exact count
    of reports received after that date.
    """
    received_at = col("received_at")
    delay_days = datediff(received_at.cast("date"), "report_date").cast("bigint")
    delay_minutes = (
        delay_days * _MINUTES_PER_DAY + hour(received_at) * 60 + minute(received_at)
    )
    monthly_delays = (
        select_dated_reports(reports, "province_id")
        .filter(received_at.isNotNull())
        .groupBy("province_id", trunc("report_date", "month").alias("month"))
        .agg(
            count("*").alias("row_count"),
            count_if(delay_days >= 1).alias("late_rows"),
            percentile_approx(delay_minutes, [0.5, 0.95], _DELAY_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    return monthly_delays.select(
        "province_id",
        period_label("month", "month").alias("month"),
        "row_count",
        "late_rows",
        col("quantiles")[0].alias("p50_minutes"),
        col("quantiles")[1].alias("p95_minutes"),
    )
