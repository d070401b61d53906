"""Tests for physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    substring,
    when,
    xxhash64,
)

from starmart.analytics import queries as analytics
from starmart.changes.curation import mark_repeats
from starmart.feed.monitors import compute_freshness
from starmart.operators.joins import skew_join
from starmart.quality.validation import with_failure_reasons
from starmart.registry import all_queries
from starmart.session import settings
from starmart.sources.inputs import read_input, read_register, read_reports
from starmart.workspace import spill
from tests.support import executed_plan

# Disable broadcast joins and lower the AQE thresholds so the sample tables trigger skew handling.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize(
    "name",
    [
        "fact_vintages",
        "dimension_conflicts",
        "reporting_gaps",
        "cumulative_to_daily",
        "running_totals",
        "rolling_week",
        "period_change",
        "growth_trend",
        "death_lag",
        "spike_alerts",
        "missing_day_imputation",
        "reproduction_number",
        "trend_change_points",
    ],
)
def test_reports_are_scanned_once_and_aggregated_before_any_shuffle(
    spark, data_root, name
):
    plan = executed_plan(all_queries()[name](spark, str(data_root / "sf0.001")))
    assert plan.count("FileScan") == 1
    assert "Aggregate" in plan[plan.rindex("Exchange") :]
    assert not re.search("SinglePartition|Join|Cartesian|Python|note#", plan)


def test_top_districts_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = executed_plan(analytics.top_districts(spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert plan.count("FileScan") == 1


def test_validation_uses_skew_join_for_hot_district(spark, sample_dir):
    skewed_key = when(xxhash64("site_code", "tanggal") > 0, "1001").otherwise(
        col("kode_kab")
    )
    reports_df = (
        read_reports(spark, sample_dir)
        .withColumn("kode_kab", skewed_key)
        .repartition(8)
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = executed_plan(
            with_failure_reasons(reports_df, read_register(spark, sample_dir)).select(
                "reasons"
            )
        )
    assert "skew=true" in plan and "Broadcast" not in plan


def test_skew_join_splits_hot_key_when_joining_table_to_its_own_aggregate(spark):
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "IF(id % 4 > 0, 0, id) AS key"
    )
    counts_df = df.groupBy("key").count()
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" not in executed_plan(df.join(counts_df, "key"))
        assert "skew=true" in executed_plan(skew_join(df, counts_df, ["key"]))


def test_mark_repeats_uses_skew_join_for_heavily_duplicated_report(spark, data_root):
    reports_df = read_reports(spark, str(data_root / "sf0.001")).dropna(
        subset=["site_code", "tanggal"]
    )
    duplicates_df = reports_df.limit(1).withColumn(
        "copy", explode(sequence(lit(1), lit(100_000)))
    )
    skewed_df = reports_df.unionByName(duplicates_df.drop("copy")).repartition(8)
    versions_df = spill(skewed_df.withColumn("copy", monotonically_increasing_id()))
    with settings(spark, LARGE_SCALE_SETTINGS):
        flagged_df = mark_repeats(versions_df).select("is_repeat")
        assert "skew=true" in executed_plan(flagged_df)
    keys_df = reports_df.select("site_code", "tanggal").distinct()
    assert flagged_df.filter("NOT is_repeat").count() == keys_df.count()


def test_compute_freshness_uses_skew_join_for_hot_url(spark, data_root):
    responses_df = read_input(
        spark, str(data_root / "sf0.1"), "api_responses"
    ).repartition(8)
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = executed_plan(
            compute_freshness(responses_df.withColumn("url", substring("url", 1, 4)))
        )
    assert "skew=true" in plan
