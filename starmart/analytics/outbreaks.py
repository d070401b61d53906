"""Outbreak detection: daily spikes, multi-week waves and clusters of adjacent districts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    lit,
    sqrt,
    zeroifnull,
)

from starmart.analytics.geography import get_unique_border_pairs
from starmart.functions.numbers import WIDE_INTEGER
from starmart.operators.graph import connected_components
from starmart.operators.joins import skew_join
from starmart.operators.numbering import add_row_numbers
from starmart.operators.picks import most_frequent
from starmart.schema import CASES
from starmart.series import (
    HIGH_INCIDENCE_THRESHOLD,
    daily_totals,
    daily_window,
    is_high_incidence,
    weekly_totals,
    with_population,
)

# The baseline window spans nine to three days before each day and needs at least five days of data.
# The two-day gap keeps the start of an outbreak out of its own baseline.
BASELINE_DAYS, MIN_BASELINE_DAYS = (-9, -3), 5


def detect_case_spikes(reports: DataFrame, min_cases: int = 10) -> DataFrame:
    """Return district-days with cases more than three standard deviations above the baseline mean.

    A spike indicates an outbreak or a backlog reported in one batch. The comparison uses integer
    arithmetic, so rounding errors never flag a day that is exactly at the threshold.
    """
    cases = col("cases")
    baseline = col("baseline")
    baseline_cases = collect_list(cases).over(
        daily_window().rangeBetween(*BASELINE_DAYS)
    )
    daily_cases = daily_totals(reports, cases=CASES).withColumn(
        "baseline", baseline_cases
    )
    # With at most seven values, none can be three standard deviations above their mean, so a spike
    # must exceed the baseline maximum.
    candidates = daily_cases.filter(
        (array_size(baseline) >= MIN_BASELINE_DAYS)
        & (cases >= min_cases)
        & (cases > array_max(baseline))
    )

    def sum_baseline_diffs(transform: Callable[[Column], Column]) -> Column:
        zero = lit(0).cast(WIDE_INTEGER)
        return aggregate(
            baseline, zero, lambda acc, x: acc + transform(cases.cast(WIDE_INTEGER) - x)
        )

    n = col("baseline_days")
    excess = col("excess")
    scatter = col("scatter")
    candidate_stats = candidates.withColumns(
        {
            "baseline_days": array_size(baseline),
            "excess": sum_baseline_diffs(lambda diff: diff),
        }
    ).withColumn(
        "scatter", n * sum_baseline_diffs(lambda diff: diff * diff) - excess * excess
    )
    # cases - mean is excess / n, and the sample variance is scatter / (n * (n - 1)).
    return candidate_stats.filter(excess * excess * (n - 1) > 9 * n * scatter).select(
        "district_id",
        "report_date",
        "cases",
        "baseline_days",
        ((cases.cast(WIDE_INTEGER) * n - excess).cast("double") / n).alias(
            "baseline_mean"
        ),
        sqrt(scatter.cast("double") / (n * (n - 1))).alias("baseline_sd"),
    )


def get_high_incidence_weeks(
    reports: DataFrame, register: DataFrame, threshold: int = HIGH_INCIDENCE_THRESHOLD
) -> DataFrame:
    """Return district-weeks with at least ``threshold`` cases per 100,000 registered residents."""
    weekly_cases = with_population(weekly_totals(reports, cases=CASES), register)
    return weekly_cases.filter(is_high_incidence(threshold)).select(
        "week_start", "district_id", "cases"
    )


def detect_waves(high_incidence_weeks: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Return each district's runs of consecutive high-incidence weeks, with their size and peak.

    Expects the output of :func:`get_high_incidence_weeks`.
    """
    row_number = F.row_number().over(
        Window.partitionBy("district_id").orderBy("week_start")
    )
    # Gaps and islands: subtracting one week per row maps consecutive weeks to the same date.
    runs = high_incidence_weeks.withColumn(
        "run", date_sub("week_start", row_number * 7)
    ).groupBy("district_id", "run")
    episodes = runs.agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        count("*").cast("int").alias("weeks"),
        F.sum("cases").alias("cases"),
        most_frequent(col("cases"), "week_start")["week_start"].alias("peak_week"),
        F.max("cases").alias("peak_cases"),
    )
    return episodes.filter(col("weeks") >= min_weeks).drop("run")


def find_outbreak_clusters(
    high_incidence_weeks: DataFrame, borders: DataFrame
) -> DataFrame:
    """Group the output of :func:`get_high_incidence_weeks` into weekly connected components.

    Districts are connected if they share a border. The cluster id is the smallest district code in
    the cluster; an isolated district forms a cluster of size one.
    """
    # Build one graph for all weeks. Node ids follow the sort order, so each component's root has
    # its smallest district code.
    nodes, _ = add_row_numbers(
        high_incidence_weeks, ["week_start", "district_id"], "node"
    )

    def alias_nodes(district_alias: str, node_alias: str) -> DataFrame:
        return nodes.drop("cases").withColumnsRenamed(
            {"district_id": district_alias, "node": node_alias}
        )

    edges = (
        get_unique_border_pairs(borders)
        .join(alias_nodes("a", "node_a"), "a")
        .join(alias_nodes("b", "node_b"), ["week_start", "b"])
    )
    components = connected_components(edges.select("node_a", "node_b").toDF("a", "b"))
    clusters = alias_nodes("cluster_id", "root").join(
        components.groupBy("root").count(), "root", "left"
    )
    nodes_with_root = nodes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    return skew_join(nodes_with_root, clusters.drop("week_start"), ["root"]).select(
        *high_incidence_weeks.columns,
        "cluster_id",
        (zeroifnull("count") + 1).alias("cluster_size")
    )
