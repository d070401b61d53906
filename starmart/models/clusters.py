"""Cluster districts by the shape of their epidemic curve, independent of their size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from starmart.functions.numbers import clamp_non_negative
from starmart.schema import CASES
from starmart.series import select_dated_reports
from starmart.sources.store import Store
from starmart.workspace import checkpoint

MEAN_CURVES_TABLE = "cluster_mean_curves"

_MONTHS = range(12)


def yearly_curves(reports: DataFrame, year: int, min_cases: int = 100) -> DataFrame:
    """Return annual ``cases`` and monthly shares (``curve``) per district with enough cases."""
    monthly_cases = (
        select_dated_reports(reports)
        .filter(col("tanggal").startswith(f"{year:04d}-"))
        .groupBy("district_id", (F.month("report_date") - 1).alias("month"))
        .agg(F.sum(CASES).alias("cases"))
    )
    month_cols = [
        clamp_non_negative(F.max(when(col("month") == m, col("cases"))))
        for m in _MONTHS
    ]
    return (
        monthly_cases.groupBy("district_id")
        .agg(
            F.sum(clamp_non_negative("cases")).alias("cases"),
            array(*month_cols).alias("curve"),
        )
        .filter(col("cases") >= max(min_cases, 1))
        .withColumn("curve", transform("curve", lambda cases: cases / col("cases")))
    )


def cluster_curves(
    curves: DataFrame, store: Store, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Assign each curve a k-means ``cluster`` and its Euclidean ``distance`` to the centroid.

    Also writes the centroids and their district counts to ``MEAN_CURVES_TABLE``.
    """
    curves = checkpoint(curves.sortWithinPartitions("district_id"))
    vectors = curves.withColumn("features", array_to_vector("curve"))
    if curves.isEmpty():
        assignments = curves.withColumn("cluster", lit(0))
    else:
        # The default block solver fails when there are fewer distinct curves than clusters.
        estimator = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-3, solver="row"
        )
        assignments = (
            estimator.setPredictionCol("cluster").fit(vectors).transform(vectors)
        )

    mean_curve = array(*(avg(col("curve")[month]) for month in _MONTHS))
    centroids = assignments.groupBy("cluster").agg(
        count("*").alias("districts"), mean_curve.alias("mean_curve")
    )
    store.replace(MEAN_CURVES_TABLE, centroids)

    squared_diffs = zip_with(
        "curve", "mean_curve", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: one row per cluster, regardless of the number of districts.
    with_centroids = assignments.join(
        broadcast(store.read(MEAN_CURVES_TABLE)), "cluster"
    )
    return with_centroids.select(
        "district_id", "cases", "cluster", distance.alias("distance")
    )
