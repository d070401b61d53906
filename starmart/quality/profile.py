"""Exact profiling statistics for every measure, for reviewing data before it is published."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, shiftright, when

from starmart.functions.numbers import WIDE_INTEGER, safe_ratio
from starmart.operators.numbering import with_cumulative_weight
from starmart.operators.reshape import unpivot_by_catalog
from starmart.schema import MEASURES
from starmart.workspace import small_task_settings, spill

_GROUP_KEY = ["province_id", "case_id"]

# Up to this many provinces, the value counts for all of them fit in each task's memory.
_PROVINCE_REPARTITION_THRESHOLD = 256


def profile_measures(reports: DataFrame) -> DataFrame:
    """Compute null, zero and negative counts, range, mean and exact median per province and case.

    Measures have low cardinality, so all statistics are derived from a histogram of values.
    No task ever holds or sorts all the values of a province.
    """
    with small_task_settings(reports.sparkSession):
        return spill(_summarise_histogram(_histogram(reports)))


def _histogram(reports: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``value`` per province and case.

    With many provinces, the input is repartitioned first so no task holds counts for all of them.
    """
    if (
        reports.agg(approx_count_distinct("kode_prov")).first()[0]
        > _PROVINCE_REPARTITION_THRESHOLD
    ):
        # Rebalance on a hash: using the grouping column would confine a large province to one task.
        with_hash = reports.select(
            "kode_prov", *MEASURES, F.hash("kode_prov").alias("place")
        )
        reports = with_hash.hint("rebalance", "place")
    province_id = col("kode_prov").alias("province_id")
    unpivoted = unpivot_by_catalog(reports, [province_id], value="{column}")
    return unpivoted.groupBy(*_GROUP_KEY, "value").count()


def _summarise_histogram(histogram: DataFrame) -> DataFrame:
    value, frequency = col("value"), col("count")
    histogram = histogram.withColumn("is_null", value.isNull())
    ranked = with_cumulative_weight(
        histogram, [*_GROUP_KEY, "is_null"], value, frequency
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    def get_value_at(rank: Column) -> Column:
        contains_rank = rank.between(
            col("weight_before"), col("weight_before") + frequency - 1
        )
        return F.max(when(contains_rank, value)).cast(WIDE_INTEGER)

    group_size = col("group_weight")
    middle_sum = get_value_at(shiftright(group_size - 1, 1)) + get_value_at(
        shiftright(group_size, 1)
    )
    return ranked.groupBy(*_GROUP_KEY).agg(
        F.sum(frequency).alias("row_count"),
        count_where(value.isNull()).alias("nulls"),
        count_where(value == 0).alias("zeros"),
        count_where(value < 0).alias("negatives"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        safe_ratio(
            F.sum(value.cast(WIDE_INTEGER) * frequency), count_where(value.isNotNull())
        ).alias("mean"),
        (middle_sum.cast("double") / 2).alias("median"),
    )
