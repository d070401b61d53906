"""Distributed row numbers and running totals for data too large to sort in one task.

Both operators range-partition the data, process the partitions in parallel, and add an offset for
the preceding partitions. Spark samples the range bounds, so the partitions are checkpointed first.
Downstream steps and retries after executor loss then all see the same partitioning.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from starmart.operators.joins import null_safe_join
from starmart.workspace import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], id_col: str = "id"
) -> tuple[DataFrame, int]:
    """Number the rows 1 to N by the ``order_by`` columns, nulls last. Return the DataFrame and N.

    If the columns form a unique key, the numbering is independent of the input partitioning. Only
    one count per partition is collected to the driver.
    """
    sorted_df = df.orderBy(*(asc_nulls_last(column) for column in order_by))
    partitioned = checkpoint(
        sorted_df.withColumn(id_col, monotonically_increasing_id())
    )
    partition_id = shiftright(id_col, _ROW_BITS).cast("int")
    sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    local_index = col(id_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return partitioned.withColumn(
        id_col, lit(list(offsets))[partition_id] + local_index
    ), sum(sizes.values())


def with_cumulative_weight(
    df: DataFrame, group_keys: Sequence[str], order_by: Column, weight: Column
) -> DataFrame:
    """Add ``weight_before``, the total weight of a group's preceding rows, and ``group_weight``.

    ``order_by`` must be unique within a group. A large group spans many partitions and tasks.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_keys, order_by).withColumns(
            {"_range": spark_partition_id(), "_weight": weight}
        )
    )
    range_keys = [*group_keys, "_range"]
    group_window = Window.partitionBy(*group_keys)
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *range_keys,
            _preceding_weight(group_window.orderBy("_range")).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_weight"),
        )
    )
    local_weight = _preceding_weight(Window.partitionBy(*range_keys).orderBy(order_by))
    return (
        null_safe_join(
            partitioned.withColumn("weight_before", local_weight), offsets, range_keys
        )
        .withColumn("weight_before", col("weight_before") + col("_offset"))
        .drop("_range", "_weight", "_offset")
    )


def _preceding_weight(window) -> Column:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return zeroifnull(F.sum("_weight").over(preceding))
