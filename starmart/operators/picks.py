"""Select one row per group.

These use aggregations rather than window functions: partial aggregation reduces each task's rows
to one per group, so a large group is never shuffled in full to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by, struct, zeroifnull


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    value_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def most_frequent(weight: Column, *columns: str) -> Column:
    """Build an aggregate that returns the struct of ``columns`` from the highest-weight row.

    Ties go to the smaller values by code point, column by column, with nulls last.
    """
    tie_breakers = [
        expr for column in columns for expr in (isnull(column), col(column))
    ]
    return min_by(struct(*columns), struct(-zeroifnull(weight), *tie_breakers))
