"""Joins for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, except that a null key matches a null key.

    ``how`` is ``inner``, ``left``, ``full``, ``semi`` or ``anti``. This is still an equi-join:
    Spark broadcasts a side only if it is small enough, and otherwise splits skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(aliases), join_conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``df.join(lookup_df, keys, how)``, but a hot key in ``df`` can span many tasks.

    Spark splits a skewed partition only if both inputs come directly from the join's own shuffles.
    A side already grouped by the join keys skips its shuffle, which silently disables the split.
    A null-safe join partitions on expressions other than the bare keys, which forces that shuffle.
    """
    return null_safe_join(df, lookup_df.dropna(subset=list(keys)), keys, how)
