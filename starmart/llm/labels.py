"""Quality label cleaning and the train/test split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``quality`` label per ``doc_id``, dropping invalid and conflicting labels."""
    return (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("quality"),
            F.max("quality").alias("highest"),
        )
        .filter(col("quality") == col("highest"))
        .drop("highest")
    )


def is_held_out(doc_id: Column, num_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold. Null ids are always held out."""
    fold = crc32(doc_id.cast("string").cast("binary")) % num_folds
    return coalesce(fold == 0, lit(True))
