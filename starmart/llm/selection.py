"""Deduplicate, filter and order documents by ID while preserving their schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the row whose text sorts first.

    The duplicate check reads only the IDs, so texts are shuffled only if duplicates exist.
    """
    valid_df = documents.filter(col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return valid_df
    window = Window.partitionBy("row.doc_id").orderBy(
        asc_nulls_last("row.text"), to_json("row")
    )
    ranked_df = valid_df.select(struct("*").alias("row")).withColumn(
        "rank", row_number().over(window)
    )
    return ranked_df.filter(col("rank") == 1).select("row.*")


def filter_by_ids(documents: DataFrame, selection_df: DataFrame) -> DataFrame:
    """Semi-join documents on ``doc_id`` with ``selection_df``, which is too large to broadcast."""
    ids_df = selection_df.select(col("doc_id").alias("listed_id")).hint("merge")
    return documents.join(ids_df, documents["doc_id"] == ids_df["listed_id"], "semi")


def select_ordered_documents(
    documents: DataFrame, selection_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the document for each row of ``selection_df``, sorted by its ``order_by`` columns."""
    sort_keys_df = selection_df.select("doc_id", struct(*order_by).alias("place")).hint(
        "merge"
    )
    nested_df = documents.select("doc_id", struct("*").alias("row"))
    return nested_df.join(sort_keys_df, "doc_id").orderBy("place").select("row.*")


def file_row_order() -> Column:
    """Return a sort key that restores file write order, regardless of input splits.

    Only valid for rows read directly from files.
    """
    return struct(
        input_file_name().alias("file"),
        input_file_block_start().alias("split"),
        monotonically_increasing_id().alias("row"),
    )
