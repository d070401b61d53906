"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, regardless of column names.

Stages are keyed on ``doc_id``. Rows with a null id cannot be traced and are dropped, and duplicate
ids are resolved by keeping the row whose text sorts first. Null and empty texts fail the quality
rules, a null language or source is treated as its own group, and empty input yields no sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from starmart.llm.mixing import document_sizes, mix_sources, temperature_targets
from starmart.llm.packing import pack_sequences, transformer_costs
from starmart.llm.quality_rules import filter_by_quality
from starmart.llm.queries import SEQUENCE_LENGTHS
from starmart.llm.selection import (
    select_ordered_documents,
    filter_by_ids,
    deduplicate_by_id,
    file_row_order,
)
from starmart.llm.simhash import simhash_components
from starmart.llm.substrings import remove_duplicate_substrings
from starmart.llm.token_counts import count_tokens
from starmart.llm.tokenizer import tokenizer_path
from starmart.session import create_session
from starmart.sources.inputs import read_input
from starmart.workspace import spill


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, as calibrated on the ``labels`` table."""
    return filter_by_quality(
        deduplicate_by_id(docs), read_input(spark, sf_dir, "labels")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near duplicates."""
    docs = deduplicate_by_id(docs)
    components = simhash_components(docs, shingle_words=4, max_distance=4)
    return filter_by_ids(docs, components.filter(col("doc_id") == col("component_id")))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 20+ words, drop emptied documents, and update ``n_chars``."""
    metadata = struct("*").dropFields("text").alias("row")
    nested_docs = deduplicate_by_id(docs).select("doc_id", "text", metadata)
    n_removed = col("n_removed")
    deduplicated = remove_duplicate_substrings(nested_docs, min_words=20).filter(
        (n_removed == 0) | (n_removed < col("n_words"))
    )
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(n_removed > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return deduplicated.select(
        *(column.alias(name) for name, column in columns.items())
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select the documents that start within the source mix, in schedule order.

    Large sources are downsampled the most.
    """
    docs = deduplicate_by_id(docs)
    sizes = document_sizes(docs)
    schedule = mix_sources(sizes, temperature_targets(sizes))
    return select_ordered_documents(
        docs, schedule.filter("in_mix AND start = 0"), ["slot", "offset"]
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents and their end tokens into sequences, preserving file-order locality."""
    indexed_docs = docs.select("doc_id", "text", file_row_order().alias("stored"))
    token_counts = count_tokens(deduplicate_by_id(indexed_docs), tokenizer_path())
    counts_with_eos = token_counts.withColumn("n_tokens", col("n_tokens") + 1)
    return pack_sequences(
        counts_with_eos, transformer_costs(SEQUENCE_LENGTHS), order=["stored"]
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_targets),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed sequences")
    options = parser.parse_args()
    run(create_session(), options.data).write.parquet(options.output)
