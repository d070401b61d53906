"""Predefined queries that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lower, lpad, sha2

from starmart.llm.classifier import score_quality, train_quality_model
from starmart.llm.labels import is_held_out
from starmart.llm.mixing import document_sizes, mix_sources, temperature_targets
from starmart.llm.packing import pack_sequences, transformer_costs
from starmart.llm.quality_rules import MEASURES, judge_quality
from starmart.llm.simhash import simhash_components
from starmart.llm.substrings import remove_duplicate_substrings
from starmart.llm.token_counts import count_tokens
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokenizer import tokenizer_path
from starmart.llm.top_k import quantize_embedding, top_k
from starmart.llm.words import byte_length, words_of
from starmart.sources.inputs import read_input
from starmart.workspace import make_scratch_folder

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector, return the top 10 other vectors by quantized inner product."""
    embeddings = read_input(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_embedding(col("embedding"), 1024).alias("vector")
    )
    return top_k(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10, exclude_own=True
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    output_dir = make_scratch_folder(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir), output_dir, tokenizer_path(), end_id=2
    )
    tokens = read_token_files(spark, output_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words, returning word counts and a hash of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        _read_documents(spark, data_dir).select("doc_id", "text"), min_words=20
    )
    digest = sha2(concat_ws(" ", words_of(col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document pieces to training sequences, counting one EOS token per document."""
    with_counts = count_tokens(_read_documents(spark, data_dir), tokenizer_path())
    with_eos = with_counts.withColumn("n_tokens", col("n_tokens") + 1)
    return pack_sequences(with_eos, transformer_costs(SEQUENCE_LENGTHS))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its connected component at Hamming distance <= 4."""
    clusters = simhash_components(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 2,048-token context."""
    return count_tokens(_read_documents(spark, data_dir), tokenizer_path()).select(
        "doc_id",
        byte_length(col("text")).alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > 2048).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training without the held-out labels."""
    documents = _read_documents(spark, data_dir)
    held_out = is_held_out(col("doc_id"))
    model = train_quality_model(
        documents, read_input(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's calibrated rules."""
    results = judge_quality(
        _read_documents(spark, data_dir), read_input(spark, data_dir, "labels")
    )
    failed_rules = concat_ws(",", "failed_rules").alias("failed_rules")
    return results.select("doc_id", *MEASURES, "base_failed", "kept", failed_rules)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in a mix that weights sources by the square root of their size."""
    sizes = document_sizes(_read_documents(spark, data_dir))
    return mix_sources(sizes, temperature_targets(sizes))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents")
