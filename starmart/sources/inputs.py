"""Readers for the input tables, which are stored in one directory as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from starmart.sources import files


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return files.child_path(data_dir, f"{table}.parquet")


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, inferring the schema from its files."""
    return spark.read.parquet(input_path(data_dir, table))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged reports, with one row per daily site report."""
    return read_input(spark, data_dir, "case_reports")


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of corrections, late reports and withdrawals."""
    return read_input(spark, data_dir, "report_revisions")


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the official district register, with one row per district."""
    return read_input(spark, data_dir, "district_register")


def read_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pairs of adjacent districts."""
    return read_input(spark, data_dir, "district_borders")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved feed responses.

    JSON compresses well, so even a small file can be expensive to parse. A table with fewer input
    splits than the cluster has cores is repartitioned first. Larger tables are not shuffled.
    """
    responses = read_input(spark, data_dir, "api_responses")
    parallelism = spark.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() < parallelism:
        return responses.repartition(parallelism, "response_id")
    return responses
