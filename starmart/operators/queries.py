"""Standalone queries that run each mart build step on a data directory's input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from starmart import catalog
from starmart.functions.dates import month_of, year_of
from starmart.operators import reshape
from starmart.operators.numbering import add_row_numbers
from starmart.schema import AREA_COLUMNS, CASES, DEATHS, MEASURES, RECOVERED, REPORT_KEY
from starmart.sources.inputs import read_reports, read_revisions


def status_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status catalog with the number of reports in which each measure is non-null."""
    non_null_counts = read_reports(spark, data_dir).agg(
        *(count(name).alias(name) for name in MEASURES)
    )
    counts_by_measure = reshape.unpivot_by_catalog(non_null_counts, []).toDF(
        "id", "reports"
    )
    return catalog.status_catalog(spark).join(counts_by_measure, "id")


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the main report columns and rename them to the mart's English names."""
    column_mapping = {
        "tanggal": "date",
        "kode_prov": "province_id",
        "kode_kab": "district_id",
        CASES: "cases",
        DEATHS: "deaths",
        RECOVERED: "recovered",
    }
    return reshape.project(read_reports(spark, data_dir), column_mapping)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the revision log to the column order and types that a consumer expects."""
    target_schema = StructType.fromDDL(
        "site_code string, tanggal string, revision_id string, issued_at date, "
        f"{DEATHS} double, {RECOVERED} double"
    )
    return reshape.conform_to_schema(read_revisions(spark, data_dir), target_schema)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic, gap-free surrogate key to each distinct site and date pair."""
    keys = reshape.distinct_rows(read_reports(spark, data_dir), REPORT_KEY)
    numbered, _ = add_row_numbers(keys, REPORT_KEY)
    return numbered.select("id", *REPORT_KEY)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of area codes and names in the reports."""
    return reshape.distinct_rows(read_reports(spark, data_dir), AREA_COLUMNS)


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all measures by site and year, with one column per measure."""
    keys = ["site_code", year_of("tanggal").alias("year")]
    return reshape.sum_measures(read_reports(spark, data_dir), keys, MEASURES)


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month bucket and report count for each raw date string."""
    return _count_by_date_string(
        read_reports(spark, data_dir), month_of("tanggal").alias("month")
    )


def year_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year bucket and report count for each raw date string."""
    return _count_by_date_string(
        read_reports(spark, data_dir), year_of("tanggal").alias("year")
    )


def _count_by_date_string(reports: DataFrame, period: Column) -> DataFrame:
    return reports.groupBy("tanggal").agg(period, count("*").alias("reports"))
