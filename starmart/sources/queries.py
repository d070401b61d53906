"""Standalone queries that run each read and write mode on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starmart.operators.reshape import conform_to_schema, project
from starmart.operators.star import build_dimension
from starmart.schema import STAGING, STANDARD_COLUMNS
from starmart.sources.folder import FolderStore
from starmart.sources.inputs import read_register, read_reports, read_revisions


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the standard columns of every staged report, pruning all other columns."""
    return conform_to_schema(read_reports(spark, data_dir), STAGING)


def sink_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the revision log, then overwrite its data and schema with the staged reports."""
    store = FolderStore.scratch(spark, "staging")
    store.replace("staging", read_revisions(spark, data_dir))
    store.replace("staging", table_scan(spark, data_dir))
    return store.read("staging")


def sink_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the site dimension from the revisions, then fully reload it from the reports."""
    mart = FolderStore.scratch(spark, "mart")
    mapping = {"site_code": "site_code", "kode_kab": "district_id"}
    for read_source in (read_revisions, read_reports):
        mart.reload("dim_site", build_dimension(read_source(spark, data_dir), mapping))
    return mart.read("dim_site")


def sink_recreate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate a copy of the register with an explicit schema matching the fact tables' types."""
    mart = FolderStore.scratch(spark, "mart")
    table = "district_population"
    mapping = {
        "kode_kab": "district_id",
        "kode_prov": "province_id",
        "population": "population",
    }
    schema = StructType.fromDDL(
        "province_id string, district_id string, population double"
    )
    mart.replace(table, read_register(spark, data_dir))
    mart.recreate(table, project(mart.read(table), mapping), schema)
    return mart.read(table)


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report version history by appending the staged reports, then their upserts."""
    store = FolderStore.scratch(spark, "log")
    reports = read_reports(spark, data_dir).select(
        *STANDARD_COLUMNS, "site_code", "received_at"
    )
    upserts = read_revisions(spark, data_dir).filter(col("change_type") == "upsert")
    revised_reports = upserts.withColumnRenamed("issued_at", "received_at")
    store.append("report_versions", reports)
    store.append("report_versions", revised_reports.drop("revision_id", "change_type"))
    return store.read("report_versions")
