"""Merge and history queries that read input tables from a folder and write to scratch stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.changes import curation, fact_merge, feed_merge, over_time, revisions
from starmart.plans.model import DISTRICT_MONTHLY
from starmart.schema import STANDARD_COLUMNS
from starmart.sources.folder import FolderStore
from starmart.sources.inputs import (
    read_register,
    read_reports,
    read_responses,
    read_revisions,
)


def staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reports, merge the revision log into them, and return the stored table."""
    store = FolderStore.scratch(spark, "staging")
    revisions.store_reports(read_reports(spark, data_dir), store)
    revisions.merge_revisions(read_revisions(spark, data_dir), store)
    return store.read(revisions.REPORTS_TABLE).select(
        "site_code", *STANDARD_COLUMNS, "revision_id"
    )


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the district monthly fact, merge the revisions, and label each row's change type."""
    reports = read_reports(spark, data_dir)
    mart = FolderStore.scratch(spark, "mart")
    fact_merge.store_fact(reports, mart)
    changes = fact_merge.merge_into_fact(reports, read_revisions(spark, data_dir), mart)
    labeled = mart.read(DISTRICT_MONTHLY.table).join(
        changes.select("id", "change"), "id", "left"
    )
    return labeled.fillna({"change": "unchanged"}).select(
        *DISTRICT_MONTHLY.schema.names, "change"
    )


def fact_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving reports changed each province's monthly totals after month end."""
    return over_time.monthly_vintages(read_reports(spark, data_dir))


def dim_district_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the SCD Type 2 district dimension, which tracks name and province changes."""
    mart = FolderStore.scratch(spark, "mart")
    over_time.load_district_history(read_reports(spark, data_dir), mart)
    return mart.read(over_time.DISTRICT_HISTORY_TABLE)


def curated_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mart of deduplicated, revised and valid reports, and reconcile the differences."""
    inputs = (
        read(spark, data_dir) for read in (read_reports, read_revisions, read_register)
    )
    store = FolderStore.scratch(spark, "curated")
    mart = FolderStore.scratch(spark, "mart")
    return curation.curate_mart(*inputs, store, mart)
