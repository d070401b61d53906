"""Feed queries that read the ``api_responses`` table from a folder and write to scratch stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, when
from pyspark.sql.types import MapType, StringType

from starmart.feed import history, monitors, retention
from starmart.feed.rejects import quarantine_values
from starmart.feed.responses import RESPONSES_TABLE, split_responses
from starmart.schema import STANDARD_COLUMNS
from starmart.sources.folder import FolderStore
from starmart.sources.inputs import read_responses


def response_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the responses into accepted and rejected, and return the verdict for each."""
    store = FolderStore.scratch(spark, "responses")
    classified = split_responses(read_responses(spark, data_dir), store)
    return classified.select(
        "response_id", "url", "status_code", "verdict", "record_count"
    )


def conform_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the dates and counts that do not conform to the staging schema."""
    return quarantine_values(
        read_responses(spark, data_dir), FolderStore.scratch(spark, "rejects")
    )


def record_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the records to a history table one run date at a time, and return that table."""
    responses = read_responses(spark, data_dir)
    records = history.extract_history_records(responses)
    store = FolderStore.scratch(spark, "history")
    run_dates = history.get_run_dates(responses)
    for run_date in run_dates:
        history.append_history_partition(records, run_date, store)
    return (
        store.read(history.RECORD_HISTORY_TABLE).select(*records.columns)
        if run_dates
        else records
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how stale each URL's staged data is and how often fetching it failed."""
    return monitors.compute_freshness(read_responses(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which record fields were added, were removed or changed type between run dates."""
    return monitors.detect_schema_drift(read_responses(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which district counts each new snapshot added, removed or restated."""
    return monitors.diff_snapshots(read_responses(spark, data_dir))


def response_retention(
    spark: SparkSession, data_dir: str, retention_nights: int = 2
) -> DataFrame:
    """Expire archived responses that no recent run needs, and list each one's retention action."""
    archive = FolderStore.scratch(spark, "archive")
    retention.store_archive(read_responses(spark, data_dir), archive)
    cutoff_date = retention.expire_responses(archive, retention_nights)
    id_columns = "response_id", "url", "run_date"
    retained = archive.read(RESPONSES_TABLE).select(
        *id_columns,
        when(col("run_date") >= cutoff_date, "recent")
        .otherwise("carried")
        .alias("action"),
        octet_length("body").cast("bigint").alias("stored_bytes"),
    )
    expired = archive.read(retention.EXPIRED_TABLE).select(
        *id_columns, lit("expired").alias("action")
    )
    return retained.unionByName(expired, allowMissingColumns=True)
