"""Cumulative history of all feed records, partitioned by run date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.feed.records import standard_records
from starmart.sources.folder import FolderStore

RECORD_HISTORY_TABLE = "record_history"


def get_run_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct run dates. Collects at most one value per calendar day."""
    return sorted(row.run_date for row in df.select("run_date").distinct().collect())


def extract_history_records(responses: DataFrame) -> DataFrame:
    """Extract records from all usable responses, with their run date, response id and position."""
    return standard_records(responses, keep=["run_date", "response_id", "position"])


def append_history_partition(
    records: DataFrame, run_date: date, store: FolderStore
) -> None:
    """Write one run date's :func:`extract_history_records` output, creating the table if needed.

    Only that run date's partition is overwritten, so the load is idempotent, even after an
    interrupted run. Columns are matched by name.
    """
    partition_records = records.filter(col("run_date") == run_date)
    store.replace_partition(
        RECORD_HISTORY_TABLE, partition_records, "run_date", run_date
    )
