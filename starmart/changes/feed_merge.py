"""Merge the latest feed snapshots, which cover recent days, into the full staging history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from starmart.feed.records import standard_records
from starmart.feed.responses import select_latest_and_rejected
from starmart.functions.dates import month_of
from starmart.operators.reshape import conform_to_schema
from starmart.schema import STAGING
from starmart.session import run_concurrently
from starmart.sources.folder import FolderStore
from starmart.workspace import spilled_in_small_tasks

HISTORY_TABLE = "staging_history"
SKIPPED_TABLE = "skipped_records"

_DISTRICT_DAY = ["kode_kab", "tanggal"]


def store_history(reports: DataFrame, store: FolderStore) -> None:
    """Overwrite the history table with the reports' standard columns, partitioned by month."""
    store.replace(
        HISTORY_TABLE, _to_history_rows(reports, from_feed=False), partition_by="month"
    )


def merge_feed(responses: DataFrame, store: FolderStore) -> None:
    """Upsert the records of each URL's latest usable response, keyed by district and date.

    Only the affected month partitions are rewritten. Records without a district code or a date
    are quarantined. The merge is idempotent, even after an interrupted run.
    """
    has_merge_key = isnotnull("kode_kab") & isnotnull("tanggal")
    with spilled_in_small_tasks(
        standard_records(select_latest_and_rejected(responses))
    ) as records:
        valid_records = _to_history_rows(records.filter(has_merge_key), from_feed=True)
        run_concurrently(
            store.spark,
            lambda: store.merge(HISTORY_TABLE, valid_records, _DISTRICT_DAY, "month"),
            lambda: store.replace(SKIPPED_TABLE, records.filter(~has_merge_key)),
        )


def _to_history_rows(df: DataFrame, from_feed: bool) -> DataFrame:
    return conform_to_schema(df, STAGING).withColumns(
        {"from_feed": lit(from_feed), "month": month_of("tanggal")}
    )
