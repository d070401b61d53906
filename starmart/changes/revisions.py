"""Merge a change log of corrections, late-arriving reports and deletes into stored reports.

Revisions are matched to reports on ``site_code`` and ``tanggal``. Only the latest revision of each
report is applied: an ``upsert`` replaces every stored row of the report, and a ``delete``
removes them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from starmart.functions.dates import month_of, period_label
from starmart.operators.picks import latest_per_key
from starmart.schema import REPORT_KEY
from starmart.session import run_concurrently
from starmart.sources.folder import FolderStore, partition_values
from starmart.workspace import spilled

REPORTS_TABLE = "reports"
IGNORED_TABLE = "ignored_revisions"
# The latest merged revision per report. Unlike the reports table, it keeps tombstones for deletes.
LATEST_TABLE = "latest_revisions"

_REVISION_ORDER = ("issued_at", "revision_id")


def revision_rejection_reason() -> Column:
    """Return the reason a revision cannot be applied, or null if it is valid."""
    has_key = isnotnull("site_code") & isnotnull("tanggal")
    has_valid_type = col("change_type").isin("upsert", "delete").eqNullSafe(True)
    return when(~has_key, "no_report_key").when(~has_valid_type, "unknown_change_type")


def get_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revisions that have a report key and a supported change type."""
    return revisions.filter(revision_rejection_reason().isNull())


def get_invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the invalid revisions, with the rejection reason in ``problem``."""
    return revisions.withColumn("problem", revision_rejection_reason()).filter(
        isnotnull("problem")
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision for each report, regardless of row order or duplicates."""
    return latest_per_key(get_valid_revisions(revisions), REPORT_KEY, _REVISION_ORDER)


def store_reports(reports: DataFrame, store: FolderStore) -> None:
    """Overwrite the reports table, partitioned by month, and truncate the revision tables."""
    initial_columns = {
        "revision_id": lit(None).cast("bigint"),
        "issued_at": lit(None).cast("timestamp_ntz"),
        "month": month_of("tanggal"),
    }
    for table in filter(store.exists, (LATEST_TABLE, IGNORED_TABLE)):
        store.reload(table, store.spark.createDataFrame([], store.schema(table)))
    store.replace(
        REPORTS_TABLE, reports.withColumns(initial_columns), partition_by="month"
    )


def merge_revisions(revisions: DataFrame, store: FolderStore) -> None:
    """Apply a revision log to the stored reports and quarantine invalid revisions.

    A revision never overwrites a newer one that is already merged, so logs can be applied in any
    order with the same result. The merge is idempotent, even after an interrupted run.
    """
    issue_month = period_label("issued_at", "month")
    quarantined = (
        get_invalid_revisions(revisions).distinct().withColumn("month", issue_month)
    )
    with spilled(_drop_superseded_revisions(revisions, store)) as latest_revisions:
        latest_versions = latest_revisions.select(
            *REPORT_KEY, *_REVISION_ORDER, "month"
        )
        run_concurrently(
            store.spark,
            lambda: apply_latest_revisions(latest_revisions, store, is_spilled=True),
            lambda: store.merge(
                LATEST_TABLE, latest_versions, REPORT_KEY, "month", is_spilled=True
            ),
            lambda: store.merge(IGNORED_TABLE, quarantined, ["revision_id"], "month"),
        )


def apply_latest_revisions(
    latest_revisions: DataFrame, store: FolderStore, is_spilled: bool = False
) -> None:
    """Apply one revision per report, rewriting only the affected month partitions."""
    changes = latest_revisions.withColumns(
        {"month": month_of("tanggal"), "withdrawn": col("change_type") == "delete"}
    ).drop("change_type")
    store.merge(REPORTS_TABLE, changes, REPORT_KEY, "month", "withdrawn", is_spilled)


def _drop_superseded_revisions(revisions: DataFrame, store: FolderStore) -> DataFrame:
    """Return each report's latest revision and ``month``, unless a newer one is already merged."""
    revisions = revisions.withColumn("month", month_of("tanggal"))
    latest_revisions = get_latest_revisions(revisions)
    sort_key = struct(*_REVISION_ORDER)
    store.recover(LATEST_TABLE)
    if not store.exists(LATEST_TABLE):
        return latest_revisions
    merged = store.read(LATEST_TABLE, partition_values(revisions, "month"))
    merged = merged.select(*REPORT_KEY, sort_key.alias("merged"))
    joined = latest_revisions.join(merged, list(REPORT_KEY), "left")
    return joined.filter(isnull("merged") | (sort_key >= col("merged"))).drop("merged")
