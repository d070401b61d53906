"""Incrementally maintain staging and the district monthly fact, with cost driven by batch size.

Each batch only appends one partition of records and one of their totals. A small table tracks the
current response for each URL, which determines which stored rows are still active.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from starmart.feed.records import standard_records
from starmart.feed.responses import RESPONSE_ORDER
from starmart.feed.staging import STAGING_TABLE
from starmart.functions.dates import month_of
from starmart.operators.joins import null_safe_join
from starmart.operators.reshape import sum_measures, unpivot_by_catalog
from starmart.operators.star import FACT_TOTAL_EXPR
from starmart.plans.model import DISTRICT_MONTHLY
from starmart.schema import MEASURES
from starmart.sources.folder import FolderStore
from starmart.workspace import spilled

# Totals per stored response, district and month.
SNAPSHOT_TOTALS_TABLE = "snapshot_totals"
# One row per URL: its latest usable response and the batch that ingested it.
CURRENT_RESPONSES_TABLE = "standing_responses"

_GROUP_KEY = ["district_id", "month"]
_RESPONSE_KEY = ["url", *RESPONSE_ORDER]


def read_current_staging(store: FolderStore) -> DataFrame:
    """Return the staged records from the latest usable response for each URL."""
    return store.read(STAGING_TABLE).join(
        store.read(CURRENT_RESPONSES_TABLE), "response_id", "semi"
    )


def apply_snapshots(snapshots: DataFrame, batch_id: int, store: FolderStore) -> None:
    """Upsert a batch of usable responses (at most one per URL), superseding older snapshots.

    The current responses table is written last and acts as the commit marker. On retry, a batch
    that failed before that write is fully reprocessed, and one that failed after it is a no-op.
    """
    store.recover(CURRENT_RESPONSES_TABLE)
    snapshots = snapshots.withColumn("batch_id", lit(batch_id))
    current = snapshots.select(*_RESPONSE_KEY, "batch_id").limit(0)
    if store.exists(CURRENT_RESPONSES_TABLE):
        current = store.read(CURRENT_RESPONSES_TABLE)
        if not current.filter(col("batch_id") == batch_id).isEmpty():
            return

    def write_batch_partition(table: str, df: DataFrame) -> DataFrame:
        store.recover(table)
        store.replace_partition(table, df, "batch_id", batch_id)
        return store.read(table, [str(batch_id)])

    records = write_batch_partition(
        STAGING_TABLE,
        standard_records(_filter_newer_snapshots(current, snapshots), _RESPONSE_KEY),
    )
    group_cols = [
        col("kode_kab").alias("district_id"),
        month_of("tanggal").alias("month"),
    ]
    records_with_count = records.withColumn("records", lit(1))
    totals = sum_measures(
        records_with_count, [*_RESPONSE_KEY, *group_cols], [*MEASURES, "records"]
    )
    incoming = (
        write_batch_partition(SNAPSHOT_TOTALS_TABLE, totals)
        .select(*current.columns)
        .distinct()
    )

    updated = current.join(incoming, "url", "anti").unionByName(incoming)
    changed = current.join(incoming, "url", "semi").unionByName(incoming)
    fact_changes = _fact_changes(store.read(SNAPSHOT_TOTALS_TABLE), changed, updated)
    store.merge(DISTRICT_MONTHLY.table, fact_changes, _GROUP_KEY, "month", "is_emptied")
    store.replace(CURRENT_RESPONSES_TABLE, updated)


def compact_snapshots(store: FolderStore) -> None:
    """Compact batches with at least half their records superseded. Query results are unchanged."""
    current = store.read(CURRENT_RESPONSES_TABLE).select(
        "response_id", lit(True).alias("stands")
    )
    store.recover(SNAPSHOT_TOTALS_TABLE)
    flagged_totals = store.read(SNAPSHOT_TOTALS_TABLE).join(
        current, "response_id", "left"
    )
    net_active_records = F.sum(
        when(col("stands"), col("records")).otherwise(-col("records"))
    )
    stale_batches = (
        flagged_totals.groupBy("batch_id")
        .agg(net_active_records.alias("balance"))
        .filter(col("balance") <= 0)
    )
    superseded = flagged_totals.filter(isnull("stands")).join(
        stale_batches, "batch_id", "semi"
    )
    deletes = superseded.select(
        "response_id", "batch_id", lit(True).alias("gone")
    ).distinct()
    with spilled(deletes) as materialized_deletes:
        # Update the totals last, because a retry uses them to find the remaining work.
        for table in (STAGING_TABLE, SNAPSHOT_TOTALS_TABLE):
            store.merge(
                table, materialized_deletes, ["response_id"], "batch_id", "gone"
            )


def _filter_newer_snapshots(current: DataFrame, snapshots: DataFrame) -> DataFrame:
    sort_key = struct(*RESPONSE_ORDER)
    joined = snapshots.join(
        current.select("url", sort_key.alias("standing")), "url", "left"
    )
    return joined.filter(isnull("standing") | (sort_key > col("standing"))).drop(
        "standing"
    )


def _fact_changes(
    totals: DataFrame, changed: DataFrame, current: DataFrame
) -> DataFrame:
    """Recompute totals only for district months affected by incoming or superseded responses."""
    affected_keys = (
        totals.join(changed, "response_id", "semi").select(*_GROUP_KEY).distinct()
    )
    active_totals = null_safe_join(totals, affected_keys, _GROUP_KEY, "semi").join(
        current, "response_id", "semi"
    )
    combined = active_totals.unionByName(affected_keys, allowMissingColumns=True)
    return unpivot_by_catalog(
        sum_measures(combined, _GROUP_KEY, [*MEASURES, "records"]),
        [*_GROUP_KEY, isnull("records").alias("is_emptied")],
        total=FACT_TOTAL_EXPR,
    )
