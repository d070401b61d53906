"""Streaming jobs for reports and revisions.

Aggregations keep their running values in Spark's state store and emit absolute values, not deltas,
for the groups that a micro-batch updated. Merging those into a table is idempotent, which makes
restarts safe.
"""

from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from starmart.changes import revisions
from starmart.functions.dates import month_of, period_label
from starmart.functions.numbers import per_100k
from starmart.operators.reshape import sum_measures, unpivot_by_catalog
from starmart.operators.sieve import sift
from starmart.operators.star import FACT_TOTAL_EXPR
from starmart.plans.model import DIM_DISTRICT, PROVINCE_DAILY
from starmart.schema import (
    CASE_REPORTS,
    CASES,
    MEASURES,
    REPORT_REVISIONS,
    select_fields,
)
from starmart.series import (
    HIGH_INCIDENCE_THRESHOLD,
    is_high_incidence,
    weekly_totals,
    with_population,
)
from starmart.sources.folder import FolderStore, hash_bucket, partition_values
from starmart.streaming.runner import StreamJob, foreach_batch_writer
from starmart.workspace import spilled

DISTINCT_REPORTS_TABLE = "distinct_reports"
ALERTS_TABLE = "incidence_alerts"

_ARRIVAL_DAY_COLUMN = "arrival_day"

Outputs = dict[str, DataStreamWriter]


def province_daily_job() -> StreamJob:
    """Build a job that maintains the province daily fact, including arbitrarily late reports."""

    def build_outputs(reports: DataFrame, mart: FolderStore) -> Outputs:
        group_keys = [
            col("kode_prov").alias("province_id"),
            col("tanggal").alias("date"),
        ]

        def upsert_batch(totals_df: DataFrame) -> None:
            fact_df = unpivot_by_catalog(
                totals_df.withColumn("month", month_of("date")),
                ["province_id", "date", "month"],
                total=FACT_TOTAL_EXPR,
            )
            mart.merge(PROVINCE_DAILY.table, fact_df, ["province_id", "date"], "month")

        return {
            PROVINCE_DAILY.table: foreach_batch_writer(
                sum_measures(reports, group_keys, MEASURES), upsert_batch
            )
        }

    return StreamJob(
        select_fields(CASE_REPORTS, "tanggal", "kode_prov", *MEASURES), build_outputs
    )


def district_dimension_job(buckets: int = 8) -> StreamJob:
    """Build a job that upserts district dimension versions with first-seen and last-seen times.

    A batch rewrites only the affected hash buckets. Do not change ``buckets`` after the first run.
    """
    version_keys = list(DIM_DISTRICT.mapping.values())

    def build_outputs(reports: DataFrame, mart: FolderStore) -> Outputs:
        versions_df = (
            reports.withColumnsRenamed(DIM_DISTRICT.mapping)
            .groupBy(*version_keys)
            .agg(
                F.min("received_at").alias("first_seen"),
                F.max("received_at").alias("last_seen"),
                count("*").alias("row_count"),
            )
            .withColumn("bucket", hash_bucket("district_id", buckets))
        )

        def upsert_batch(updates_df: DataFrame) -> None:
            mart.merge(DIM_DISTRICT.table, updates_df, version_keys, "bucket")

        return {DIM_DISTRICT.table: foreach_batch_writer(versions_df, upsert_batch)}

    return StreamJob(
        select_fields(CASE_REPORTS, *DIM_DISTRICT.mapping, "received_at"), build_outputs
    )


def distinct_reports_job() -> StreamJob:
    """Build a job that deduplicates and appends reports, however far apart duplicates arrive.

    Rows are duplicates only if all columns are equal. A state store would have to retain every row
    indefinitely, so each batch is deduplicated against the target table instead.
    """

    def build_outputs(reports: DataFrame, store: FolderStore) -> Outputs:
        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            append_deduplicated(batch_df, batch_id, store)

        return {DISTINCT_REPORTS_TABLE: reports.writeStream.foreachBatch(append_batch)}

    return StreamJob(CASE_REPORTS, build_outputs)


def append_deduplicated(batch_df: DataFrame, batch_id: int, store: FolderStore) -> None:
    """Idempotently append the batch's distinct rows that are not in any earlier batch.

    Duplicates share an arrival time, so the table is partitioned by arrival day and only the
    batch's days are read. Row hashes identify candidate duplicates first. Only those candidates
    are compared in full; all other rows are written directly to their partition.
    """
    row_hash = xxhash64(*batch_df.columns)
    arrival_day = col("received_at").cast("date")
    hashed_df = batch_df.withColumns(
        {"row_hash": row_hash, _ARRIVAL_DAY_COLUMN: arrival_day}
    )

    def pack_rows(df: DataFrame) -> DataFrame:
        return df.select(
            "row_hash", _ARRIVAL_DAY_COLUMN, struct(*batch_df.columns).alias("row")
        )

    batch_hashes = hashed_df.select("row_hash", _ARRIVAL_DAY_COLUMN)
    existing_df = hashed_df.limit(0)
    with ExitStack() as stack:
        if store.exists(DISTINCT_REPORTS_TABLE):
            # Each use of a batch reads all its columns; persist to get days and hashes in one scan.
            batch_hashes.persist(StorageLevel.DISK_ONLY)
            stack.callback(batch_hashes.unpersist)
            same_days_df = store.read(
                DISTINCT_REPORTS_TABLE,
                partition_values(batch_hashes, _ARRIVAL_DAY_COLUMN),
            )
            existing_df = same_days_df.filter(col("batch_id") < batch_id)
        duplicate_hashes = stack.enter_context(
            spilled(_find_duplicate_hashes(batch_hashes, existing_df))
        )
        unique_df, batch_candidates = sift(hashed_df, duplicate_hashes, ["row_hash"])
        _, existing_candidates = sift(existing_df, duplicate_hashes, ["row_hash"])
        deduped_df = (
            pack_rows(batch_candidates)
            .distinct()
            .join(pack_rows(existing_candidates), ["row_hash", "row"], "anti")
        )
        # Hashes do not compress, so recomputing them is cheaper than shuffling them.
        new_df = unique_df.drop("row_hash").unionByName(
            deduped_df.select("row.*", _ARRIVAL_DAY_COLUMN)
        )
        new_df = new_df.hint("rebalance", _ARRIVAL_DAY_COLUMN).withColumn(
            "row_hash", row_hash
        )
        new_df = new_df.select(*hashed_df.columns)
        store.append_batch(
            DISTINCT_REPORTS_TABLE, new_df, _ARRIVAL_DAY_COLUMN, batch_id
        )


def _find_duplicate_hashes(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return each batch ``row_hash`` that is duplicated within the batch or in existing rows."""
    new_hashes = batch_df.select("row_hash", lit(True).alias("is_new"))
    existing_hashes = existing_df.select("row_hash", lit(False).alias("is_new"))
    is_duplicate = (F.max("is_new") & (count("*") > 1)).alias("is_repeated")
    hashes = (
        new_hashes.unionByName(existing_hashes).groupBy("row_hash").agg(is_duplicate)
    )
    return hashes.filter("is_repeated").select("row_hash")


def incidence_alerts_job(
    register: DataFrame, threshold: int = HIGH_INCIDENCE_THRESHOLD
) -> StreamJob:
    """Build a job that flags district weeks at or above ``threshold`` cases per 100,000 residents.

    An alert is deleted when a later negative count brings its week below the threshold.
    """
    alert_keys = ["district_id", "week_start"]

    def build_outputs(reports: DataFrame, store: FolderStore) -> Outputs:
        def update_alerts(updates_df: DataFrame) -> None:
            alerts_df = with_population(
                updates_df.fillna({"cases": 0}), register
            ).select(
                *alert_keys,
                "cases",
                per_100k("cases", "population").alias("incidence"),
                period_label("week_start", "month").alias("month"),
                (~is_high_incidence(threshold).eqNullSafe(True)).alias("is_calm"),
            )
            store.merge(
                ALERTS_TABLE, alerts_df, alert_keys, "month", delete_flag="is_calm"
            )

        return {
            ALERTS_TABLE: foreach_batch_writer(
                weekly_totals(reports, cases=CASES), update_alerts
            )
        }

    return StreamJob(
        select_fields(CASE_REPORTS, "tanggal", "kode_kab", CASES), build_outputs
    )


def revisions_job() -> StreamJob:
    """Build a job that applies report revisions, tolerating out-of-order and duplicate delivery.

    The state store retains each report's latest revision, including withdrawals as tombstones, so
    a stale upsert cannot restore a deleted report. Invalid revisions are quarantined.
    """

    def build_outputs(revision_log: DataFrame, store: FolderStore) -> Outputs:
        def apply_revisions(latest_df: DataFrame) -> None:
            revisions.apply_latest_revisions(latest_df, store)

        invalid_df = revisions.get_invalid_revisions(revision_log)
        return {
            revisions.REPORTS_TABLE: foreach_batch_writer(
                revisions.get_latest_revisions(revision_log), apply_revisions
            ),
            revisions.IGNORED_TABLE: store.stream_into(
                revisions.IGNORED_TABLE, invalid_df
            ),
        }

    return StreamJob(REPORT_REVISIONS, build_outputs)
