"""Streaming jobs for feed responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from starmart.feed.responses import (
    select_latest_and_rejected,
    get_rejected_responses,
    usable,
)
from starmart.feed.staging import REJECTED_TABLE, STAGING_TABLE
from starmart.functions.text import url_host
from starmart.schema import API_RESPONSES, select_fields
from starmart.session import run_concurrently
from starmart.sources.folder import FolderStore
from starmart.streaming.runner import StreamJob, foreach_batch_writer
from starmart.streaming.snapshots import apply_snapshots, compact_snapshots
from starmart.workspace import spilled

FETCH_HEALTH_TABLE = "fetch_health"


def fetch_health_job(length: str = "15 minutes", slide: str = "5 minutes") -> StreamJob:
    """Build a job that counts fetches, failures and retries per host in sliding windows."""

    def build_outputs(
        responses: DataFrame, store: FolderStore
    ) -> dict[str, DataStreamWriter]:
        metrics_df = (
            responses.withColumn("host", url_host("url"))
            .groupBy("host", window("fetched_at", length, slide))
            .agg(
                count("*").alias("fetches"),
                count_if(~col("status_code").eqNullSafe(200)).alias("failures"),
                count_if(col("attempt") > 1).alias("retries"),
            )
            .select(
                "host",
                col("window.start").alias("window_start"),
                "fetches",
                "failures",
                "retries",
                (col("failures") / col("fetches")).alias("failure_rate"),
                col("window.start").cast("date").alias("day"),
            )
        )

        def upsert_batch(updates_df: DataFrame) -> None:
            store.merge(FETCH_HEALTH_TABLE, updates_df, ["host", "window_start"], "day")

        return {FETCH_HEALTH_TABLE: foreach_batch_writer(metrics_df, upsert_batch)}

    return StreamJob(
        select_fields(API_RESPONSES, "url", "attempt", "fetched_at", "status_code"),
        build_outputs,
    )


def mart_refresh_job(compact_every: int = 10) -> StreamJob:
    """Build a job that refreshes staging and the district monthly fact table.

    Each URL's latest valid response is used, and invalid responses are quarantined. Compaction
    removes superseded records from staging every ``compact_every`` batches;
    :func:`starmart.streaming.snapshots.read_current_staging` never returns them.
    """

    def build_outputs(
        responses: DataFrame, store: FolderStore
    ) -> dict[str, DataStreamWriter]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with spilled(select_latest_and_rejected(batch_df)) as classified_df:
                rejected_df = get_rejected_responses(classified_df)
                run_concurrently(
                    store.spark,
                    lambda: apply_snapshots(usable(classified_df), batch_id, store),
                    lambda: store.replace_partition(
                        REJECTED_TABLE, rejected_df, "batch_id", batch_id
                    ),
                )
            if (batch_id + 1) % compact_every == 0:
                compact_snapshots(store)

        return {STAGING_TABLE: responses.writeStream.foreachBatch(process_batch)}

    return StreamJob(API_RESPONSES, build_outputs)
