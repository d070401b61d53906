"""Retention for the response archive: limit its growth while preserving nightly snapshots."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.feed.responses import (
    RESPONSE_ORDER,
    RESPONSES_TABLE,
    classify_responses,
    last_response_id,
    usable,
)
from starmart.operators.picks import latest_per_key
from starmart.sources.folder import FolderStore
from starmart.workspace import spilled

EXPIRED_TABLE = "expired_responses"


def store_archive(responses: DataFrame, archive: FolderStore) -> None:
    """Overwrite the archive with ``responses``, partitioned by ``run_date`` as during fetching."""
    archive.replace(RESPONSES_TABLE, responses, partition_by="run_date")


def expire_responses(archive: FolderStore, nights: int) -> date:
    """Retain the last ``nights`` calendar nights in full and return the first retained date.

    Before that cutoff, only the latest usable response per URL is retained, regardless of age,
    because retained nights on which the URL failed fall back to it. The rest are logged to
    ``expired_responses`` without their bodies, then deleted from the archive. Partitions within the
    retention window are not modified. The operation is idempotent, even after an interrupted run.
    """
    if nights < 1:
        raise ValueError("keep at least one night")
    last_response_id(archive)
    responses = archive.read(RESPONSES_TABLE)
    cutoff = (responses.agg(F.max("run_date")).first()[0] or date.max) - timedelta(
        days=nights - 1
    )
    old_responses = responses.filter(col("run_date") < cutoff)
    with spilled(classify_responses(old_responses).drop("body")) as classified:
        snapshots = usable(classified).select("url", *RESPONSE_ORDER)
        latest_snapshots = latest_per_key(snapshots, ["url"], RESPONSE_ORDER)
        expired = classified.join(latest_snapshots, "response_id", "anti")
        archive.merge(EXPIRED_TABLE, expired, ["response_id"], "run_date")
        tombstones = expired.select("response_id", "run_date", lit(True).alias("gone"))
        archive.merge(
            RESPONSES_TABLE, tombstones, ["response_id"], "run_date", delete_flag="gone"
        )
    return cutoff
