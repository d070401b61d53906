"""Deduplication of each site's daily reports, to prevent double counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from starmart.schema import MEASURES, REPORT_KEY
from starmart.sources.store import Store
from starmart.workspace import spill

DEDUPLICATED_TABLE = "deduplicated_reports"

# Among duplicates, keep the row that sorts highest by these columns; nulls sort lowest.
_DEDUP_ORDER = ("received_at", *MEASURES)


def deduplicate(reports: DataFrame, store: Store) -> DataFrame:
    """Write the latest report per site and date. Rows with a null site or date are all retained.

    Returns the retained row for each duplicated key, along with the key's row count, ``copies``,
    and its number of distinct sets of measure values, ``versions``.

    Duplicates are rare, so they are detected from the key columns alone and only their rows are
    compared. All other rows pass through unchanged.
    """
    key = list(REPORT_KEY)
    key_counts = reports.dropna(subset=key).groupBy(*key).count()
    duplicate_keys = spill(key_counts.filter(col("count") > 1).select(*key))

    extra_cols = [
        column for column in reports.columns if column not in (*key, *_DEDUP_ORDER)
    ]
    # Grouping by a single struct distributes the versions of a hot key across many tasks.
    versions = (
        reports.join(duplicate_keys, key, "semi")
        .groupBy(struct(*key, *MEASURES).alias("version"))
        .agg(
            count("*").alias("copies"),
            F.max(struct(*_DEDUP_ORDER, *extra_cols)).alias("best"),
        )
    )
    latest = versions.groupBy(
        *(col("version")[column].alias(column) for column in key)
    ).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.max("best").alias("best"),
    )
    latest = spill(latest.select(*key, "copies", "versions", "best.*"))

    unique_reports = reports.join(duplicate_keys, key, "anti").select(*reports.columns)
    store.replace(
        DEDUPLICATED_TABLE,
        unique_reports.unionByName(latest.drop("copies", "versions")),
    )
    return latest
