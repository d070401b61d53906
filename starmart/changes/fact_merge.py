"""Incrementally merge revisions into the district monthly fact, keeping surrogate keys stable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from starmart.catalog import STATUS_CATALOG
from starmart.changes.revisions import get_valid_revisions, get_latest_revisions
from starmart.functions.dates import month_of
from starmart.operators.joins import null_safe_join
from starmart.operators.numbering import add_row_numbers
from starmart.operators.reshape import sum_measures, unpivot_by_catalog
from starmart.operators.sieve import sift
from starmart.operators.star import FACT_TOTAL_EXPR
from starmart.plans.model import DISTRICT_MONTHLY
from starmart.schema import MEASURES, REPORT_KEY
from starmart.sources.folder import FolderStore, in_partitions, partition_values
from starmart.workspace import checkpoint, spill

_TABLE = DISTRICT_MONTHLY.table
_GROUP = ["district_id", "month"]
_ROW_KEY = [*_GROUP, "case_id"]


def store_fact(reports: DataFrame, mart: FolderStore) -> None:
    """Build the fact table from the unrevised reports and write it partitioned by month."""
    mart.replace(
        _TABLE, DISTRICT_MONTHLY.build(reports, STATUS_CATALOG), partition_by="month"
    )
    mart.save_note(_TABLE, "ids", {})


def merge_into_fact(
    reports: DataFrame, revisions: DataFrame, mart: FolderStore
) -> DataFrame:
    """Update the fact table from the unrevised reports and the full revision log to date.

    Only district months in which a revision adds or removes reports are re-aggregated. Existing
    rows keep their ids, and new rows get ids above the highest ever assigned. Returns the changed
    rows, with ``change`` set to ``inserted``, ``updated`` or ``deleted``. The merge is idempotent:
    reapplying the same log returns no rows.
    """
    mart.recover(_TABLE)
    diff = checkpoint(_compute_fact_changes(reports, revisions, mart.read(_TABLE)))

    max_stored_id = mart.read(_TABLE).agg(F.max("id")).first()[0] or 0
    last_id = max(max_stored_id, mart.note(_TABLE, "ids").get("last_id", 0))
    # Save the high-water mark before deleting any rows so that their ids are never reused.
    mart.save_note(_TABLE, "ids", {"last_id": last_id})

    is_insert = col("change") == "inserted"
    numbered, _ = add_row_numbers(diff.filter(is_insert), ["case_id", *_GROUP])
    inserted = numbered.withColumn("id", col("id") + last_id)
    changes = diff.filter(~is_insert).unionByName(inserted)
    merge_source = changes.withColumn("gone", col("change") == "deleted").drop("change")
    mart.merge(_TABLE, merge_source, _ROW_KEY, "month", delete_flag="gone")
    return changes


def _compute_fact_changes(
    reports: DataFrame, revisions: DataFrame, fact: DataFrame
) -> DataFrame:
    def add_group_keys(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"district_id": col("kode_kab"), "month": month_of("tanggal")}
        )

    is_upsert = col("change_type") == "upsert"
    latest_revisions = spill(add_group_keys(get_latest_revisions(revisions)))
    in_revised_months = in_partitions(
        "month", partition_values(latest_revisions, "month")
    )

    revised_keys = latest_revisions.select(*REPORT_KEY, lit(True).alias("revised"))
    # Reports that are definitely unrevised skip the join and are aggregated map-side.
    unrevised, candidates = sift(
        add_group_keys(reports).filter(in_revised_months), latest_revisions, REPORT_KEY
    )
    flagged = candidates.join(revised_keys, list(REPORT_KEY), "left")
    # Include superseded upserts, since an earlier merge may have applied them.
    all_upserts = add_group_keys(get_valid_revisions(revisions)).filter(is_upsert)
    contributions = (
        _compute_contributions(
            flagged, counts=isnull("revised"), touches=isnotnull("revised")
        )
        .unionByName(_compute_contributions(unrevised, lit(True), lit(False)))
        .unionByName(
            _compute_contributions(
                latest_revisions.filter(is_upsert), lit(True), lit(True)
            )
        )
        .unionByName(_compute_contributions(all_upserts, lit(False), lit(True)))
    )
    totals = sum_measures(contributions, _GROUP, [*MEASURES, "reports", "touches"])
    recomputed = unpivot_by_catalog(
        totals.filter(col("touches") > 0),
        [*_GROUP, "reports"],
        total=FACT_TOTAL_EXPR,
    )

    stored = fact.filter(in_revised_months).withColumnRenamed("total", "stored_total")
    is_stored = isnotnull("id")
    has_no_reports = col("reports") == 0
    change = (
        when(has_no_reports, when(is_stored, "deleted"))
        .when(~is_stored, "inserted")
        .when(~col("total").eqNullSafe(col("stored_total")), "updated")
    )
    compared = null_safe_join(recomputed, stored, _ROW_KEY, "left").withColumn(
        "change", change
    )
    return compared.filter(isnotnull("change")).select(
        *DISTRICT_MONTHLY.schema.names, "change"
    )


def _compute_contributions(df: DataFrame, counts: Column, touches: Column) -> DataFrame:
    """Return each row's contribution to its district month.

    ``counts`` includes the row in the totals, and ``touches`` marks its group for re-aggregation.
    """
    return df.select(
        *_GROUP,
        *(when(counts, col(measure)).alias(measure) for measure in MEASURES),
        counts.cast("int").alias("reports"),
        touches.cast("int").alias("touches"),
    )
