"""Build a mart from deduplicated, revised and validated reports, and reconcile it to raw totals.

Every staged row and every applied upsert gets exactly one ``outcome``. A row is either ``curated``
or quarantined by the first of three stages that rejects it:

1. ``repeated``: another row with the same site and date takes precedence;
2. ``revised``: an upsert or a withdrawal supersedes the report;
3. ``no_month`` or ``unknown_district``: it has no valid date, or no district in the register.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from starmart.catalog import status_catalog
from starmart.changes.revisions import (
    IGNORED_TABLE,
    get_invalid_revisions,
    get_latest_revisions,
)
from starmart.errors import AuditError
from starmart.functions.dates import month_of
from starmart.operators.joins import skew_join, null_safe_join
from starmart.operators.reshape import sum_measures, unpivot_by_catalog
from starmart.operators.sieve import MAY_MATCH, sift
from starmart.plans.mart import build_mart
from starmart.plans.model import PROVINCE_MONTHLY
from starmart.schema import MEASURES, REPORT_KEY, STANDARD_COLUMNS
from starmart.session import run_concurrently
from starmart.sources.folder import FolderStore
from starmart.sources.store import Store
from starmart.workspace import small_task_settings, spilled, spilled_in_small_tasks

OUTCOMES_TABLE = "report_outcomes"
RECONCILIATION_TABLE = "curation_account"

_COLUMNS = ("site_code", *STANDARD_COLUMNS)
_KEY = list(REPORT_KEY)
# Deduplication keeps the row that sorts highest on these columns; nulls sort lowest.
_DEDUP_ORDER = (
    "received_at",
    *MEASURES,
    "kode_kab",
    "kode_prov",
    "nama_kab",
    "nama_prov",
)
_RECONCILIATION_KEY = ["province_id", "month", "case_id"]
_QUARANTINE_OUTCOMES = ("repeated", "revised", "no_month", "unknown_district")
# Temporary outcome, used only in the draft, for rows that may be duplicated or revised.
_UNDECIDED = "undecided"


def curate_mart(
    reports: DataFrame,
    revisions: DataFrame,
    register: DataFrame,
    store: FolderStore,
    mart: Store,
) -> DataFrame:
    """Write each row's outcome, build the mart from curated rows, and return the reconciliation.

    The reconciliation has the ``raw_total``, each stage's adjustment and the final ``total`` per
    province, month and case. The job fails if the stored fact table does not match it. Rerunning
    the job overwrites every table.
    """

    def write_reconciliation(summaries: DataFrame) -> None:
        store.replace(
            RECONCILIATION_TABLE,
            _build_reconciliation(_build_reconciliation_entries(summaries, store)),
        )

    with (
        spilled_in_small_tasks(_find_duplicate_keys(reports)) as duplicate_keys,
        spilled(get_latest_revisions(revisions)) as latest_revisions,
    ):
        _store_outcomes(reports, duplicate_keys, latest_revisions, register, store)
    catalog = status_catalog(store.spark)
    run_concurrently(
        store.spark,
        lambda: build_mart(
            read_curated_reports(store),
            catalog,
            mart,
            extra_loads=[write_reconciliation],
        ),
        lambda: store.replace(IGNORED_TABLE, get_invalid_revisions(revisions)),
    )
    check_against_fact(store.read(RECONCILIATION_TABLE), mart)
    return store.read(RECONCILIATION_TABLE)


def read_curated_reports(store: FolderStore) -> DataFrame:
    """Read the stored reports that passed all curation stages."""
    return store.read(OUTCOMES_TABLE, ["curated"]).select(*_COLUMNS)


def check_against_fact(reconciliation: DataFrame, mart: Store) -> None:
    """Raise ``AuditError`` if the monthly fact totals differ from the reconciliation totals.

    Null or missing totals are treated as 0.
    """
    fact = mart.read(PROVINCE_MONTHLY.table).withColumnRenamed("total", "stored")
    joined = null_safe_join(reconciliation, fact, _RECONCILIATION_KEY, "full")
    if mismatch_count := joined.filter(
        zeroifnull("total").cast("double") != zeroifnull("stored")
    ).count():
        raise AuditError(
            f"{PROVINCE_MONTHLY.table} differs from the account in {mismatch_count} totals"
        )


def _store_outcomes(
    reports: DataFrame,
    repeated: DataFrame,
    latest_revisions: DataFrame,
    register: DataFrame,
    store: FolderStore,
) -> None:
    """Assign an outcome to every row and write the outcomes table.

    Most reports are neither duplicated nor revised, and get their outcome in the first scan. That
    scan writes the remaining rows to a separate partition, and only that partition is read again.
    """
    affected_keys = repeated.unionByName(latest_revisions.select(*_KEY))
    with store.draft() as draft:
        draft.split(
            OUTCOMES_TABLE,
            _assign_initial_outcomes(reports, affected_keys, register),
            by="outcome",
        )
        revised = _apply_revisions(
            mark_repeats(draft.read(OUTCOMES_TABLE, [_UNDECIDED])), latest_revisions
        )
        with small_task_settings(store.spark):
            draft.append(OUTCOMES_TABLE, _validate_reports(revised, register))
        columns = [*_COLUMNS, "revision_id", "outcome"]
        store.adopt(OUTCOMES_TABLE, draft, ["curated", *_QUARANTINE_OUTCOMES], columns)


def _find_duplicate_keys(reports: DataFrame) -> DataFrame:
    """Return the report keys that occur more than once, reading only the key columns."""
    key_counts = reports.dropna(subset=_KEY).groupBy(*_KEY).count()
    return key_counts.filter(col("count") > 1).select(*_KEY)


def _assign_initial_outcomes(
    reports: DataFrame, affected_keys: DataFrame, register: DataFrame
) -> DataFrame:
    """Assign each report an outcome, leaving it undecided if its key may be in ``affected_keys``.

    Only undecided rows keep ``received_at`` and get a unique ``copy`` id, which distinguishes
    identical rows once they are written.
    """
    flagged_reports = sift(
        reports.select(*_COLUMNS, "received_at"), affected_keys, _KEY
    ).marked
    is_undecided = col(MAY_MATCH) & isnotnull("site_code") & isnotnull("tanggal")
    staged = flagged_reports.select(
        *_COLUMNS,
        lit(None).cast("bigint").alias("revision_id"),
        when(is_undecided, col("received_at")).alias("received_at"),
        when(is_undecided, _UNDECIDED).alias("outcome"),
    )
    row_id = when(col("outcome") == _UNDECIDED, monotonically_increasing_id())
    return _validate_reports(staged, register).withColumn("copy", row_id)


def mark_repeats(versions: DataFrame) -> DataFrame:
    """Set ``is_repeat`` on all but the preferred row per report key. ``copy`` must be unique.

    Partial aggregation emits only one row per task and key, so no single task has to process all
    duplicates of a report.
    """
    preferred_row_id = F.max(struct(*_DEDUP_ORDER, "copy"))["copy"].alias("preferred")
    joined = skew_join(versions, versions.groupBy(*_KEY).agg(preferred_row_id), _KEY)
    return joined.select(
        *_COLUMNS, (col("copy") != col("preferred")).alias("is_repeat")
    )


def _apply_revisions(
    flagged_reports: DataFrame, latest_revisions: DataFrame
) -> DataFrame:
    revised_keys = latest_revisions.select(*_KEY, lit(True).alias("is_overruled"))
    outcome = when(col("is_repeat"), "repeated").when(col("is_overruled"), "revised")
    staged = flagged_reports.join(revised_keys, _KEY, "left").select(
        *_COLUMNS, outcome.alias("outcome")
    )
    upserts = latest_revisions.filter(col("change_type") == "upsert").select(
        *_COLUMNS, "revision_id"
    )
    return staged.unionByName(upserts, allowMissingColumns=True)


def _validate_reports(reports: DataFrame, register: DataFrame) -> DataFrame:
    registered_districts = register.select(col("kode_kab").alias("listed"))
    join_condition = (col("kode_kab") == col("listed")) & ~col("outcome").eqNullSafe(
        _UNDECIDED
    )
    validation_outcome = (
        when(month_of("tanggal").isNull(), "no_month")
        .when(isnull("listed"), "unknown_district")
        .otherwise("curated")
    )
    outcome = coalesce("outcome", validation_outcome)
    return (
        reports.join(registered_districts, join_condition, "left")
        .withColumn("outcome", outcome)
        .drop("listed")
    )


def _build_reconciliation_entries(
    summaries: DataFrame, store: FolderStore
) -> DataFrame:
    """Union the reconciliation inputs: curated totals, curated upserts and quarantined rows.

    The province facts are built from the province summaries. The reconciliation uses the district
    summaries instead, so the final check compares independently aggregated totals.
    """
    curated = summaries.filter(col("level") == "district").withColumn(
        "outcome", lit("curated")
    )
    # Parquet statistics let this filter skip files that contain only staged rows.
    upserts = store.read(OUTCOMES_TABLE, ["curated"]).filter(isnotnull("revision_id"))
    quarantined = store.read(OUTCOMES_TABLE, _QUARANTINE_OUTCOMES)
    adjustments = quarantined.unionByName(
        upserts.withColumn("outcome", lit("upserted"))
    )
    return adjustments.unionByName(curated, allowMissingColumns=True)


def _build_reconciliation(entries: DataFrame) -> DataFrame:
    keyed_entries = entries.withColumns(
        {"province_id": col("kode_prov"), "month": month_of("tanggal")}
    ).withColumn("is_upsert", isnotnull("revision_id"))
    keys = ["province_id", "month", "is_upsert", "outcome"]
    outcome = col("outcome")

    def sum_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("total"))))

    return (
        unpivot_by_catalog(sum_measures(keyed_entries, keys, MEASURES), keys)
        .groupBy(*_RECONCILIATION_KEY)
        .agg(
            (sum_if(~col("is_upsert")) - sum_if(outcome == "upserted")).alias(
                "raw_total"
            ),
            (-sum_if(outcome == "repeated")).alias("from_repeats"),
            (sum_if(col("is_upsert")) - sum_if(outcome == "revised")).alias(
                "from_revisions"
            ),
            (-sum_if(outcome.isin("no_month", "unknown_district"))).alias(
                "from_rejects"
            ),
            sum_if(outcome == "curated").alias("total"),
        )
    )
