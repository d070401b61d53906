"""Queries that backfill each streaming job from the input tables into a scratch store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.changes.revisions import REPORTS_TABLE
from starmart.functions.dates import month_of
from starmart.plans.model import DIM_DISTRICT, DISTRICT_MONTHLY, PROVINCE_DAILY
from starmart.schema import MEASURES, REPORT_KEY
from starmart.sources.folder import FolderStore
from starmart.sources.inputs import input_path, read_register
from starmart.streaming import reports, responses
from starmart.streaming.runner import StreamJob


def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh staging and the district monthly fact as responses arrive; return the fact table."""
    store = _run_backfill(
        responses.mart_refresh_job(), spark, data_dir, "api_responses"
    )
    return store.read(DISTRICT_MONTHLY.table).select(*DISTRICT_MONTHLY.schema.names[1:])


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fetch failure rate per host over 15-minute windows sliding every 5 minutes."""
    store = _run_backfill(
        responses.fetch_health_job(), spark, data_dir, "api_responses"
    )
    return store.read(responses.FETCH_HEALTH_TABLE).drop("day")


def stream_province_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the province daily fact table, including arbitrarily late reports."""
    store = _run_backfill(reports.province_daily_job(), spark, data_dir, "case_reports")
    return store.read(PROVINCE_DAILY.table).select(*PROVINCE_DAILY.schema.names[1:])


def stream_dim_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the district dimension from the reports, with first-seen and last-seen timestamps."""
    store = _run_backfill(
        reports.district_dimension_job(), spark, data_dir, "case_reports"
    )
    return store.read(DIM_DISTRICT.table).drop("bucket")


def stream_incidence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and clear weekly high-incidence alerts, and return those still active."""
    job = reports.incidence_alerts_job(read_register(spark, data_dir))
    store = _run_backfill(job, spark, data_dir, "case_reports")
    return store.read(reports.ALERTS_TABLE).drop("month")


def stream_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each revised report into an initially empty table."""
    store = _run_backfill(reports.revisions_job(), spark, data_dir, "report_revisions")
    return store.read(REPORTS_TABLE).select(
        *REPORT_KEY, "revision_id", "issued_at", "kode_prov", "kode_kab", *MEASURES
    )


def _run_backfill(
    job: StreamJob, spark: SparkSession, data_dir: str, table: str
) -> FolderStore:
    store = FolderStore.scratch(spark, "stream")
    job.backfill(input_path(data_dir, table), store)
    return store
