"""Entry points that run mart jobs on a directory of input tables, writing to scratch stores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import DateType, StructField, StructType

from starmart.catalog import STATUS_CATALOG, Measure, status_catalog
from starmart.functions.dates import month_of
from starmart.operators.reshape import require_columns
from starmart.operators.star import build_fact
from starmart.plans import calendar, export, model, offices
from starmart.plans.audit import audit_mart
from starmart.schema import MEASURES
from starmart.sources.database import DatabaseStore
from starmart.sources.folder import FolderStore
from starmart.sources.inputs import read_input, read_reports, read_responses
from starmart.workspace import make_scratch_folder


def office_mart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the regional offices' marts and summarise the results for each fact table."""
    tables = ("office_staging", "office_dimensions", "office_facts")
    return offices.audit_offices(
        *(read_input(spark, data_dir, table) for table in tables)
    )


def office_fact_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the office fact rows that are missing, unexpected, duplicated or incorrect."""
    tables = (
        read_input(spark, data_dir, table)
        for table in ("office_staging", "office_facts")
    )
    return offices.compare_facts(*tables).filter(isnotnull("problem"))


def dim_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the province dimension: one row per distinct code and name."""
    return _load_and_read_dimension(spark, data_dir, model.DIM_PROVINCE)


def dim_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the district dimension: one row per distinct code, province and name."""
    return _load_and_read_dimension(spark, data_dir, model.DIM_DISTRICT)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension: one row per distinct date string, with calendar attributes."""
    mart = FolderStore.scratch(spark, "mart")
    calendar.load_date_dimension(read_reports(spark, data_dir), mart)
    return mart.read(calendar.DIM_DATE_TABLE)


def province_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the totals per province, unparsed report date and case."""
    return _load_and_read_fact(spark, data_dir, model.PROVINCE_DAILY)


def province_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the totals per province, month and case."""
    return _load_and_read_fact(spark, data_dir, model.PROVINCE_MONTHLY)


def province_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the totals per province, year and case."""
    return _load_and_read_fact(spark, data_dir, model.PROVINCE_YEARLY)


def district_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the totals per district, month and case."""
    return _load_and_read_fact(spark, data_dir, model.DISTRICT_MONTHLY)


def district_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the totals per district, year and case."""
    return _load_and_read_fact(spark, data_dir, model.DISTRICT_YEARLY)


def district_daily_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the finest-grained fact (district, unparsed date and case) with deterministic ids."""
    return _load_and_read_fact(spark, data_dir, model.DISTRICT_DAILY)


def generic_wide_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact from a generic wide table: line item totals per supplier and shipping month."""
    measure_columns = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
    catalog = [Measure(*entry) for entry in enumerate(measure_columns, start=1)]
    line_items = read_input(spark, data_dir, "lineitem")
    return build_fact(
        line_items, catalog, area="l_suppkey", date="l_shipdate", grain="month"
    )


def monthly_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the district monthly totals as CSV files and read them back."""
    folder = make_scratch_folder(spark, "export")
    export.export_district_months(read_reports(spark, data_dir), folder)
    return export.read_district_months(spark, folder)


def _load_and_read_dimension(
    spark: SparkSession, data_dir: str, dimension: model.Dimension
) -> DataFrame:
    mart = FolderStore.scratch(spark, "mart")
    dimension.load(read_reports(spark, data_dir), mart)
    return mart.read(dimension.table)


def _load_and_read_fact(
    spark: SparkSession, data_dir: str, fact: model.Fact
) -> DataFrame:
    mart = FolderStore.scratch(spark, "mart")
    fact.load(read_reports(spark, data_dir), STATUS_CATALOG, mart)
    return mart.read(fact.table)


def _get_database_store(
    spark: SparkSession, connection: Mapping[str, str] | None
) -> DatabaseStore:
    return (
        DatabaseStore(spark, connection)
        if connection
        else DatabaseStore.configured(spark)
    )
