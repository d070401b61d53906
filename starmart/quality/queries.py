"""Data quality jobs that read the input tables from a folder and write to scratch stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.quality import counters, coverage, names, validation
from starmart.quality.profile import profile_measures
from starmart.quality.repeats import deduplicate
from starmart.schema import MEASURES, REPORT_KEY
from starmart.sources.folder import FolderStore
from starmart.sources.inputs import read_register, read_reports, read_revisions


def report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the reports and return the quarantined ones with their failure reasons."""
    store = FolderStore.scratch(spark, "validation")
    reports = read_reports(spark, data_dir)
    register = read_register(spark, data_dir)
    validation.validate_reports(reports, register, store)
    return validation.read_quarantined_reports(store).select(
        "tanggal", "kode_prov", "kode_kab", "site_code", "received_at", "reasons"
    )


def mart_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between province totals and district totals rolled up via the register."""
    reports = read_reports(spark, data_dir)
    register = read_register(spark, data_dir)
    return validation.find_province_discrepancies(reports, register)


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every measure per province: missing and anomalous values, range, mean and median."""
    return profile_measures(read_reports(spark, data_dir))


def staging_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated reports and return the row retained for each duplicated key."""
    latest = deduplicate(
        read_reports(spark, data_dir), FolderStore.scratch(spark, "staging")
    )
    return latest.select(*REPORT_KEY, "copies", "versions", "received_at", *MEASURES)


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find area codes with multiple rows in a dimension, and the preferred row for each."""
    return names.find_conflicting_codes(read_reports(spark, data_dir))


def folded_name_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by district name, emulating a collation that ignores case, accents and padding."""
    return names.totals_by_normalized_name(read_reports(spark, data_dir))


def district_code_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing district codes by fuzzy matching on district names."""
    return names.recover_district_codes(read_reports(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive days on which a district filed no report."""
    return coverage.find_reporting_gaps(read_reports(spark, data_dir))


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registered districts that reported, and those on time, per province and day."""
    return coverage.completeness(
        read_reports(spark, data_dir), read_register(spark, data_dir)
    )


def site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days reported, and those with late or duplicate reports, per site and month."""
    return coverage.build_site_scorecard(
        read_reports(spark, data_dir), read_revisions(spark, data_dir)
    )


def cumulative_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each site's cumulative count with its daily counts, per month."""
    return counters.reconcile_cumulative_counts(read_reports(spark, data_dir))


def skipped_day_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the cases on a site's unreported days from the change in its cumulative count."""
    reports = read_reports(spark, data_dir)
    store = FolderStore.scratch(spark, "counters")
    store.replace(counters.IMPLAUSIBLE_TABLE, counters.implausible_reports(reports))
    return counters.cases_of_skipped_days(reports)


def negative_count_absorb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the case series adjusted to remove negative counts, and return the changed days."""
    store = FolderStore.scratch(spark, "series")
    counters.write_adjusted_cases(read_reports(spark, data_dir), store)
    return store.read(counters.ADJUSTED_TABLE).filter(col("adjusted") != col("cases"))
