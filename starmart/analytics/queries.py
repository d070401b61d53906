"""Entry points that run the epidemiological reports on the input tables in a directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import geography, outbreaks, rankings, sketches, trends
from starmart.sources.folder import FolderStore
from starmart.sources.inputs import read_borders, read_register, read_reports


def weekly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cases, deaths and cases per 100,000 residents for each district."""
    return trends.incidence_by_week(
        read_reports(spark, data_dir), read_register(spark, data_dir)
    )


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date and cumulative totals per province, day and case."""
    return trends.province_running_totals(read_reports(spark, data_dir))


def rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling seven-day case and death totals and mean daily cases per district."""
    return trends.seven_day_totals(read_reports(spark, data_dir))


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year changes in each district's monthly totals."""
    return trends.monthly_changes(read_reports(spark, data_dir))


def growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential trend to daily cases per district and month."""
    return trends.monthly_growth(read_reports(spark, data_dir))


def death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between cases and later deaths per province and lag in days."""
    return trends.lagged_death_correlation(read_reports(spark, data_dir))


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five districts per province, month and case, with their shares."""
    return rankings.rank_top_districts(read_reports(spark, data_dir))


def fatality_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's yearly fatality ratio among closed cases, and its rank."""
    return rankings.compute_yearly_fatality_ratio(read_reports(spark, data_dir))


def spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a district's cases spiked above their recent baseline."""
    return outbreaks.detect_case_spikes(read_reports(spark, data_dir))


def wave_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's waves (consecutive high-incidence weeks), with their size and peak."""
    return outbreaks.detect_waves(_load_high_incidence_weeks(spark, data_dir))


def outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each week's high-incidence districts into connected outbreak clusters."""
    return outbreaks.find_outbreak_clusters(
        _load_high_incidence_weeks(spark, data_dir), read_borders(spark, data_dir)
    )


def merged_district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly district totals to current district boundaries."""
    reports = read_reports(spark, data_dir)
    register = read_register(spark, data_dir)
    return geography.yearly_totals_after_mergers(reports, register)


def smoothed_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return death rates for mapping, smoothing small districts toward their neighbours' mean."""
    reports = read_reports(spark, data_dir)
    register = read_register(spark, data_dir)
    return geography.compute_death_rates(
        reports, register, read_borders(spark, data_dir)
    )


def approx_reporting_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sites per province and period from stored monthly sketches."""
    store = FolderStore.scratch(spark, "sketches")
    sketches.store_site_sketches(read_reports(spark, data_dir), store)
    return sketches.estimate_distinct_sites(store)


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of reported values per month and case, for setting plausibility limits."""
    return sketches.estimate_count_quantiles(read_reports(spark, data_dir))


def approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and p95 reporting delay per province and month."""
    return sketches.estimate_delay_quantiles(read_reports(spark, data_dir))


def _load_high_incidence_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return outbreaks.get_high_incidence_weeks(
        read_reports(spark, data_dir), read_register(spark, data_dir)
    )
