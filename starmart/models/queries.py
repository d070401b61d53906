"""Train and test the models on a data directory's reports. Outputs go to scratch folders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.models import clusters, forecasts
from starmart.models.change_points import change_points, get_last_active_day
from starmart.models.imputation import impute_recoveries
from starmart.models.nowcast import backtest_nowcast
from starmart.models.reproduction import reproduction_numbers
from starmart.models.weekly_features import build_weekly_features
from starmart.sources import files
from starmart.sources.folder import FolderStore
from starmart.sources.inputs import read_reports
from starmart.workspace import checkpoint, make_scratch_folder

# Train/test split date: the Monday between the second and third waves.
HOLDOUT_START = date(2021, 9, 6)


def death_forecast(
    spark: SparkSession, data_dir: str, split: date = HOLDOUT_START
) -> DataFrame:
    """Train and save the week-ahead death model, then forecast the holdout weeks."""
    features = checkpoint(build_weekly_features(read_reports(spark, data_dir)))
    model_path = files.child_path(make_scratch_folder(spark, "model"), "deaths")
    forecasts.train_death_model(features, split, model_path)
    return forecasts.forecast_deaths(features, split, model_path)


def surge_risk(
    spark: SparkSession, data_dir: str, split: date = HOLDOUT_START
) -> DataFrame:
    """Train and save the week-ahead surge model, then score the holdout weeks."""
    features = checkpoint(build_weekly_features(read_reports(spark, data_dir)))
    model_path = files.child_path(make_scratch_folder(spark, "model"), "surges")
    forecasts.train_surge_model(features, split, model_path)
    return forecasts.score_surges(features, split, model_path)


def curve_clusters(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Cluster districts by the shape of their monthly case curves over one year."""
    curves = clusters.yearly_curves(read_reports(spark, data_dir), year)
    return clusters.cluster_curves(curves, FolderStore.scratch(spark, "clusters"))


def missing_day_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute recoveries for days in short gaps, and for held-out days used for evaluation."""
    return impute_recoveries(read_reports(spark, data_dir))


def late_report_nowcast(
    spark: SparkSession, data_dir: str, as_of: date = date(2021, 12, 1)
) -> DataFrame:
    """Backtest the nowcast for the week before ``as_of`` against the final case counts."""
    return backtest_nowcast(read_reports(spark, data_dir), as_of)


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each district's daily reproduction number with a 95% interval."""
    return reproduction_numbers(read_reports(spark, data_dir))


def trend_change_points(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Detect the dates of persistent changes in a district's case trend or reporting pattern."""
    reports = read_reports(spark, data_dir)
    return change_points(reports, as_of or get_last_active_day(reports))
