"""Week-ahead models, each trained on all districts together and saved for later scoring.

Input comes from :func:`starmart.models.weekly_features.build_weekly_features`. ``until`` and
``since`` must be Mondays, so that no week straddles the train/test split.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    col,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
)

from starmart.functions.numbers import clamp_non_negative
from starmart.models.weekly_features import FEATURE_COUNT

# A surge week must reach both this case count and this week-over-week growth factor.
SURGE_CASES, SURGE_GROWTH = 20, 1.5

# Default cap on the forecast growth factor of deaths, to limit the impact of data entry errors.
MAX_WEEKLY_GROWTH = 20


def train_death_model(weeks: DataFrame, until: date, path: str) -> None:
    """Fit and save a ridge regression of the week-over-week change in log deaths.

    Weeks with more deaths are less noisy and get higher sample weights, capped so that a data
    entry error cannot dominate the fit. The normal equation solver needs one pass over the data.
    """
    train_df = _build_death_features(weeks).filter(
        col("week_start") < _require_monday(until)
    )
    train_df = train_df.select(
        "features",
        (_log_count("deaths") - _log_count("previous_deaths")).alias("label"),
        least(sqrt(clamp_non_negative("previous_deaths") + 1), lit(20.0)).alias(
            "weight"
        ),
    )
    estimator = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
    estimator.fit(_with_neutral_prior(train_df, labels=[0.0])).save(path)


def forecast_deaths(
    weeks: DataFrame, since: date, path: str, max_growth: float = MAX_WEEKLY_GROWTH
) -> DataFrame:
    """Return the saved model's weekly ``forecast``, with actual and previous-week deaths."""
    features_df = _build_death_features(weeks).filter(
        col("week_start") >= _require_monday(since)
    )
    log_growth = least("prediction", log(lit(max_growth)))
    forecast = clamp_non_negative(
        expm1(_log_count("previous_deaths") + log_growth)
    ).alias("forecast")
    predictions = LinearRegressionModel.load(path).transform(features_df)
    return predictions.select(
        "district_id", "week_start", "previous_deaths", "deaths", forecast
    )


def train_surge_model(weeks: DataFrame, until: date, path: str) -> None:
    """Fit and save a logistic regression that predicts whether a week is a surge."""
    train_df = _build_surge_features(weeks).filter(
        col("week_start") < _require_monday(until)
    )
    train_df = train_df.select(
        "features",
        col("surged").cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    estimator = LogisticRegression(
        regParam=1e-4, maxIter=30, tol=1e-4, weightCol="weight"
    )
    estimator.fit(_with_neutral_prior(train_df, labels=[0.0, 1.0])).save(path)


def score_surges(weeks: DataFrame, since: date, path: str) -> DataFrame:
    """Return the saved model's weekly surge probability (``risk``) with the ``surged`` label."""
    features_df = _build_surge_features(weeks).filter(
        col("week_start") >= _require_monday(since)
    )
    risk = vector_to_array("probability")[1].alias("risk")
    predictions = LogisticRegressionModel.load(path).transform(features_df)
    return predictions.select("district_id", "week_start", "surged", risk)


def _build_death_features(weeks: DataFrame) -> DataFrame:
    features = array_to_vector(array_append("history", _log_count("previous_deaths")))
    return weeks.dropna(subset=["deaths", "previous_deaths"]).withColumn(
        "features", features
    )


def _build_surge_features(weeks: DataFrame) -> DataFrame:
    threshold = greatest(col("previous_cases") * SURGE_GROWTH, lit(SURGE_CASES))
    features = array_to_vector(array_append("history", log(threshold)))
    return weeks.dropna(subset=["cases", "previous_cases"]).withColumns(
        {"surged": col("cases") >= threshold, "features": features}
    )


def _with_neutral_prior(train_df: DataFrame, labels: list[float]) -> DataFrame:
    """Add near-zero-weight rows so that empty input fits a neutral model instead of failing."""
    prior = train_df.sparkSession.tvf.explode(lit(labels)).select(
        array_to_vector(array_repeat(lit(0.0), FEATURE_COUNT + 1)).alias("features"),
        col("col").alias("label"),
        lit(1e-3).alias("weight"),
    )
    return train_df.unionByName(prior)


def _log_count(column: str) -> Column:
    return log1p(clamp_non_negative(column))


def _require_monday(day: date) -> date:
    if day.weekday() != 0:
        raise ValueError(f"{day} is not a Monday")
    return day
