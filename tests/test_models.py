"""Model tests: holdout accuracy on sample data, known results on synthetic series, and leakage."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from starmart.models import clusters, forecasts, queries
from starmart.models.change_points import change_points, get_last_active_day
from starmart.models.imputation import impute_recoveries
from starmart.models.nowcast import nowcast_cases
from starmart.models.reproduction import reproduction_numbers, serial_interval_weights
from starmart.models.weekly_features import build_weekly_features
from starmart.registry import all_queries
from starmart.schema import CASES, MEASURES, RECOVERED
from starmart.series import daily_totals
from starmart.sources.inputs import read_reports
from tests.support import row_multiset, reports, series

MODEL_QUERIES = [
    name
    for name, query in all_queries().items()
    if query.__module__ == queries.__name__
]


def perturb_counts(df: DataFrame, condition: str) -> DataFrame:
    """Scale and offset the count columns in rows that match the SQL condition."""
    perturbed_cols = {
        name: when(expr(condition), col(name) * 7 + 100).otherwise(col(name))
        for name in (*MEASURES, CASES)
    }
    return df.withColumns(perturbed_cols)


def collect_by_key(df: DataFrame, column: str) -> dict:
    return {row[:2]: row[column] for row in df.collect()}


def test_death_forecast_beats_previous_week_baseline(spark, sample_dir):
    forecast_pdf = queries.death_forecast(spark, sample_dir).toPandas()
    assert (
        len(forecast_pdf) >= 1000
        and forecast_pdf.week_start.min() == queries.HOLDOUT_START
    )
    errors = (
        forecast_pdf[["forecast", "previous_deaths"]]
        .sub(forecast_pdf.deaths, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast < 0.8 * errors.previous_deaths


def test_death_forecast_is_robust_to_case_count_outliers(spark, sample_dir, tmp_path):
    staged_df = read_reports(spark, sample_dir)
    split_date = queries.HOLDOUT_START
    model_path = f"{tmp_path}/m"
    cases_with_outliers = expr(f"IF(tanggal = '2021-10-01', 7000000000, {CASES})")
    features_df = build_weekly_features(
        staged_df.withColumn(CASES, cases_with_outliers)
    )
    forecasts.train_death_model(features_df, split_date, model_path)
    forecast_pdf = forecasts.forecast_deaths(
        features_df, split_date, model_path
    ).toPandas()
    assert (
        forecast_pdf.forecast.max()
        < forecasts.MAX_WEEKLY_GROWTH * forecast_pdf.deaths.max()
    )


def test_surge_risk_auc_exceeds_threshold(spark, sample_dir):
    risk_pdf = queries.surge_risk(spark, sample_dir).toPandas()
    num_positive = risk_pdf.surged.sum()
    num_negative = (~risk_pdf.surged).sum()
    rank_sum = risk_pdf.risk.rank()[risk_pdf.surged].sum()
    assert risk_pdf.risk.between(0, 1).all()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) > 0.85


@pytest.mark.parametrize(
    "train, predict, column",
    [
        (forecasts.train_death_model, forecasts.forecast_deaths, "forecast"),
        (forecasts.train_surge_model, forecasts.score_surges, "risk"),
    ],
)
def test_predictions_have_no_leakage_from_target_or_later_weeks(
    spark, data_root, tmp_path, train, predict, column
):
    def predict_first_holdout_week(df: DataFrame, model_name: str) -> dict:
        features_df = build_weekly_features(df)
        split_date = queries.HOLDOUT_START
        train(features_df, split_date, str(tmp_path / model_name))
        predictions_df = predict(features_df, split_date, str(tmp_path / model_name))
        return collect_by_key(
            predictions_df.where(col("week_start") == split_date), column
        )

    staged_df = read_reports(spark, str(data_root / "sf0.001"))
    baseline = predict_first_holdout_week(staged_df, "real")
    perturbed = predict_first_holdout_week(
        perturb_counts(staged_df, f"tanggal >= '{queries.HOLDOUT_START}'"), "altered"
    )
    assert baseline and perturbed == pytest.approx(baseline, rel=1e-6)


def test_clusters_are_compact_converged_and_match_stored_centroids(
    spark, sample_dir, store
):
    curves_df = clusters.yearly_curves(read_reports(spark, sample_dir), 2021)
    clustered_pdf = (
        clusters.cluster_curves(curves_df, store).toPandas().merge(curves_df.toPandas())
    )
    points = np.stack(clustered_pdf.curve)
    centroids = {
        row.cluster: row.mean_curve
        for row in store.read(clusters.MEAN_CURVES_TABLE).collect()
    }
    assert set(centroids) == set(range(8))
    for cluster, centroid in centroids.items():
        assert centroid == pytest.approx(
            points[clustered_pdf.cluster == cluster].mean(axis=0)
        )

    distances = np.stack(
        [np.linalg.norm(points - centroids[n], axis=1) for n in range(8)], axis=1
    )
    assert clustered_pdf.distance.to_numpy() == pytest.approx(
        distances[clustered_pdf.index, clustered_pdf.cluster]
    )
    assert (distances.argmin(axis=1) == clustered_pdf.cluster).mean() >= 0.95
    assert (clustered_pdf.distance**2).sum() <= 0.65 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_clustering_handles_fewer_districts_than_clusters(spark, store):
    rows = [*series("A", "2021-01-01", [100]), *series("B", "2021-01-01", [900])]
    clustered_df = clusters.cluster_curves(
        clusters.yearly_curves(reports(spark, *rows), 2021), store
    )
    assert {(row.cluster, row.distance) for row in clustered_df.collect()} == {(0, 0.0)}


def test_imputation_beats_previous_day_baseline_on_masked_days(spark, sample_dir):
    staged_df = read_reports(spark, sample_dir)
    daily_pdf = (
        daily_totals(staged_df, true=RECOVERED)
        .dropna()
        .toPandas()
        .sort_values("report_date")
    )
    daily_pdf["previous"] = daily_pdf.groupby("district_id").true.shift()
    masked_pdf = impute_recoveries(staged_df).toPandas().merge(daily_pdf).dropna()
    assert len(masked_pdf) >= 1000 and (masked_pdf.recovered == masked_pdf.true).all()
    errors = (
        masked_pdf[["estimate", "previous"]].sub(masked_pdf.true, axis=0).abs().sum()
    )
    assert errors.estimate < 0.8 * errors.previous


def test_nowcast_beats_known_cases_baseline(spark, sample_dir):
    nowcast_pdf = queries.late_report_nowcast(spark, sample_dir).toPandas()
    log_counts_pdf = np.log1p(
        nowcast_pdf[["known_cases", "final_cases", "estimate"]].clip(lower=0)
    )
    errors = log_counts_pdf.sub(log_counts_pdf.final_cases, axis=0).abs().sum()
    assert (nowcast_pdf.groupby("district_id").size() == 7).all()
    assert errors.estimate < 0.7 * errors.known_cases


def test_nowcast_imputes_late_but_not_inactive_districts_without_leakage(spark):
    def make_delayed_reports(
        district_id: str, num_days: int, delay_days: int
    ) -> list[dict]:
        rows = series(district_id, "2021-10-01", [20] * num_days)
        for row in rows:
            row["received_at"] = datetime.fromisoformat(row["tanggal"]) + timedelta(
                days=delay_days
            )
        return rows

    rows = [
        *make_delayed_reports("late", 61, 2),
        *make_delayed_reports("silent", 50, 0),
        *make_delayed_reports("long gone", 31, 0),
    ]
    staged_df = perturb_counts(
        reports(spark, *rows), "received_at >= TIMESTAMP_NTZ '2021-12-01'"
    )
    estimates = collect_by_key(nowcast_cases(staged_df, date(2021, 12, 1)), "estimate")
    week = [date(2021, 11, day) for day in range(24, 31)]
    expected = {("late", day): 20 for day in week} | {
        ("silent", day): 0 for day in week
    }
    assert estimates == pytest.approx(expected)


def test_reproduction_numbers_recover_true_value_from_corrupted_series(spark):
    rng = np.random.default_rng(6)
    rows = []
    true_r_by_district = {}
    for name, growth_rate in {"rising": 0.04, "steady": 0.0, "falling": -0.04}.items():
        true_r_by_district[name] = 1 / sum(
            p * math.exp(-growth_rate * d)
            for d, p in enumerate(serial_interval_weights(), 1)
        )
        days = np.arange(120)
        cases = rng.poisson(
            200 * np.exp(growth_rate * (days - 60)) * np.where(days % 7 == 6, 0.5, 1)
        )
        district_rows = series(name, "2021-03-01", cases.tolist())
        district_rows[70]["confirmation_new"] = -3
        rows += district_rows[:40] + district_rows[44:] + district_rows[90:91]

    estimates_pdf = reproduction_numbers(reports(spark, *rows)).toPandas()
    true_r = estimates_pdf.district_id.map(true_r_by_district)
    assert len(estimates_pdf) == 3 * 120
    assert (
        (estimates_pdf.r_mean / true_r)
        .groupby(estimates_pdf.district_id)
        .median()
        .between(0.97, 1.03)
        .all()
    )
    assert true_r.between(estimates_pdf.r_low, estimates_pdf.r_high).mean() >= 0.9
    steady_pdf = estimates_pdf[estimates_pdf.district_id == "steady"]
    interval_widths = (
        (steady_pdf.r_high - steady_pdf.r_low).groupby(steady_pdf.days_observed).mean()
    )
    assert interval_widths[3] > 1.3 * interval_widths[7] and interval_widths[7] < 0.2


def test_reproduction_numbers_respond_to_outbreaks_but_not_corrections_or_backlogs(
    spark,
):
    steady_cases = [20] * 40
    scenarios = {
        "corrected": [*steady_cases, -300, *steady_cases],
        "backlog": [*steady_cases, 400, *steady_cases],
        "outbreak": [*steady_cases, *[80] * 41],
    }
    rows = [
        row
        for name, cases in scenarios.items()
        for row in series(name, "2021-03-01", cases)
    ]
    estimates_pdf = (
        reproduction_numbers(reports(spark, *rows)).toPandas().set_index("district_id")
    )
    assert estimates_pdf.loc[["corrected", "backlog"]].r_mean.between(0.9, 1.1).all()
    assert estimates_pdf.loc["outbreak"].r_low.max() > 1.3
    assert (estimates_pdf.loc["outbreak"].days_observed.iloc[6:] == 7).all()
    # The correction day has no observed count, so it is imputed with the baseline of 20 cases.
    totals = estimates_pdf.groupby("district_id").cases.sum()
    assert totals.corrected == pytest.approx(sum(scenarios["corrected"]) + 20)
    assert totals.backlog == pytest.approx(sum(scenarios["backlog"]), rel=0.04)


def test_reproduction_numbers_cover_latest_day_and_days_after_long_gap(spark):
    rows = [
        *series("jump", "2021-03-01", [*[20] * 40, 80]),
        *series("gap", "2021-03-01", [50] * 30),
        *series("gap", "2021-05-10", [50] * 30),
        *series("gap", "1970-01-01", [50]),
    ]
    estimates_df = reproduction_numbers(reports(spark, *rows)).selectExpr(
        "*", "r_high - r_low AS width"
    )
    means = collect_by_key(estimates_df, "r_mean")
    interval_widths = collect_by_key(estimates_df, "width")
    assert len(means) == 41 + 100 and means["jump", date(2021, 4, 10)] > 1.3
    assert means["gap", date(2021, 5, 11)] == pytest.approx(1)
    assert (
        interval_widths["gap", date(2021, 5, 11)]
        > 3 * interval_widths["gap", date(2021, 6, 8)]
    )


def test_resubmitted_report_takes_effect_from_its_received_date(spark):
    rows = [{**row, "site_code": "S1"} for row in series("A", "2021-03-01", [20] * 30)]
    resubmitted = {
        **rows[-1],
        "confirmation_new": 40,
        "received_at": datetime(2021, 4, 5),
    }
    for as_of, expected_cases in ((date(2021, 4, 4), 20), (None, 40)):
        cases_by_key = collect_by_key(
            reproduction_numbers(reports(spark, *rows, resubmitted), as_of=as_of),
            "cases",
        )
        assert cases_by_key["A", date(2021, 3, 30)] == pytest.approx(
            expected_cases, rel=0.1
        )


def test_level_shift_near_gap_is_detected_on_exact_date(spark):
    cases = np.random.default_rng(3).poisson(np.where(np.arange(140) >= 70, 500, 100))
    rows = series("A", "2021-03-01", cases.tolist())
    change_points_df = change_points(reports(spark, *rows[:80], *rows[88:]))
    assert row_multiset(change_points_df, "change_date", "kind") == row_multiset(
        [(date(2021, 5, 10), "level")]
    )


def test_last_active_day_ignores_single_outlier_arrival_time(spark, sample_dir):
    staged_df = read_reports(spark, sample_dir)
    outlier_df = staged_df.limit(1).withColumn(
        "received_at", expr("TIMESTAMP_NTZ '2022-12-01'")
    )
    assert (
        get_last_active_day(staged_df.unionByName(outlier_df))
        == get_last_active_day(staged_df)
        < date(2022, 1, 1)
    )


def test_change_points_detect_new_sites_and_inactive_districts_but_not_outages(spark):
    def make_reports(district_id: str, start: int, end: int) -> list[dict]:
        return series(district_id, "2021-03-01", [50] * 140)[start:end]

    rows = [
        *make_reports("joined", 0, 140),
        *make_reports("joined", 70, 140),
        *make_reports("stopped", 0, 70),
        *make_reports("just stopped", 0, 130),
        *make_reports("outage", 0, 70),
        *make_reports("outage", 90, 140),
        *make_reports("site outage", 0, 140),
        *make_reports("site outage", 0, 70),
        *make_reports("site outage", 84, 140),
    ]
    change_points_df = change_points(
        reports(spark, *rows), as_of=date(2021, 7, 19)
    ).drop("score")
    expected_date = date(2021, 5, 10)
    assert row_multiset(change_points_df) == row_multiset(
        [
            ("joined", expected_date, "sites", 1, 2),
            ("stopped", expected_date, "silence", 1, 0),
        ]
    )


def test_change_points_detect_persistent_but_not_transient_changes(spark):
    rng = np.random.default_rng(8)
    days = np.arange(140)
    start_date = date(2021, 3, 1)
    after_change = days >= 70
    means = {
        "steady": np.where(days % 7 == 6, 60, 100),
        "blip": np.where(days == 70, 1000, 100),
        "level": np.where(after_change, 300, 100),
        "growth": 100 * np.exp(0.06 * np.maximum(days - 70, 0)),
        "regularity": np.full(140, 100),
        "punctuality": np.full(140, 100),
    }
    rows = []
    for name, mean in means.items():
        for day, row in enumerate(
            series(name, str(start_date), rng.poisson(mean).tolist())
        ):
            delay = timedelta(
                days=3 if name == "punctuality" and after_change[day] else 0
            )
            if not (name == "regularity" and after_change[day] and day % 3):
                rows.append(
                    {
                        **row,
                        "received_at": datetime.fromisoformat(row["tanggal"]) + delay,
                    }
                )

    detected_changes = change_points(reports(spark, *rows)).collect()
    assert sorted(row.district_id for row in detected_changes) == [
        "growth",
        "level",
        "punctuality",
        "regularity",
    ]
    for row in detected_changes:
        assert row.kind == row.district_id
        assert abs((row.change_date - start_date).days - 70) <= 4
