import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import day, length

from starmart.analytics import outbreaks, queries, sketches, trends
from tests.support import (
    BORDERS_SCHEMA,
    REGISTER_SCHEMA,
    row_multiset,
    reports,
    run_sql,
    series,
    table,
)

DATED_REPORTS_SQL = """
    (SELECT *, TRY_CAST(regexp_extract(tanggal, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day,
            strftime(day, '%Y-%m') AS month
     FROM case_reports)
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_is_quantile(
    estimate: int, sorted_values: list[int], rank: float, tolerance: float
) -> None:
    min_position = max(math.floor((rank - tolerance) * len(sorted_values)), 1)
    assert (
        estimate
        in sorted_values[
            min_position - 1 : math.ceil((rank + tolerance) * len(sorted_values))
        ]
    )


@pytest.mark.parametrize("offset", [0, 10**15])
def test_exactly_three_stddevs_above_baseline_is_not_a_spike(spark, offset):
    def make_district_series(district_id: str, final_count: int) -> list[dict]:
        baseline = [offset + count for count in (9, 9, 10, 11, 11)]
        return series(
            district_id, "2021-03-01", [*baseline, None, None, offset + final_count]
        )

    spikes_df = outbreaks.detect_case_spikes(
        reports(
            spark, *make_district_series("on", 13), *make_district_series("above", 14)
        )
    )
    assert row_multiset(
        spikes_df, "district_id", "baseline_mean", "baseline_sd"
    ) == row_multiset([("above", offset + 10, 1)])


def test_constant_series_has_null_correlation(spark):
    rows = series("A", "2021-03-01", range(31))
    assert row_multiset(
        trends.lagged_death_correlation(reports(spark, *rows))
    ) == row_multiset([("32", 0, 31, None), ("32", 1, 30, None)])


def test_outbreak_clusters_connect_only_through_high_incidence_districts_in_same_week(
    spark,
):
    weekly_cases = {"A": [100, 100], "B": [100, 99], "C": [100, 100], "D": [100, 100]}
    rows = [
        row
        for district, cases in weekly_cases.items()
        for row in series(district, "2021-03-01", cases, step=7)
    ]
    register_df = table(
        spark, REGISTER_SCHEMA, [(district, "32", 100_000) for district in weekly_cases]
    )
    borders_df = table(
        spark,
        BORDERS_SCHEMA,
        [("B", "A"), ("B", "C"), ("D", "C"), ("A", "A"), ("A", None)],
    )
    clusters_df = outbreaks.find_outbreak_clusters(
        outbreaks.get_high_incidence_weeks(reports(spark, *rows), register_df),
        borders_df,
    )
    members_df = clusters_df.select(
        day("week_start"), "district_id", "cluster_id", "cluster_size"
    )
    assert row_multiset(members_df) == row_multiset(
        [
            *((1, district, "A", 4) for district in weekly_cases),
            (8, "A", "A", 1),
            (8, "C", "C", 2),
            (8, "D", "C", 2),
        ]
    )


def test_site_sketch_stays_small_and_accurate_at_high_cardinality(spark, store):
    df = spark.range(400_000).selectExpr(
        "concat('2021-0', 1 + id % 3, '-01') AS tanggal",
        "'32' AS kode_prov",
        "string(id DIV 2) AS site_code",
    )
    sketches.store_site_sketches(df, store)
    sketches_df = store.read(sketches.SITE_SKETCHES_TABLE)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17_000
    overall = (
        sketches.estimate_distinct_sites(store)
        .filter("period = 'all' AND province_id IS NULL")
        .first()
    )
    assert overall.sites == pytest.approx(200_000, rel=0.03)
