"""Test reports against hand-calculated values, independently of their reference SQL."""

from datetime import date, datetime

import pytest

from starmart.analytics import trends
from starmart.changes.over_time import monthly_vintages
from starmart.feed.monitors import diff_snapshots
from starmart.quality.validation import find_province_discrepancies
from tests.support import (
    REGISTER_SCHEMA,
    row_multiset,
    make_response_body,
    report,
    reports,
    response,
    responses,
    series,
    table,
)


def test_running_totals_reset_yearly_and_carry_forward_over_null_days(spark):
    days = [
        ("2020-12-30", None),
        ("2020-12-31", 5),
        ("2021-01-01", None),
        ("2021-01-04", -2),
    ]
    result_df = trends.province_running_totals(
        reports(spark, *(report(d, base=n) for d, n in days))
    )
    rows = result_df.filter("case_id = 1").orderBy("report_date").collect()
    assert [(row.total, row.year_to_date, row.cumulative) for row in rows] == [
        (None, None, None),
        (5, 5, 5),
        (None, None, 5),
        (-2, -2, 3),
    ]


def test_rolling_week_uses_calendar_days_and_averages_non_null_counts(spark):
    result_df = trends.seven_day_totals(
        reports(spark, *series("A", "2021-03-01", [2, None, 8, 32], 3))
    )
    assert row_multiset(
        result_df, "report_date", "cases_7d", "deaths_7d", "days_7d", "mean_cases_7d"
    ) == row_multiset(
        [
            (date(2021, 3, 1), 2, 4, 1, 2),
            (date(2021, 3, 4), 2, 8, 1, 2),
            (date(2021, 3, 7), 10, 12, 2, 5),
            (date(2021, 3, 10), 40, 12, 2, 20),
        ]
    )


def test_monthly_change_is_null_when_comparison_month_is_missing(spark):
    totals = {"2020-03": 10, "2020-04": 0, "2021-03": 15, "2021-04": 3}
    reports_df = reports(
        spark, *(report(f"{month}-15", base=n) for month, n in totals.items())
    )
    result_df = (
        trends.monthly_changes(reports_df)
        .filter("case_id = 1")
        .drop("district_id", "case_id")
    )
    assert row_multiset(result_df) == row_multiset(
        [
            ("2020-03", 10, None, None, None, None),
            ("2020-04", 0, 10, None, -1, None),
            ("2021-03", 15, None, 10, None, 0.5),
            ("2021-04", 3, 15, 0, -0.8, None),
        ]
    )


def test_growth_factor_is_two_for_daily_doubling_and_requires_seven_days(spark):
    doubling_counts = [3 * 2**day - 1 for day in range(2, 9)]
    rows = [
        *series("A", "2021-03-03", doubling_counts),
        *series("B", "2021-03-03", doubling_counts[:6]),
    ]
    (result,) = trends.monthly_growth(reports(spark, *rows)).collect()
    assert tuple(result) == ("A", "2021-03", 7, pytest.approx(3), pytest.approx(2))


def test_vintage_includes_entire_cutoff_day(spark):
    arrival_dates = {1: (3, 31), 2: (4, 7), 4: (4, 8), 8: (4, 30), 16: (5, 1)}
    rows = [
        report(base=n, received_at=datetime(2021, *day, 23, 59))
        for n, day in arrival_dates.items()
    ]
    result_df = monthly_vintages(reports(spark, *rows, report(base=32))).filter(
        "case_id = 1"
    )
    assert row_multiset(result_df) == row_multiset([("32", "2021-03", 1, 1, 3, 15, 63)])


def test_reconciliation_assigns_district_total_to_registered_province(spark):
    base_counts = {"agrees": 1, "moved": 2, "unlisted": 4}
    reports_df = reports(
        spark, *(report(kode_kab=code, base=n) for code, n in base_counts.items())
    )
    register_df = table(spark, REGISTER_SCHEMA, [("agrees", "32"), ("moved", "33")])
    result_df = (
        find_province_discrepancies(reports_df, register_df)
        .filter("case_id = 1")
        .drop("month", "case_id")
    )
    assert row_multiset(result_df) == row_multiset(
        [("32", 7, 1, 6), ("33", 0, 2, -2), (None, 0, 4, -4)]
    )


def test_snapshot_is_compared_with_previous_valid_snapshot(spark):
    def make_snapshot(**base_counts: int) -> str:
        return make_response_body(
            *(
                report(kode_kab=district, base=base)
                for district, base in base_counts.items()
            )
        )

    bodies = [
        make_snapshot(same=1, changed=2, gone=3),
        "<html>",
        make_snapshot(same=1, changed=5, new=7),
    ]
    responses_df = responses(spark, *map(response, range(3), bodies))
    result_df = diff_snapshots(responses_df).filter("case_id = 1")
    assert row_multiset(result_df.drop("date", "case_id")) == row_multiset(
        [
            (2, "changed", "restated", 2, 5),
            (2, "gone", "removed", 3, None),
            (2, "new", "added", None, 7),
        ]
    )
