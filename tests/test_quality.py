import random
from datetime import datetime

import pytest

from starmart.quality import counters, coverage
from starmart.quality.names import recover_district_codes
from starmart.quality.profile import profile_measures
from starmart.quality.repeats import DEDUPLICATED_TABLE, deduplicate
from starmart.schema import CASES
from starmart.series import daily_totals
from tests.support import (
    row_multiset,
    report,
    reports,
    make_revision,
    revisions,
    series,
)


def test_deduplicate_keeps_one_intact_row_per_key_and_all_null_key_rows(spark, store):
    early = datetime(2021, 3, 1)
    late = datetime(2021, 3, 2)
    latest = report(base=2, site_code="S1", received_at=late, note="the winner's")
    duplicates = [
        report(base=9, site_code="S1", received_at=early, note="z"),
        report(base=9, site_code="S1", received_at=None),
        report(base=None, site_code="S1", received_at=late),
        latest,
    ]
    others = [
        report(site_code="S2"),
        report(),
        report(),
        *[report(None, site_code="S1")] * 2,
    ]
    summary_df = deduplicate(reports(spark, *duplicates, latest, *others), store)
    assert row_multiset(summary_df, "site_code", "copies", "versions") == row_multiset(
        [("S1", 5, 3)]
    )
    assert row_multiset(store.read(DEDUPLICATED_TABLE)) == row_multiset(
        reports(spark, latest, *others)
    )


def test_profile_is_exact_for_counts_near_int64_max(spark):
    values = [2**63 - 1, 2**63 - 1, 2**63 - 1, 0, None]
    reports_df = reports(spark, *(report(suspect_meninggal=value) for value in values))
    profile = profile_measures(reports_df).filter("case_id = 11").first()
    assert (profile.maximum, profile.median, profile.mean) == (
        2**63 - 1,
        2.0**63,
        0.75 * 2**63,
    )


def reference_redistribution(
    cases: list[int], deficit: int = 0
) -> tuple[list[int], int]:
    adjusted = []
    for count in cases:
        adjusted.append(max(count - deficit, 0))
        deficit = max(deficit - count, 0)
    return adjusted, deficit


@pytest.mark.parametrize("keep_total", [False, True])
def test_redistribute_negative_counts_matches_reference_implementation(
    spark, keep_total
):
    rng = random.Random(5)
    cases_by_district = {
        str(n): [rng.choice([None, *range(-6, 9)]) for _ in range(12)]
        for n in range(40)
    }
    expected = []
    for district, cases in cases_by_district.items():
        counts = [count or 0 for count in cases]
        backward_pass, deficit = reference_redistribution(counts[::-1])
        adjusted, _ = reference_redistribution(
            backward_pass[::-1], deficit if keep_total else 0
        )
        assert not keep_total or sum(adjusted) == max(sum(counts), 0)
        expected += [
            (district, day, count) for day, count in enumerate(adjusted, start=1)
        ]

    rows = [
        row
        for name, cases in cases_by_district.items()
        for row in series(name, "2021-03-01", cases)
    ]
    daily_df = daily_totals(reports(spark, *rows), cases=CASES).fillna(0)
    actual = counters.redistribute_negative_counts(daily_df, keep_total).collect()
    assert row_multiset(
        (r.district_id, r.report_date.day, r.adjusted) for r in actual
    ) == row_multiset(expected)


def test_counter_reset_is_detected_only_below_half_of_previous_value(spark):
    rows = [
        report(f"2021-03-0{day}", site_code="S1", confirmation_cumulative=counter)
        for day, counter in enumerate([100, 50, 101, 50, 60], start=1)
    ]
    increments = (
        counters.counter_increments(reports(spark, *rows))
        .orderBy("report_date")
        .collect()
    )
    assert [row.increment for row in increments] == [0, -50, 51, 50, 10]
    assert [row.restarted for row in increments] == [False, False, False, True, False]


def test_negative_count_on_first_day_is_deducted_from_later_days(spark):
    daily_df = daily_totals(
        reports(spark, *series("A", "2021-03-01", [-9, 8, 20])), cases=CASES
    )
    adjusted = (
        counters.redistribute_negative_counts(daily_df).orderBy("report_date").collect()
    )
    assert [row.adjusted for row in adjusted] == [0, 0, 19]


def test_counter_increase_is_fully_distributed_over_gaps_of_any_length(spark):
    readings = {
        "1970-01-01": 0,
        "2021-03-01": 100,
        "2021-03-05": 113,
        "2021-03-07": 114,
        "2021-03-09": None,
        "2021-03-11": 201,
        "2021-04-11": 503,
        "2201-01-01": 900,
    }
    rows = (
        report(day, site_code="S1", confirmation_new=2, confirmation_cumulative=reading)
        for day, reading in readings.items()
    )
    reports_df = reports(spark, *rows)
    imputed_df = counters.cases_of_skipped_days(reports_df)
    short_gaps = [(2, 4), (3, 4), (4, 3), (8, 42), (10, 41)]
    assert row_multiset(
        imputed_df.selectExpr("datediff(report_date, '2021-02-28')", "cases")
    ) == row_multiset([*short_gaps, *((day, 10) for day in range(12, 42))])
    implausible_df = counters.implausible_reports(reports_df)
    assert row_multiset(implausible_df, "tanggal") == row_multiset(
        [("1970-01-01",), ("2201-01-01",)]
    )


def test_site_scorecard_counts_distinct_days(spark):
    reports_df = reports(
        spark,
        report("2021-03-01", site_code="S1", received_at=datetime(2021, 3, 1, 23, 59)),
        report("2021-03-01T08:00", site_code="S1", received_at=datetime(2021, 4, 1)),
        report("2021-03-02", site_code="S1", received_at=datetime(2021, 3, 5)),
        report("2021-03-03", site_code="S1"),
    )
    change_log = [
        ("upsert", "2021-03-09"),
        ("delete", "2021-03-09"),
        ("patch", "2021-03-01"),
    ]
    revision_rows = (
        make_revision(n, op, "S1", tanggal=day)
        for n, (op, day) in enumerate(change_log)
    )
    scorecard_df = coverage.build_site_scorecard(
        reports_df, revisions(spark, *revision_rows)
    )
    assert row_multiset(scorecard_df) == row_multiset(
        [("S1", "2021-03", 3, 1, 1, 1, 3)]
    )


def test_district_code_is_recovered_by_fuzzy_name_match_within_province(spark):
    with_code = [
        ("1", "Mawar"),
        ("2", "Mawat"),
        ("2", "MAWAT "),
        ("3", "Maxxr"),
        *[("4", "Melati")] * 9,
    ]
    without_code = [(None, " mawar"), ("", "Mawa"), (None, "Mawa"), (None, "Anggrek")]
    rows = [
        report(kode_kab=code, nama_kab=name) for code, name in with_code + without_code
    ]
    rows.append(report(kode_kab="5", nama_kab="Anggrek", kode_prov="33"))
    assert row_multiset(
        recover_district_codes(reports(spark, *rows)).drop("province_id")
    ) == row_multiset(
        [
            (" mawar", 1, "1", 0, 1),
            ("Mawa", 2, "2", 1, 2),
            ("Anggrek", 1, None, None, 0),
        ]
    )
