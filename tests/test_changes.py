from functools import partial

import pytest

from starmart.changes import curation, fact_merge, feed_merge
from starmart.changes.revisions import (
    IGNORED_TABLE,
    REPORTS_TABLE,
    merge_revisions,
    store_reports,
)
from starmart.errors import AuditError
from starmart.operators.sieve import sift
from starmart.schema import STANDARD_COLUMNS
from tests.support import (
    REGISTER_SCHEMA,
    row_multiset,
    make_response_body,
    list_data_files,
    report,
    reports,
    response,
    responses,
    make_revision,
    revisions,
    table,
)

STAGED_REPORTS = [
    report("2021-01-01", "A", 1, site_code="S1", note="untouched"),
    report("2021-02-01", "A", 2, site_code="S1"),
    report("2021-02-01", "A", 4, site_code="S1"),
    report("2021-02-01", "A", 8, site_code=None),
    report("2021-03-01", "Z", 16, site_code="S2"),
]
REVISION_LOG = [
    make_revision(1, "delete", "S1", tanggal="2021-02-01", base=None),
    make_revision(2, "upsert", "S1", tanggal="2021-02-01", kode_kab="A", base=32),
    make_revision(3, "delete", "S2", tanggal="2021-03-01", base=None),
    make_revision(4, "upsert", None, tanggal="2021-02-01"),
    make_revision(5, "patch", "S1", tanggal="2021-01-01"),
]


def test_merge_revisions_is_idempotent_and_changes_only_affected_rows_and_partitions(
    spark, store
):
    store_reports(reports(spark, *STAGED_REPORTS), store)
    january_files = list_data_files(store.path(REPORTS_TABLE))["month=2021-01"]
    for _ in range(2):
        merge_revisions(
            revisions(spark, *reversed(REVISION_LOG), REVISION_LOG[1]), store
        )
        stored_df = store.read(REPORTS_TABLE)
        assert row_multiset(
            stored_df, "closecontact_dikarantina", "revision_id", "note"
        ) == row_multiset([(1, None, "untouched"), (32, 2, None), (8, None, None)])
        assert row_multiset(
            store.read(IGNORED_TABLE), "revision_id", "problem"
        ) == row_multiset([(4, "no_report_key"), (5, "unknown_change_type")])
    assert list_data_files(store.path(REPORTS_TABLE))["month=2021-01"] == january_files


def test_merged_reports_and_quarantine_are_independent_of_log_order(spark, store):
    def make_change(
        revision_id: int, change_type: str | None, site_code: str, month: int
    ) -> dict:
        return make_revision(
            revision_id,
            change_type,
            site_code,
            tanggal=f"2021-0{month}-01",
            base=100 * revision_id,
        )

    older_log = [
        make_change(1, "upsert", "S1", 2),
        make_change(2, "upsert", "S2", 3),
        make_change(3, None, "S1", 1),
    ]
    newer_log = [
        make_change(9, "upsert", "S1", 2),
        make_change(8, "delete", "S2", 3),
        make_change(7, None, "S1", 1),
    ]
    for logs in ((older_log, newer_log), (newer_log, older_log)):
        store_reports(reports(spark, *STAGED_REPORTS), store)
        for log in logs:
            merge_revisions(revisions(spark, *log), store)
        stored_df = store.read(REPORTS_TABLE)
        assert row_multiset(stored_df, "closecontact_dikarantina") == row_multiset(
            [(1,), (8,), (900,)]
        )
        assert row_multiset(store.read(IGNORED_TABLE), "revision_id") == row_multiset(
            [(3,), (7,)]
        )


def test_curation_assigns_one_outcome_per_row_and_reconciles_each_stage(
    spark, store, mart
):
    invalid_reports = [report("junk", "A", 64), report("2021-02-09", "unlisted", 128)]
    staged_df = reports(spark, *STAGED_REPORTS, STAGED_REPORTS[2], *invalid_reports)
    register_df = table(spark, REGISTER_SCHEMA, [("A",)])
    for _ in range(2):
        reconciliation_df = curation.curate_mart(
            staged_df, revisions(spark, *REVISION_LOG), register_df, store, mart
        )
    assert row_multiset(
        reconciliation_df.filter("case_id = 1").drop("province_id", "case_id")
    ) == row_multiset(
        [
            ("2021-01", 1, 0, 0, 0, 1),
            ("2021-02", 146, -6, 28, -128, 40),
            ("2021-03", 16, 0, -16, 0, 0),
            (None, 64, 0, 0, -64, 0),
        ]
    )
    outcome_counts_df = store.read(curation.OUTCOMES_TABLE).groupBy("outcome").count()
    assert dict(outcome_counts_df.collect()) == {
        "curated": 3,
        "repeated": 2,
        "revised": 2,
        "no_month": 1,
        "unknown_district": 1,
    }
    assert row_multiset(store.read(IGNORED_TABLE), "revision_id") == row_multiset(
        [(4,), (5,)]
    )
    mart.replace("province_monthly", mart.read("province_monthly").filter("id > 1"))
    with pytest.raises(AuditError, match="in 1 totals"):
        curation.check_against_fact(reconciliation_df, mart)


def test_curation_preserves_edge_case_rows_when_prefilter_is_saturated(
    spark, store, mart, monkeypatch
):
    monkeypatch.setattr(curation, "sift", partial(sift, words=1))
    undated_report = report(None, "A", 64, site_code="S1")
    staged_df = reports(
        spark,
        *STAGED_REPORTS[:4],
        STAGED_REPORTS[3],
        undated_report,
        undated_report,
        {},
    )
    revisions_df = revisions(
        spark,
        *REVISION_LOG,
        *REVISION_LOG,
        *(make_revision(n, "delete", str(n)) for n in range(10, 400)),
    )
    # A duplicate district key in the register doubles that district's rows.
    register_df = table(spark, REGISTER_SCHEMA, [("A",), ("A",), (None,)])
    reconciliation_df = curation.curate_mart(
        staged_df, revisions_df, register_df, store, mart
    )
    assert row_multiset(
        reconciliation_df.filter("case_id = 1").drop("case_id")
    ) == row_multiset(
        [
            ("32", "2021-01", 2, 0, 0, 0, 2),
            ("32", "2021-02", 44, -4, 56, 0, 96),
            ("32", None, 256, 0, 0, -256, 0),
            (None, None, 0, 0, 0, 0, 0),
        ]
    )
    assert curation.curate_mart(
        reports(spark), revisions(spark), register_df, store, mart
    ).isEmpty()
    outcomes_df = store.read(curation.OUTCOMES_TABLE)
    assert outcomes_df.columns == [
        "site_code",
        *STANDARD_COLUMNS,
        "revision_id",
        "outcome",
    ]
    assert outcomes_df.isEmpty()


def test_curation_preserves_previous_outcomes_when_deduplication_fails(
    spark, store, mart, monkeypatch
):
    def raise_interrupted(_):
        raise InterruptedError

    store.replace(curation.OUTCOMES_TABLE, spark.range(1))
    monkeypatch.setattr(curation, "mark_repeats", raise_interrupted)
    input_dfs = (
        reports(spark, *STAGED_REPORTS),
        revisions(spark, *REVISION_LOG),
        table(spark, REGISTER_SCHEMA, [("A",)]),
    )
    with pytest.raises(InterruptedError):
        curation.curate_mart(*input_dfs, store, mart)
    assert row_multiset(store.read(curation.OUTCOMES_TABLE)) == row_multiset([(0,)])


def test_fact_ids_are_stable_across_merges_and_never_reused(spark, mart):
    staged_df = reports(spark, *STAGED_REPORTS)

    def read_fact_by_key() -> dict:
        rows = mart.read("district_monthly").collect()
        return {(r.district_id, r.month, r.case_id): (r.id, r.total) for r in rows}

    def merge_and_count_changes(*log: dict) -> dict:
        changes_df = fact_merge.merge_into_fact(staged_df, revisions(spark, *log), mart)
        return dict(changes_df.groupBy("change").count().collect())

    fact_merge.store_fact(staged_df, mart)
    initial_fact = read_fact_by_key()
    january_files = list_data_files(mart.path("district_monthly"))["month=2021-01"]

    assert merge_and_count_changes(*REVISION_LOG) == {"updated": 11, "deleted": 11}
    revised_fact = read_fact_by_key()
    assert revised_fact["A", "2021-02", 1] == (initial_fact["A", "2021-02", 1][0], 40)
    assert merge_and_count_changes(*REVISION_LOG) == {}
    assert read_fact_by_key() == revised_fact

    move_to_b = make_revision(
        6, "upsert", "S1", tanggal="2021-02-01", kode_kab="B", base=None
    )
    assert merge_and_count_changes(*REVISION_LOG, move_to_b) == {
        "updated": 11,
        "inserted": 11,
    }
    inserted_rows = {
        value for key, value in read_fact_by_key().items() if key[0] == "B"
    }
    assert inserted_rows == {(len(initial_fact) + n, None) for n in range(1, 12)}

    move_back_to_a = make_revision(
        7, "upsert", "S1", tanggal="2021-02-01", kode_kab="A", base=32
    )
    assert merge_and_count_changes(*REVISION_LOG, move_to_b, move_back_to_a) == {
        "updated": 11,
        "deleted": 11,
    }
    assert read_fact_by_key() == revised_fact
    assert (
        list_data_files(mart.path("district_monthly"))["month=2021-01"] == january_files
    )


def test_merge_feed_replaces_matching_district_days_and_rewrites_only_their_partitions(
    spark, store
):
    feed_merge.store_history(
        reports(spark, *STAGED_REPORTS, report("2021-02-02", "A", 64)), store
    )
    files_before = list_data_files(store.path(feed_merge.HISTORY_TABLE))
    restated_report = report("2021-02-01", "A", 100)
    responses_df = responses(
        spark,
        response(
            1,
            make_response_body(
                restated_report, restated_report, report("2021-01-01", None, 200)
            ),
        ),
    )
    for _ in range(2):
        feed_merge.merge_feed(responses_df, store)
        history_df = store.read(feed_merge.HISTORY_TABLE)
        assert row_multiset(
            history_df, "closecontact_dikarantina", "from_feed"
        ) == row_multiset(
            [(1, False), (16, False), (64, False), (100, True), (100, True)]
        )
        assert row_multiset(
            store.read(feed_merge.SKIPPED_TABLE), "closecontact_dikarantina"
        ) == row_multiset([(200,)])
    files_after = list_data_files(store.path(feed_merge.HISTORY_TABLE))
    assert [
        month for month in files_after if files_after[month] != files_before[month]
    ] == ["month=2021-02"]
