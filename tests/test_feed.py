"""Tests for validating, parsing and staging responses. The invalid payloads are synthetic."""

import json
from datetime import timedelta

import pytest
from starmart.feed import history, monitors, retention
from starmart.feed.rejects import quarantine_values
from starmart.feed.responses import RESPONSES_TABLE
from tests.support import (
    FIRST_RUN_DATE,
    row_multiset,
    make_response_body,
    list_data_files,
    report,
    response,
    responses,
)

VALID_BODY = '{"data":{"content":[{"kode_kab":"1"}]}}'
BODIES_BY_STATUS = {
    "ok": [
        VALID_BODY,
        f"\n {VALID_BODY}\t",
        '{"broken":1,"data":{"content":[{}]},"values":2}',
    ],
    "empty": ['{"data":{"content":[ ]}}'],
    "no_content": [
        "null",
        "5",
        '""',
        f"[{VALID_BODY}]",
        '{"data":{"Content":[{}]}}',
        '{"data":[{"content":[{}]}]}',
        '{"data":{"content":{}}}',
        '{"data":{"content":"[{}]"}}',
        '{"data":{"content":[{},"{}"]}}',
        '{"data":{"content":[{},""]}}',
        '{"data":{"content":[{},[]]}}',
        '{"data":{"content":[{},null]}}',
    ],
    "malformed": [
        None,
        " ",
        f"{VALID_BODY}x",
        f"{VALID_BODY}{VALID_BODY}",
        f"{VALID_BODY},{VALID_BODY}",
        f"{VALID_BODY},{VALID_BODY}]}}",
        f"{VALID_BODY}]}}",
        VALID_BODY.replace('"', "'"),
        '{"data":{"content":[{},]}}',
        '{"data":{"content":[{"a":NaN}]}}',
        '{"data":{"content":[{"kode_kab":01.5}]}}',
        '{"data":{"content":[{"a":"raw\nbreak"}]}}',
        '{"data":{"content":[{"a":"\\q"}]}}',
        *(VALID_BODY[:length] for length in range(len(VALID_BODY))),
    ],
}


def make_response_with_records(spark, *records: str):
    """Build a single-response DataFrame from raw JSON records, preserving their exact text."""
    return responses(
        spark, response(1, '{"data":{"content":[' + ",".join(records) + "]}}")
    )


def test_quarantine_preserves_raw_values(spark, store):
    json_values = [
        "1.50",
        '" 5"',
        '""',
        "false",
        '{"a":1,"a":2}',
        "1e30",
        "null",
        '"-5"',
        "5.0",
    ]
    response_df = make_response_with_records(
        spark, *(f'{{"suspect_meninggal":{value}}}' for value in json_values), "{}"
    )
    quarantined_df = quarantine_values(response_df, store).filter(
        "field = 'suspect_meninggal'"
    )
    expected_raw_values = ["1.50", " 5", "", "false", '{"a":2}', "1e30"]
    assert row_multiset(
        quarantined_df, "position", "reason", "raw_value"
    ) == row_multiset(
        [
            *(
                (n, "not_whole_number", raw)
                for n, raw in enumerate(expected_raw_values, 1)
            ),
            (10, "missing", None),
        ]
    )


def test_expiry_is_idempotent_and_retains_responses_needed_by_recent_runs(
    spark, store, monkeypatch
):
    nightly_bodies = [VALID_BODY, VALID_BODY, "<html>", "<html>", VALID_BODY]
    responses_df = responses(
        spark, *(response(n, body, night=n) for n, body in enumerate(nightly_bodies))
    )
    retention.store_archive(responses_df, store)
    files_before = list_data_files(store.path(RESPONSES_TABLE))
    original_merge = store.merge

    def merge_then_fail(name, *args, **kwargs):
        original_merge(name, *args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "merge", merge_then_fail)
        retention.expire_responses(store, nights=2)
    for _ in range(2):
        retention.expire_responses(store, nights=2)
        expected_df = responses_df.filter("response_id IN (1, 3, 4)")
        assert row_multiset(
            store.read(RESPONSES_TABLE), *responses_df.columns
        ) == row_multiset(expected_df)
        assert row_multiset(
            store.read(retention.EXPIRED_TABLE), "response_id"
        ) == row_multiset([(0,), (2,)])
    files_after = list_data_files(store.path(RESPONSES_TABLE))
    assert (
        sum(
            files_after[partition] == files_before[partition]
            for partition in files_before
        )
        == 3
    )


def test_history_load_is_idempotent_and_preserves_earlier_partitions(spark, store):
    body_with_duplicates = make_response_body(report(), report())
    records_df = history.extract_history_records(
        responses(
            spark,
            response(1, body_with_duplicates),
            response(2, body_with_duplicates, night=1),
        )
    )
    history.append_history_partition(records_df, FIRST_RUN_DATE, store)
    first_run_files = list_data_files(store.path(history.RECORD_HISTORY_TABLE))
    for input_df in (records_df, records_df.select(*reversed(records_df.columns))):
        history.append_history_partition(
            input_df, FIRST_RUN_DATE + timedelta(days=1), store
        )
    assert row_multiset(
        store.read(history.RECORD_HISTORY_TABLE), *records_df.columns
    ) == row_multiset(records_df)
    assert (
        first_run_files.items()
        <= list_data_files(store.path(history.RECORD_HISTORY_TABLE)).items()
    )


def test_schema_drift_skips_failed_runs_but_includes_runs_with_blank_records(spark):
    nightly_bodies = [
        make_response_body({"v": 1}, {"v": 1.5}),
        "<html>",
        make_response_body({"v": "1"}),
        make_response_body({}),
        make_response_body({"v": 1}),
    ]
    drift_df = monitors.detect_schema_drift(
        responses(
            spark,
            *(response(n, body, night=n) for n, body in enumerate(nightly_bodies)),
        )
    )
    actual = [((r.run_date - FIRST_RUN_DATE).days, *r[2:]) for r in drift_df.collect()]
    assert sorted(actual) == [
        (0, "number", 2, None, "first"),
        (2, "number", 0, 2, "removed"),
        (2, "string", 1, 0, "added"),
        (3, "string", 0, 1, "removed"),
        (4, "number", 1, 0, "added"),
    ]
