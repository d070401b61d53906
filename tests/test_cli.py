import json
import re

import pytest

from starmart import cli
from starmart.plans.export import read_district_months
from starmart.quality.validation import read_quarantined_reports
from starmart.sources.database import DatabaseStore
from starmart.sources.folder import FolderStore
from tests.support import (
    REGISTER_SCHEMA,
    row_multiset,
    make_response_body,
    report,
    reports,
    response,
    responses,
    make_revision,
    revisions,
    table,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test SparkSession and expands ``~`` to ``tmp_path``."""
    monkeypatch.setattr(cli, "create_session", lambda: spark)
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_pipeline_runs_end_to_end_from_fetch_to_published_mart(
    spark, tmp_path, run, capsys
):
    (tmp_path / "feed.json").write_text(
        make_response_body(report(base=1), report(base=2))
    )
    (tmp_path / "urls.txt").write_text(f"{(tmp_path / 'feed.json').as_uri()}\n\n")

    assert run("fetch --addresses ~/urls.txt --store ~/raw --run-date 2022-01-03") == 0
    assert (
        run("refresh --responses ~/raw/api_responses --staging ~/staging --mart ~/mart")
        == 0
    )
    for _ in range(2):
        assert (
            run(
                "rebuild --staging ~/staging --mart ~/mart --progress ~/runs --run-id one"
            )
            == 0
        )
    assert capsys.readouterr().out.endswith("district_yearly\nbuilt nothing\n")
    assert run("publish --mart ~/mart --to namespace:published") == 0
    assert run("audit --staging ~/staging --mart namespace:published") == 0
    assert run("export --staging ~/staging --to ~/out") == 0
    assert read_district_months(spark, str(tmp_path / "out")).count() == 1

    published_df = spark.sql(
        "SELECT year, total FROM published.province_yearly WHERE case_id = 2"
    )
    assert row_multiset(published_df) == row_multiset([("2021", 6)])

    spark.sql("TRUNCATE TABLE published.province_yearly")
    assert run("audit --staging ~/staging --mart namespace:published") == 1
    assert "province_yearly breaks staged_totals 11 times" in capsys.readouterr().err


def test_nightly_run_preserves_last_good_mart_when_feed_is_malformed(
    spark, tmp_path, run
):
    feed_path = tmp_path / "feed.json"
    (tmp_path / "urls").write_text(feed_path.as_uri())
    for body in (make_response_body(report(base=3)), "<html>"):
        feed_path.write_text(body)
        assert (
            run(
                "nightly --addresses ~/urls --store ~/raw --staging ~/stage --mart ~/mart"
            )
            == 0
        )
        yearly_df = FolderStore(spark, tmp_path / "mart").read("province_yearly")
        assert row_multiset(yearly_df.filter("case_id = 1"), "total") == row_multiset(
            [(3,)]
        )
    assert run("expire --store ~/raw --nights 7") == 0


def test_reports_can_be_validated_and_revised_incrementally(spark, tmp_path, run):
    input_dfs = {
        "reports": reports(
            spark, report(site_code="S1"), report("junk", site_code="S2")
        ),
        "register": table(spark, REGISTER_SCHEMA, [("3201", "32")]),
        "first": revisions(spark, make_revision(1, "delete", "S1")),
        "second": revisions(spark, make_revision(2, "upsert", "S3")),
    }
    for name, df in input_dfs.items():
        df.write.parquet(str(tmp_path / name))
    store = FolderStore(spark, tmp_path / "store")

    assert (
        run("validate --reports ~/reports --register ~/register --store ~/store") == 0
    )
    assert row_multiset(
        read_quarantined_reports(store), "site_code", "reasons"
    ) == row_multiset([("S2", "bad_date")])
    for log_name in ("first", "second"):
        assert (
            run(f"revise --reports ~/reports --revisions ~/{log_name} --store ~/store")
            == 0
        )
    assert row_multiset(store.read("reports"), "site_code") == row_multiset(
        [("S2",), ("S3",)]
    )
    input_args = "--reports ~/reports --revisions ~/second --register ~/register"
    assert run(f"curate {input_args} --store ~/curated --mart ~/mart") == 0


def test_unusable_feed_exits_nonzero_with_error_message(spark, tmp_path, run, capsys):
    responses(spark, response(2, "<html>")).write.parquet(str(tmp_path / "raw"))
    assert run("refresh --responses ~/raw --staging ~/stage --mart ~/mart") == 1
    assert "no response is usable: {'malformed': 1}" in capsys.readouterr().err


@pytest.mark.parametrize("location", ["~/nowhere", "namespace:nowhere"])
def test_nonexistent_location_exits_nonzero_with_error_message(run, capsys, location):
    assert run(f"audit --staging {location} --mart ~/mart") == 1
    assert "nowhere" in capsys.readouterr().err


def test_streaming_job_processes_available_data_and_stops(spark, tmp_path, run):
    reports(spark, report()).write.parquet(str(tmp_path / "landing" / "first"))
    assert run("stream dim_district --landing ~/landing --store ~/live") == 0
    assert spark.read.parquet(str(tmp_path / "live" / "dim_district")).count() == 1
    assert run("stream incidence_alerts --landing ~/landing --store ~/live") == 1


def test_database_store_loads_options_from_file_and_omits_password_from_repr(
    spark, tmp_path
):
    # Dummy credentials, used only in this test.
    options = {
        "url": "jdbc:postgresql://db.example/mart",
        "user": "loader",
        "password": "made-up",
    }
    (tmp_path / "database.json").write_text(json.dumps(options))
    store = cli.open_store(spark, f"database:{tmp_path / 'database.json'}")
    assert isinstance(store, DatabaseStore) and "made-up" not in repr(store)
