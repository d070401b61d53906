from datetime import date

import pytest
from pyspark.sql.functions import assert_true, col

from starmart.catalog import STATUS_CATALOG, status_catalog
from starmart.plans import export, model
from starmart.plans.calendar import build_date_dimension
from starmart.sources.folder import FolderStore
from tests.support import (
    row_multiset,
    list_data_files,
    report,
    reports,
    responses,
    table,
)

SECOND_PROVINCE = {"kode_prov": "33", "nama_prov": "Prov B", "nama_kab": "Kab B"}
NO_AREA = dict.fromkeys(SECOND_PROVINCE)

# Base values are powers of two, so each total identifies the reports that contributed to it.
WORKED_EXAMPLE = [
    report("2020-12-30", "3201", 1),
    report("2020-12-31", "3201", 2),
    report("2020-12-31", "3202", 4),
    report("2021-01-01", "3201", 8),
    report("2021-01-01", "3201", 8),
    report("2021-02-01", "3202", 32, nama_kab="Kab A Baru"),
    report("2021-01-15", "3301", 64, **SECOND_PROVINCE),
    report("2021-02-15", "3301", None, **SECOND_PROVINCE),
    report("not-a-date", "3301", 128, **SECOND_PROVINCE),
    report("2021-01-15", None, -256, **NO_AREA),
]
BASE_TOTALS = {
    "province_daily": {
        "32": {"2020-12-30": 1, "2020-12-31": 6, "2021-01-01": 16, "2021-02-01": 32},
        "33": {"2021-01-15": 64, "2021-02-15": None, "not-a-date": 128},
        None: {"2021-01-15": -256},
    },
    "province_monthly": {
        "32": {"2020-12": 7, "2021-01": 16, "2021-02": 32},
        "33": {"2021-01": 64, "2021-02": None, None: 128},
        None: {"2021-01": -256},
    },
    "province_yearly": {
        "32": {"2020": 7, "2021": 48},
        "33": {"2021": 64, None: 128},
        None: {"2021": -256},
    },
    "district_monthly": {
        "3201": {"2020-12": 3, "2021-01": 16},
        "3202": {"2020-12": 4, "2021-02": 32},
        "3301": {"2021-01": 64, "2021-02": None, None: 128},
        None: {"2021-01": -256},
    },
    "district_yearly": {
        "3201": {"2020": 3, "2021": 16},
        "3202": {"2020": 4, "2021": 32},
        "3301": {"2021": 64, None: 128},
        None: {"2021": -256},
    },
}


def assert_fact_matches_expected(mart, fact: model.Fact) -> None:
    expected_in_id_order = [
        (area, case_id, period, None if base is None else base * case_id)
        for case_id in range(1, 12)
        for area, totals_by_period in BASE_TOTALS[fact.table].items()
        for period, base in totals_by_period.items()
    ]
    fact_df = mart.read(fact.table)
    assert fact_df.schema.simpleString() == fact.schema.simpleString()
    assert row_multiset(fact_df) == row_multiset(
        (n, *row) for n, row in enumerate(expected_in_id_order, start=1)
    )


def assert_mart_matches_expected(mart) -> None:
    assert [mart.read(name).count() for name in model.DIMENSION_TABLES] == [3, 5, 11]
    for fact in model.FACTS:
        assert_fact_matches_expected(mart, fact)


class FlakyStore(FolderStore):
    """A store that fails mid-write on the first ``failures`` attempts to replace a given table."""

    def __init__(self, store: FolderStore, table_name: str, failures: int):
        super().__init__(store.spark, store.root)
        self.flaky_table = table_name
        self.failures = failures
        self.attempts = 0

    def replace(self, table_name, df, partition_by=None):
        if table_name == self.flaky_table:
            self.attempts += 1
            if self.attempts <= self.failures:
                df = df.filter(assert_true(col("id") < 5).isNull())
        super().replace(table_name, df, partition_by)


def test_loading_yearly_fact_leaves_monthly_fact_unchanged(spark, mart):
    staged_df = reports(spark, *WORKED_EXAMPLE)
    model.DISTRICT_MONTHLY.load(staged_df, STATUS_CATALOG, mart)
    monthly_files = mart.read("district_monthly").inputFiles()
    for _ in range(2):
        model.DISTRICT_YEARLY.load(staged_df, STATUS_CATALOG, mart)
    assert_fact_matches_expected(mart, model.DISTRICT_YEARLY)
    assert_fact_matches_expected(mart, model.DISTRICT_MONTHLY)
    assert mart.read("district_monthly").inputFiles() == monthly_files


def test_alternate_date_formats_are_parsed_only_when_specified(spark):
    staged_df = reports(spark, report("2020/08/05"), report("2020-08-06 10:00", base=2))
    for date_formats, expected in [
        ((), [("2020-08", 2), (None, 1)]),
        (["yyyy/MM/dd"], [("2020-08", 3)]),
    ]:
        fact_df = model.DISTRICT_MONTHLY.build(staged_df, STATUS_CATALOG, date_formats)
        assert row_multiset(
            fact_df.filter("case_id = 1"), "month", "total"
        ) == row_multiset(expected)


def test_date_dimension_has_one_row_per_distinct_date_string(spark):
    date_strings = ["2021-01-03", "2021-01-03", "03/01/2021", "2021-02-30", None]
    sunday_attrs = (
        date(2021, 1, 3),
        7,
        date(2020, 12, 28),
        "2020-W53",
        "2021-01",
        "2021-Q1",
        "2021",
    )
    null_attrs = (None,) * len(sunday_attrs)
    assert row_multiset(
        build_date_dimension(reports(spark, *map(report, date_strings)))
    ) == row_multiset(
        [
            ("2021-01-03", *sunday_attrs),
            ("03/01/2021", *sunday_attrs),
            ("2021-02-30", *null_attrs),
            (None, *null_attrs),
        ]
    )


def test_export_partitions_by_year_and_overwrites_previous_export(spark, tmp_path):
    (tmp_path / "readme.txt").write_text("someone else's file")
    export.export_district_months(reports(spark, report("1999-01-01")), str(tmp_path))
    export.export_district_months(reports(spark, *WORKED_EXAMPLE), str(tmp_path))

    export_dir = tmp_path / export.EXPORT_NAME
    assert set(list_data_files(export_dir)) == {
        "year=2020",
        "year=2021",
        "year=unknown",
    }
    assert (
        next(export_dir.glob("*/part-*"))
        .read_text()
        .startswith("district_id,month,district_name,")
    )
    assert export.read_district_months(spark, str(tmp_path)).count() == 8
    assert (tmp_path / "readme.txt").exists()
