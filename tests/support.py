"""Helpers for building test DataFrames and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.schema import API_RESPONSES, CASE_REPORTS, MEASURES, REPORT_REVISIONS

REGISTER_SCHEMA = (
    "kode_kab string, kode_prov string, population bigint, merged_into string"
)
BORDERS_SCHEMA = "kode_kab string, neighbour_kab string"
CATALOG_SCHEMA = "id bigint, status_name string, status_detail string"

FIRST_RUN_DATE = date(2022, 1, 3)


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def report(tanggal="2021-03-01", kode_kab="3201", base=1, **other) -> dict:
    """Build a synthetic report where the measure with case ID ``k`` equals ``base * k``."""
    counts = {
        m: None if base is None else base * k for k, m in enumerate(MEASURES, start=1)
    }
    location = {
        "kode_prov": "32",
        "nama_prov": "Prov A",
        "kode_kab": kode_kab,
        "nama_kab": "Kab A",
    }
    return {"tanggal": tanggal, **location, **counts, **other}


def series(
    kode_kab: str, start_date: str, cases: Iterable[int | None], step: int = 1
) -> list[dict]:
    """Build synthetic reports for a district, one per new-case count, ``step`` days apart."""
    start = date.fromisoformat(start_date)
    return [
        report(
            str(start + timedelta(days=index * step)), kode_kab, confirmation_new=count
        )
        for index, count in enumerate(cases)
    ]


def make_response_body(*records: dict) -> str:
    """Serialize the records as a JSON API response body."""
    return json.dumps({"message": "ok", "data": {"content": list(records)}})


def response(
    response_id: int, body: str | None, url="https://a.example/1", night=0, **other
) -> dict:
    """Build a synthetic API response. Within a nightly run, ``fetched_at`` increases with ID."""
    run_date = FIRST_RUN_DATE + timedelta(days=night)
    fetched_at = datetime(*run_date.timetuple()[:3], 23) + timedelta(
        seconds=response_id
    )
    metadata = {
        "run_date": run_date,
        "attempt": 1,
        "fetched_at": fetched_at,
        "status_code": 200,
    }
    return {"response_id": response_id, "url": url, **metadata, "body": body, **other}


def make_revision(
    revision_id: int, change_type: str | None, site_code: str | None, **other
) -> dict:
    """Build a synthetic revision. By default, ``issued_at`` increases with ID."""
    issued_at = datetime(2022, 1, 1) + timedelta(minutes=revision_id)
    metadata = {
        "revision_id": revision_id,
        "issued_at": issued_at,
        "change_type": change_type,
    }
    return {**metadata, "site_code": site_code, **report(**other)}


def reports(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, CASE_REPORTS, rows)


def responses(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, API_RESPONSES, rows)


def revisions(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, REPORT_REVISIONS, rows)


def row_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, ignoring order but counting duplicates."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(tuple(row) for row in rows)


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    full_plan = df._jdf.queryExecution().executedPlan().toString()
    return full_plan.split("\n+- == Initial Plan ==")[0]


def list_data_files(table_path: str | Path) -> dict[str, set[str]]:
    """Return the data file names in each partition directory of a table."""
    return {
        partition.name: {file.name for file in partition.glob("part-*")}
        for partition in Path(str(table_path).removeprefix("file:")).glob("*=*")
    }


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str | Path) -> int:
    """Assert schema and values match the SQL result, with float tolerance. Return the row count."""
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual.num_rows


def _column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in arrow_table.schema]


def _sorted_rows(arrow_table: pa.Table) -> Iterable[tuple]:
    sort_fields = sorted(
        arrow_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = arrow_table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
    return zip(*(column.to_pylist() for column in sorted_table.columns))


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        if math.isnan(ours) and math.isnan(theirs):
            return True
        both_integers = ours.is_integer() and theirs.is_integer()
        return math.isclose(
            ours, theirs, rel_tol=1e-15 if both_integers else 1e-9, abs_tol=1e-9
        )
    return ours == theirs
