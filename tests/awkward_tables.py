"""Small synthetic input tables consisting mostly of edge cases."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.schema import (
    API_RESPONSES,
    CASE_REPORTS,
    MEASURES,
    REPORT_REVISIONS,
    STAGING,
    STANDARD_COLUMNS,
)

PROVINCES = ["32", "32", "32", "33", "32 ", "32.0", "", None]
DISTRICTS = [
    "3201",
    "3202",
    "3203",
    "03201",
    "3301",
    "3302",
    "é1",
    "3201 ",
    "",
    "9999",
    None,
]
NAMES = [
    "Kab. Mawar",
    "KAB. MAWAR",
    "Kab. Mawar ",
    " Kab. Mawar",
    "Kab. M\u00e1war",
    "Kab. Ma\u0301war",
    "Kab. Mwar",
    "Kota Melati",
    "Kota Melatih",
    'Kota "Melati", lama\nbaru',
    "\U0001f33a",
    "",
    None,
]
_FACT_VALUES = (
    ["district_yearly", "province_daily"],
    [1, 2, 3, 1 << 40, None],
    DISTRICTS,
    [1, 2, 99, None],
    ["2020", "2021", None],
    [0.0, 3.0, float("nan"), None],
)
EDGE_CASE_DATES = [
    "2021-02-30",
    "2021-03",
    "2021",
    "2021-3-5",
    " 2021-01-05",
    "2021-01-05T10:00:00",
    "2021-01-05 00:00:00",
    "2021-01-051",
    "2021/01/05",
    "20210105",
    "05/01/2021",
    "05-01-2021",
    "31/02/2021",
    "2020-02-29",
    "2020-01-05",
    "1970-01-01",
    "2201-12-14",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "0000-00-00",
    "n/a",
    "",
    None,
]
# Synthetic examples of malformed response bodies that a broken feed might return.
BAD_BODIES = [
    None,
    "",
    "<html>closed</html>",
    "null",
    "[]",
    '{"data":null}',
    '{"data":{"content":[]}}',
    '{"data":{"content":"pending"}}',
    '{"data":{"content":[1]}}',
    '{"data":{"content":[{},null]}}',
    '{"data":{"content":{"tanggal":"2021-01-05"}}}',
    '{"Data":{"content":[{}]}}',
    '{"data":{"content":[{"tanggal":"2021-01-05"}]}} trailing',
    '{"data":{"content":[{"tanggal":"2021-01-05"},{"tang',
]

SCHEMAS = {
    "case_reports": to_arrow_schema(CASE_REPORTS),
    "api_responses": to_arrow_schema(API_RESPONSES),
    "report_revisions": to_arrow_schema(REPORT_REVISIONS),
    "district_register": pa.schema(
        {
            "kode_kab": "string",
            "kode_prov": "string",
            "population": "int64",
            "merged_into": "string",
        }
    ),
    "district_borders": pa.schema({"kode_kab": "string", "neighbour_kab": "string"}),
    "measure_catalog": pa.schema(
        {"id": "int64", "status_name": "string", "status_detail": "string"}
    ),
    "office_staging": to_arrow_schema(STAGING).insert(0, pa.field("mart_id", "int64")),
    "office_dimensions": pa.schema(
        {
            "mart_id": "int64",
            "dimension": "string",
            "area_id": "string",
            "case_id": "int32",
        }
    ),
    "office_facts": pa.schema(
        {
            "mart_id": "int64",
            "fact": "string",
            "id": "int64",
            "area_id": "string",
            "case_id": "int32",
            "period": "string",
            "total": "double",
        }
    ),
    "lineitem": pa.schema(
        {
            "l_suppkey": "int64",
            "l_shipdate": "timestamp[us]",
            **dict.fromkeys(
                ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], "double"
            ),
        }
    ),
}


def write_tables(folder: Path, **tables: list[dict | tuple]) -> None:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [
            r if isinstance(r, dict) else dict(zip(schema.names, r))
            for r in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def _count(rng: random.Random) -> int | None:
    base = rng.randrange(12)
    return rng.choices(
        [base, 0, None, -base, base * 40, 1 << 33], [70, 8, 12, 6, 4, 0.2]
    )[0]


def _random_report(rng: random.Random) -> dict:
    day = date(2020, 12, 10) + timedelta(days=rng.randrange(60))
    received_at = datetime(day.year, day.month, day.day) + timedelta(
        hours=rng.choice([-30, 0, 20, 20, 24, 200, 900]),
        microseconds=rng.choice([0, -1, 1]),
    )
    count_cols = [*MEASURES, "confirmation_new", "confirmation_cumulative"]
    is_blank = rng.random() < 0.05
    return {
        "tanggal": rng.choice(EDGE_CASE_DATES) if rng.random() < 0.15 else str(day),
        "kode_prov": rng.choice(PROVINCES),
        "nama_prov": rng.choice(["Prov A", "PROV A", "", None]),
        "kode_kab": rng.choice(DISTRICTS),
        "nama_kab": _misspell(rng, rng.choice(NAMES)),
        **{name: None if is_blank else _count(rng) for name in count_cols},
        "site_code": rng.choice([*(f"S{number}" for number in range(12)), "", None]),
        "received_at": received_at if rng.random() < 0.9 else None,
        "note": rng.choice([None, None, "", "two\nlines"]),
    }


def _misspell(rng: random.Random, name: str | None) -> str | None:
    while name and rng.random() < 0.15:
        index = rng.randrange(len(name))
        name = name[:index] + rng.choice(["", "x", "xy"]) + name[index + 1 :]
    return name


def _random_response(rng: random.Random, response_id: int) -> dict:
    run_date = rng.choice([date(2021, 3, 12), date(2021, 3, 13), date(2021, 3, 20)])
    # Some fetch timestamps tie, and some fall in the DST gap of the test session's time zone.
    fetched_at = datetime(run_date.year, run_date.month, run_date.day, 23) + timedelta(
        minutes=rng.choice([0, 0, 5, 14, 59, 200, 1500])
    )
    records = [_random_record(rng, run_date) for _ in range(rng.randrange(1, 9))]
    payload = {"data": {"content": records + records[:1]}, "message": "ok"}
    valid_body = json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return {
        "response_id": response_id,
        "url": rng.choice(
            [
                "https://A.example/1",
                "https://a.example?x=/",
                "http://b.example",
                "no-scheme",
                "x://",
            ]
        ),
        "run_date": run_date,
        "attempt": rng.randrange(1, 4),
        "fetched_at": fetched_at,
        "status_code": rng.choice([200] * 8 + [206, 500, None]),
        "body": rng.choice(BAD_BODIES) if rng.random() < 0.4 else valid_body,
    }


def _random_record(rng: random.Random, run_date: date) -> dict:
    report = _random_report(rng)
    record = {name: report[name] for name in STANDARD_COLUMNS if rng.random() < 0.95}
    record["tanggal"] = rng.choice(["2021-01-05", "2020-12-31", report["tanggal"]])
    record["kode_kab"] = rng.choice(["3201", 3201, 3201.5, report["kode_kab"]])
    record[rng.choice(MEASURES)] = rng.choice(
        ["5", 5.0, "-5", 1.5, "", " 5", True, [1], 1 << 63]
    )
    extra_fields = {
        "meta": rng.choice([{"src": {"id": 1}, "share": 0.5}, {"share": 1}, {}, None]),
        "form": {"version": 2 if run_date.day < 20 else "2b"},
        "tags": rng.choice([[], ["a", {"b": 1}]]),
        "flag": run_date.day == 12 or None,
        "deep": {"a": {"b": {"c": {"d": {"e": -1}}}}},
    }
    record |= {key: value for key, value in extra_fields.items() if rng.random() < 0.3}
    return dict(rng.sample(list(record.items()), len(record)))


def _random_revisions(rng: random.Random, reports: list[dict]) -> list[dict]:
    rows = []
    for revision_id in rng.sample(range(1000), 300):
        target_report = rng.choice(
            reports[:200] + [_random_report(rng) for _ in range(20)]
        )
        rows.append(
            {
                **_random_report(rng),
                "site_code": target_report["site_code"],
                "tanggal": target_report["tanggal"],
                "revision_id": revision_id,
                "issued_at": datetime(2021, 3, 1) + timedelta(days=rng.randrange(3)),
                "change_type": rng.choice(
                    ["upsert", "upsert", "delete", "delete", "Upsert", None]
                ),
            }
        )
    return rows + rng.choices(rows, k=30)
