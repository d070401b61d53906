"""Column names and explicit schemas of the input tables.

The feed's field names are Indonesian: ``tanggal`` date, ``kode`` code, ``nama`` name, ``prov``
province, ``kab`` district, ``dikarantina`` quarantined, ``diisolasi`` isolated, ``sembuh``
recovered, ``meninggal`` died.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AREA_COLUMNS = ("kode_prov", "nama_prov", "kode_kab", "nama_kab")
TEXT_COLUMNS = ("tanggal", *AREA_COLUMNS)

# The feed's count fields that the mart aggregates, ordered by case id (1 to 11).
MEASURES = (
    "closecontact_dikarantina",
    "closecontact_discarded",
    "closecontact_meninggal",
    "confirmation_meninggal",
    "confirmation_sembuh",
    "probable_diisolasi",
    "probable_discarded",
    "probable_meninggal",
    "suspect_diisolasi",
    "suspect_discarded",
    "suspect_meninggal",
)

STANDARD_COLUMNS = TEXT_COLUMNS + MEASURES

CASES = "confirmation_new"
DEATHS = "confirmation_meninggal"
RECOVERED = "confirmation_sembuh"

# Natural key: a site files one report per day. Resent reports and revisions share this key.
REPORT_KEY = ("site_code", "tanggal")


def fields(data_type: DataType, *names: str) -> list[StructField]:
    """Build a nullable field of the given type for each name."""
    return [StructField(name, data_type) for name in names]


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


STAGING = StructType(
    fields(StringType(), *TEXT_COLUMNS) + fields(LongType(), *MEASURES)
)

CASE_REPORTS = StructType(
    [
        *STAGING,
        *fields(LongType(), CASES, "confirmation_cumulative"),
        StructField("site_code", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("note", StringType()),
    ]
)

API_RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("url", StringType()),
        StructField("run_date", DateType()),
        StructField("attempt", IntegerType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("status_code", IntegerType()),
        StructField("body", StringType()),
    ]
)

REPORT_REVISIONS = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("issued_at", TimestampNTZType()),
        *fields(StringType(), "change_type", "site_code"),
        *STAGING,
    ]
)
