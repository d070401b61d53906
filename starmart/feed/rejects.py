"""Quarantine feed values that do not match the staging schema and would silently become null."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.types import StructType, VariantType

from starmart.feed.records import extract_records, json_key_rules, quote_fractions
from starmart.functions.dates import parse_date_prefix
from starmart.functions.numbers import parse_integer
from starmart.schema import MEASURES, fields
from starmart.sources.store import Store

REJECTED_VALUES_TABLE = "rejected_values"

_VALIDATED_COLUMNS = ("tanggal", *MEASURES)


def quarantine_values(responses: DataFrame, store: Store) -> DataFrame:
    """Store and return one row per invalid date or measure in a record.

    The ``reason`` is ``missing`` for an absent key, ``bad_date`` or ``not_whole_number``. An
    explicit JSON null is valid. ``raw_value`` holds numbers and strings as received, and
    objects and arrays as equivalent JSON.
    """
    with json_key_rules(responses.sparkSession):
        store.replace(REJECTED_VALUES_TABLE, _find_invalid_values(responses))
    return store.read(REJECTED_VALUES_TABLE)


def _find_invalid_values(responses: DataFrame) -> DataFrame:
    # VariantType distinguishes a missing key (SQL null) from an explicit JSON null.
    quoted = responses.withColumn(
        "body", quote_fractions(col("body"), _VALIDATED_COLUMNS)
    )
    records = extract_records(
        quoted, StructType(fields(VariantType(), *_VALIDATED_COLUMNS))
    )
    field_structs = ", ".join(
        f"struct('{name}' AS field, record.{name} IS NULL AS is_absent,"
        f" string(record.{name}) AS raw_value)"
        for name in _VALIDATED_COLUMNS
    )
    values = records.selectExpr(
        "response_id", "position", f"inline(array({field_structs}))"
    )
    reason = (
        when(col("is_absent"), "missing")
        .when(isnull("raw_value"), None)
        .when(
            col("field") == "tanggal",
            when(parse_date_prefix("raw_value").isNull(), "bad_date"),
        )
        .when(parse_integer("raw_value").isNull(), "not_whole_number")
    )
    validated = values.select(
        "response_id", "position", "field", reason.alias("reason"), "raw_value"
    )
    return validated.filter(isnotnull("reason"))
