"""Fetch, classify and deduplicate feed responses.

A response is *usable* if its status is 200 and its body is one complete JSON document whose
``data.content`` is a non-empty array of objects, the *records*. A usable response is a full
snapshot of its URL, so only the latest one per URL reflects the current state.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    exists,
    from_json,
    isnull,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from starmart.operators.picks import latest_per_key
from starmart.sources.folder import FolderStore
from starmart.sources.http import FetchPolicy, read_api

RESPONSES_TABLE = "api_responses"
CLASSIFIED_RESPONSES_TABLE = "sorted_responses"

# Sort key that orders the responses for a URL from oldest to newest.
RESPONSE_ORDER = ("fetched_at", "response_id")

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "broken",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Spark ignores anything after the first JSON value. To detect trailing content, the body is parsed
# as the first of two array elements and is valid only if this sentinel is the second.
_SENTINEL_FIELD = "starmart_end_of_body"
_SENTINEL_JSON = f'{{"{_SENTINEL_FIELD}":true}}'


def fetch_responses(
    urls: DataFrame,
    store: FolderStore,
    run_date: date,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch the URLs once, append all attempts under ``run_date``, and return the full table."""
    attempts = read_api(urls, run_date, policy, last_response_id(store) + 1)
    store.append(RESPONSES_TABLE, attempts, partition_by="run_date")
    return store.read(RESPONSES_TABLE).select(*attempts.columns)


def last_response_id(store: FolderStore) -> int:
    """Return the id high-water mark, persisting it so that expired ids are never reused."""
    store.recover(RESPONSES_TABLE)
    last_id = store.note(RESPONSES_TABLE, "ids").get("last_id", 0)
    if store.exists(RESPONSES_TABLE):
        max_stored_id = store.read(RESPONSES_TABLE).agg(F.max("response_id")).first()[0]
        last_id = max(last_id, max_stored_id or 0)
        store.save_note(RESPONSES_TABLE, "ids", {"last_id": last_id})
    return last_id


def parse_content(body: Column, record_type: DataType) -> Column:
    """Parse the ``data.content`` array, returning null if the body or any element is invalid."""
    data_schema = StructType().add("content", ArrayType(record_type))
    document_schema = (
        StructType().add("data", data_schema).add(_SENTINEL_FIELD, BooleanType())
    )

    def extract_content(value: Column, sentinel: Column) -> Column:
        records = value["data"]["content"]
        return when(sentinel[_SENTINEL_FIELD] & ~exists(records, isnull), records)

    return _parse_strict_json(body, document_schema, extract_content)


def record_count() -> Column:
    """Return a response's record count: positive if it is usable, null if it has no content."""
    size = array_size(parse_content(col("body"), StructType())).cast("bigint")
    return when(col("status_code") == 200, size)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``record_count`` and a ``verdict``, which is ``ok`` for usable responses.

    The other verdicts are ``no_answer``, ``http_error``, ``malformed`` (not one complete JSON
    value), ``no_content`` (no array of objects at ``data.content``) and ``empty``.
    """
    is_json = _parse_strict_json(
        col("body"), StringType(), lambda value, sentinel: sentinel == _SENTINEL_JSON
    )
    verdict = (
        when(isnull("status_code"), "no_answer")
        .when(col("status_code") != 200, "http_error")
        .when(col("record_count") > 0, "ok")
        .when(col("record_count") == 0, "empty")
        .when(is_json, "no_content")
        .otherwise("malformed")
    )
    return responses.withColumn("record_count", record_count()).withColumn(
        "verdict", verdict
    )


def is_usable() -> Column:
    """Return whether a classified response can be ingested."""
    return col("verdict") == "ok"


def split_responses(responses: DataFrame, store: FolderStore) -> DataFrame:
    """Write usable responses to ``outcome=accepted`` and the rest to ``outcome=rejected``.

    Both partitions keep the body and the verdict. Returns the full table.
    """
    outcome = when(is_usable(), "accepted").otherwise("rejected")
    classified = classify_responses(responses).withColumn("outcome", outcome)
    store.split(CLASSIFIED_RESPONSES_TABLE, classified, by="outcome")
    return store.read(CLASSIFIED_RESPONSES_TABLE)


def select_latest_and_rejected(
    responses: DataFrame, previous_usable: DataFrame | None = None
) -> DataFrame:
    """Return each URL's latest usable response, plus all rejected responses with null bodies.

    ``previous_usable`` holds usable responses from an earlier call, which are candidates for the
    latest without being reclassified. Materialize the result before splitting it so that each
    body is read and classified only once.
    """
    classified = classify_responses(responses)
    candidates = (
        classified
        if previous_usable is None
        else classified.unionByName(previous_usable)
    ).withColumns(
        {
            "body": when(is_usable(), col("body")),
            "_failure": when(~is_usable(), col("response_id")),
        }
    )
    return latest_per_key(candidates, ["url", "_failure"], RESPONSE_ORDER).drop(
        "_failure"
    )


def usable(classified: DataFrame) -> DataFrame:
    """Return the responses that can be ingested."""
    return classified.filter(is_usable())


def get_rejected_responses(classified: DataFrame) -> DataFrame:
    """Return the rejected responses, with their verdicts but without their bodies."""
    return classified.filter(~is_usable()).drop("body")


def _parse_strict_json(
    body: Column, data_type: DataType, extract: Callable[[Column, Column], Column]
) -> Column:
    """Return ``extract(value, sentinel)`` if the body is one JSON value of the type, else null."""
    envelope_schema = (
        StructType().add("values", ArrayType(data_type)).add("broken", StringType())
    )
    wrapped = concat(lit('{"values":['), body, lit(f",{_SENTINEL_JSON}]}}"))

    def extract_if_valid(parsed: Column) -> Column:
        values = parsed["values"]
        is_single_value = parsed["broken"].isNull() & (array_size(values) == 2)
        return when(is_single_value, extract(values[0], values[1]))

    # Bind the parsed result to a lambda variable so Spark does not re-parse it on each reference.
    return transform(
        array(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)),
        extract_if_valid,
    )[0]
