"""The status catalog, which maps the measure columns of a wide table to case ids."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    isnull,
    lit,
    lower,
    substring_index,
    when,
)
from pyspark.sql.types import IntegralType, StructType

from starmart.errors import SchemaError
from starmart.schema import MEASURES

# Each entry becomes an expression in the query plan, so the catalog must stay small.
MAX_ENTRIES = 10_000


class Measure(NamedTuple):
    """A catalog entry mapping a column to the case id under which its totals are published."""

    case_id: int
    column: str


STATUS_CATALOG = tuple(Measure(*entry) for entry in enumerate(MEASURES, start=1))


def status_catalog(spark: SparkSession) -> DataFrame:
    """Return the standard catalog with columns ``id``, ``status_name`` and ``status_detail``."""
    entries = spark.tvf.posexplode(lit(list(MEASURES)))
    return entries.select(
        (col("pos") + 1).alias("id"),
        substring_index("col", "_", 1).alias("status_name"),
        col("col").alias("status_detail"),
    )


def read_entries(catalog: DataFrame, column: str = "status_detail") -> list[Measure]:
    """Collect the distinct entries of a catalog table, sorted by case id.

    Raises ``SchemaError`` if the catalog exceeds ``MAX_ENTRIES`` rows or has a null id or column.
    """
    rows = catalog.select("id", column).limit(MAX_ENTRIES + 1).collect()
    if len(rows) > MAX_ENTRIES:
        raise SchemaError(f"the catalog has more than {MAX_ENTRIES} entries")
    if any(None in tuple(row) for row in rows):
        raise SchemaError("the catalog has an entry without an id or a column")
    return sorted({Measure(*row) for row in rows})


def validate_unique_ids(catalog: Sequence[Measure]) -> None:
    """Raise ``SchemaError`` if the catalog is empty or contains duplicate case ids."""
    if not catalog:
        raise SchemaError("the catalog is empty")
    id_counts = Counter(measure.case_id for measure in catalog)
    if duplicate_ids := sorted(
        case_id for case_id, count in id_counts.items() if count > 1
    ):
        raise SchemaError(f"the catalog repeats the case ids {duplicate_ids}")


def check_catalog(catalog: DataFrame, schema: StructType) -> DataFrame:
    """Validate a manually maintained catalog against the schema of the table to aggregate.

    Adds ``column``, the name as spelled in the schema, and ``problem``, which is null for valid
    rows. Names are matched case-insensitively and are never evaluated as expressions.
    """
    integer_columns = [
        field.name for field in schema if isinstance(field.dataType, IntegralType)
    ]
    lookup_name = lower("status_detail")
    matches = F.filter(
        lit(integer_columns).cast("array<string>"),
        lambda name: lower(name) == lookup_name,
    )
    validation_error = (
        when(isnull("id"), "no_id")
        .when(lookup_name.isNull(), "no_column")
        .when(
            ~lookup_name.isin([name.lower() for name in schema.names]), "unknown_column"
        )
        .when(isnull("column"), "not_an_integer_column")
    )
    return catalog.withColumn("column", array_min(matches)).withColumn(
        "problem", validation_error
    )
