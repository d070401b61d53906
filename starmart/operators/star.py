"""Build star schema dimension and fact tables from any wide table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from starmart.catalog import Measure, validate_unique_ids
from starmart.functions.columns import named
from starmart.functions.dates import PERIOD_FORMATS, parse_date_prefix, period_label
from starmart.operators.numbering import add_row_numbers
from starmart.operators.reshape import (
    conform_to_schema,
    project,
    require_columns,
    sum_measures,
    unpivot_by_catalog,
)
from starmart.workspace import checkpoint

# Grouping keys of the intermediate wide totals. Measures may use any other column name.
_AREA, _PERIOD = "_area", "_period"

# Cast to double only after aggregation, so the sums are computed exactly.
FACT_TOTAL_EXPR = "CAST({column} AS DOUBLE)"


def fact_schema(area_id: str = "area_id", period: str = "period") -> StructType:
    """Return the fact table schema with the given area and period column names."""
    return (
        StructType()
        .add("id", LongType())
        .add(area_id, StringType())
        .add("case_id", IntegerType())
        .add(period, StringType())
        .add("total", DoubleType())
    )


def build_dimension(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and deduplicate the mapped columns. A code with two names yields two rows."""
    return project(df, mapping).distinct()


def build_fact(
    df: DataFrame,
    catalog: Sequence[Measure],
    area: str,
    date: str,
    grain: str,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Build a fact table with a sequential id and a total per area, period and catalog entry.

    ``grain`` is ``day``, ``month`` or ``year``. The input is scanned once, regardless of catalog
    size. The output follows :func:`fact_schema`. A date string is assigned to a month or year if
    it starts with a valid date in ``yyyy-MM-dd`` format or one of the ``date_formats``.
    """
    validate_unique_ids(catalog)
    totals = _aggregate_by_period(df, catalog, area, date, grain, date_formats)
    return _unpivot_with_ids(totals, catalog)


def _aggregate_by_period(
    df: DataFrame,
    catalog: Sequence[Measure],
    area: str,
    date: str,
    grain: str,
    date_formats: Sequence[str],
) -> DataFrame:
    """Sum the catalog's measures by area and period, keeping the wide format.

    ``date`` may be a date, timestamp or string column. Strings are left unparsed at ``day`` grain;
    at other grains, strings that do not start with a valid date get a null period.
    """
    if grain not in PERIOD_FORMATS:
        raise ValueError(
            f"the grain must be one of {', '.join(PERIOD_FORMATS)}, not {grain!r}"
        )
    require_columns(df, [area, date])
    measure_columns = [measure.column for measure in catalog]
    is_string = isinstance(df.schema[date].dataType, StringType)
    if is_string and grain == "day":
        return sum_measures(
            df, [named(area).alias(_AREA), named(date).alias(_PERIOD)], measure_columns
        )
    parsed_date = (
        parse_date_prefix(date, date_formats) if is_string else named(date).cast("date")
    )
    period_start = parsed_date if grain == "day" else trunc(parsed_date, grain)
    totals = sum_measures(
        df, [named(area).alias(_AREA), period_start.alias(_PERIOD)], measure_columns
    )
    return totals.withColumn(_PERIOD, period_label(_PERIOD, grain))


def _unpivot_with_ids(totals: DataFrame, catalog: Sequence[Measure]) -> DataFrame:
    """Unpivot wide totals and assign ids ordered by case id, area and period, with nulls last.

    Only the wide rows are sorted. Every case has the same groups, so each id can be computed
    from the case's index and the group's row number.
    """
    catalog = sorted(catalog)
    # Sorting samples its input first. Without a checkpoint, the whole shuffle would be read twice.
    checkpointed = checkpoint(totals.withColumn(_AREA, col(_AREA).cast("string")))
    numbered, group_count = add_row_numbers(checkpointed, [_AREA, _PERIOD], "_place")
    fact = unpivot_by_catalog(
        numbered,
        [col(_AREA).alias("area_id"), col(_PERIOD).alias("period")],
        catalog,
        id=f"{{place}} * {group_count}L + _place",
        total=FACT_TOTAL_EXPR,
    )
    return conform_to_schema(fact, fact_schema())
