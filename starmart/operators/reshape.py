"""Select, cast, aggregate and unpivot the columns of a wide table."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType

from starmart.catalog import STATUS_CATALOG, Measure
from starmart.errors import SchemaError
from starmart.functions.columns import quoted


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``SchemaError`` listing any of ``columns`` that are missing from ``df``."""
    present = set(df.columns)
    if missing := [column for column in columns if column not in present]:
        raise SchemaError(f"the table has no column {', '.join(missing)}")


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a ``mapping`` of old names to new names."""
    require_columns(df, mapping)
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in mapping.items())
    )


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and deduplicate. Strings compare exactly and nulls compare equal."""
    return project(df, {column: column for column in columns}).distinct()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to fit ``schema``, matching them by name."""
    require_columns(df, schema.names)
    casts = {
        field.name: col(quoted(field.name)).cast(field.dataType)
        for field in schema
        if field.dataType != df.schema[field.name].dataType
    }
    return df.select(*map(quoted, schema.names)).withColumns(casts)


def measure_sum_exprs(df: DataFrame, columns: Iterable[str]) -> list[Column]:
    """Build a sum expression for each column, aliased to the column's name.

    Integers are summed as integers, so totals are exact. Nulls and NaN are skipped, and a group
    with no other values has a null total.
    """
    columns = list(dict.fromkeys(columns))
    require_columns(df, columns)
    sum_exprs = []
    for column in columns:
        value_sql = quoted(column)
        data_type = df.schema[column].dataType
        if not isinstance(data_type, NumericType):
            raise SchemaError(
                f"{column} holds {data_type.simpleString()}, which has no sum"
            )
        if isinstance(data_type, (FloatType, DoubleType)):
            value_sql = f"nanvl({value_sql}, NULL)"
        sum_exprs.append(expr(f"sum({value_sql}) AS {quoted(column)}"))
    return sum_exprs


def sum_measures(
    df: DataFrame, keys: Sequence[Column | str], columns: Iterable[str]
) -> DataFrame:
    """Sum all ``columns`` by key in one scan. Each task pre-aggregates before the shuffle."""
    return df.groupBy(*keys).agg(*measure_sum_exprs(df, columns))


def unpivot_by_catalog(
    df: DataFrame,
    keys: Sequence[Column | str],
    catalog: Sequence[Measure] = STATUS_CATALOG,
    **templates: str,
) -> DataFrame:
    """Unpivot each row into one row per catalog entry, with the keys, ``case_id`` and the values.

    Each keyword argument maps an output column to a SQL template, where ``{column}`` is the
    entry's quoted column name and ``{place}`` is its zero-based catalog index. The default is
    ``total="{column}"``. Rows with null values are kept.
    """
    templates = templates or {"total": "{column}"}

    def build_struct_sql(index: int, measure: Measure) -> str:
        params = {"column": quoted(measure.column), "place": index}
        fields = (
            f"{sql.format(**params)} AS {name}" for name, sql in templates.items()
        )
        return f"struct({measure.case_id:d} AS case_id, {', '.join(fields)})"

    structs_sql = ", ".join(
        build_struct_sql(index, measure) for index, measure in enumerate(catalog)
    )
    return df.select(*keys, expr(f"inline(array({structs_sql}))"))
