"""The table storage interface and its four write modes: replace, reload, append and recreate."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starmart.errors import SchemaError
from starmart.operators.reshape import conform_to_schema


class Store(ABC):
    """Named tables backed by a directory, a Spark catalog or a relational database.

    Jobs take stores as arguments, so staging and the mart can each use any backend. A table
    supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists and is readable."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the whole table."""

    @abstractmethod
    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the table's data and schema."""

    @abstractmethod
    def reload(self, table: str, rows: DataFrame) -> None:
        """Overwrite the data but keep the table definition, creating the table if absent.

        Columns are matched by name. Table columns missing from ``rows`` are left null; extra
        columns in ``rows`` raise an error.
        """

    @abstractmethod
    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows, matching columns as in :meth:`reload` and creating the table if absent."""

    def recreate(
        self,
        table: str,
        rows: DataFrame,
        schema: StructType,
        primary_key: str | None = None,
    ) -> None:
        """Recreate the table with ``schema``, regardless of its previous definition.

        Only database backends enforce ``primary_key``; files have no constraints.
        """
        self.replace(table, conform_to_schema(rows, schema))


def require_known_columns(df: DataFrame, table_schema: StructType) -> None:
    """Raise ``SchemaError`` listing any columns of ``df`` that are not in the table schema."""
    table_columns = {name.lower() for name in table_schema.names}
    if unknown := [
        column for column in df.columns if column.lower() not in table_columns
    ]:
        raise SchemaError(f"the stored table has no column {', '.join(unknown)}")


def align_to_table_schema(df: DataFrame, table_schema: StructType) -> DataFrame:
    """Align ``df`` to a table's schema, matching column names case-insensitively as SQL does."""
    require_known_columns(df, table_schema)
    canonical_names = {name.lower(): name for name in table_schema.names}
    input_columns = [canonical_names[column.lower()] for column in df.columns]
    null_columns = {
        name: lit(None) for name in table_schema.names if name not in input_columns
    }
    return conform_to_schema(
        df.toDF(*input_columns).withColumns(null_columns), table_schema
    )
