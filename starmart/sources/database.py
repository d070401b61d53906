"""Table store backed by a relational database over JDBC."""

import re
from collections.abc import Mapping
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, IntegralType, MapType, StructType

from starmart.errors import LoadError
from starmart.functions.columns import named
from starmart.sources import files
from starmart.sources.store import Store, require_known_columns
from starmart.workspace import make_scratch_folder, spilled

# Per-dialect casts that make grouping by a text column case- and accent-sensitive.
_EXACT_TEXT_CASTS = {
    "derby": "CAST({} AS VARCHAR(32672))",
    "mysql": "CONVERT({} USING utf8mb4) COLLATE utf8mb4_bin",
}

# Without these, batches are sent as single-row inserts, and MySQL buffers entire result sets.
_BULK_OPTIONS = {
    "mysql": {"rewriteBatchedStatements": "true", "useCursorFetch": "true"},
    "postgresql": {"reWriteBatchedInserts": "true"},
}

# SQLSTATE codes for a missing table or schema: Derby (two), MySQL, PostgreSQL, SQL Server and Db2.
_MISSING_TABLE_STATES = ("42X05", "42Y07", "42S02", "42P01", "S0002", "42704")

# Session settings with this prefix are passed as JDBC options, except for ``connections``.
SETTINGS_PREFIX = "spark.starmart.jdbc."


class DatabaseStore(Store):
    """A store for the tables of a single JDBC database.

    ``options`` are Spark's JDBC options, such as ``url``, ``user`` and ``password``. They are
    passed only to Spark. Each table read or write uses at most ``connections`` connections.
    """

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str], connections: int = 8
    ):
        super().__init__(spark)
        self.connections = connections
        self._product = options["url"].split(":")[1]
        self._options = {
            "fetchsize": "10000",
            **_BULK_OPTIONS.get(self._product, {}),
            **options,
        }

    @classmethod
    def configured(cls, spark: SparkSession) -> "DatabaseStore":
        """The database that the ``spark.starmart.jdbc.*`` settings name, else an embedded one."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        connections = int(options.pop("connections", 8))
        return cls(spark, options, connections) if options else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "DatabaseStore":
        """Create an empty embedded Derby database for running jobs locally.

        It runs inside this Spark process and opens no port, so executors in other processes
        cannot access it. On a cluster, connect to a database server instead.
        """
        folder = re.sub(r"^file:(//)?", "", make_scratch_folder(spark, "database"))
        log_file = files.child_path(folder, "derby.log")
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", log_file
        )
        url = f"jdbc:derby:{files.child_path(folder, 'tables')};create=true"
        # Use one connection, since concurrent writers to a Derby table block each other.
        return cls(spark, {"url": url}, connections=1)

    def exists(self, table: str) -> bool:
        try:
            self._schema(table)
        except Py4JJavaError as error:
            # Connection and permission errors must not be mistaken for a missing table.
            if self._sql_state(error.java_exception) not in _MISSING_TABLE_STATES:
                raise
            return False
        return True

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read the whole table in parallel, range-partitioned on the integer column ``split_by``.

        Defaults to an integer ``id`` column. A table without one is read over a single connection.
        """
        reader = self._reader().option("dbtable", self.quoted(table))
        if split_by is None:
            int_cols = [
                f.name
                for f in self._schema(table)
                if isinstance(f.dataType, IntegralType)
            ]
            split_by = "id" if "id" in int_cols else None
        if split_by is not None:
            column = self.quoted(split_by)
            sql = f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self.quoted(table)}"
            low, high = self.query(sql).first()
            if low is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=low,
                    upperBound=high + 1,
                    numPartitions=self.connections,
                )
        return reader.load()

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._reader().option("query", sql).load()

    def replace(self, table: str, df: DataFrame) -> None:
        self._load(table, df, "overwrite")

    def reload(self, table: str, df: DataFrame) -> None:
        if self.exists(table):
            # Spark would detect an unknown column only after truncating the table.
            require_known_columns(df, self._schema(table))
        self._load(table, df, "overwrite", truncate=True)

    def append(self, table: str, df: DataFrame) -> None:
        self._load(
            table, df, "append", kept=self._count(table) if self.exists(table) else 0
        )

    def recreate(
        self,
        table: str,
        df: DataFrame,
        schema: StructType,
        primary_key: str | None = None,
    ) -> None:
        super().recreate(table, df, schema)
        if primary_key:
            # Adding the primary key after the load is much faster than maintaining it per row.
            alter = f"ALTER TABLE {self.quoted(table)}"
            key = self.quoted(primary_key)
            if self._product == "derby":
                # MySQL and PostgreSQL make primary key columns NOT NULL implicitly.
                self.execute(f"{alter} ALTER COLUMN {key} NOT NULL")
            self.execute(f"{alter} ADD PRIMARY KEY ({key})")

    def add_index(self, table: str, column: str) -> None:
        """Index a column, so that parallel range reads avoid a full table scan per partition."""
        index = self.quoted(f"{table}_{column}")
        self.execute(
            f"CREATE INDEX {index} ON {self.quoted(table)} ({self.quoted(column)})"
        )

    def execute(self, statement: str) -> None:
        """Execute a statement that returns no rows, using Spark's JDBC connection factory."""
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        settings = self.spark._jvm.PythonUtils.toScalaMap(
            {**self._options, "dbtable": "unused"}
        )
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(settings)
        factory = jvm_sql.jdbc.JdbcDialects.get(options.url()).createConnectionFactory(
            options
        )
        with closing(factory.apply(-1)) as connection:
            connection.createStatement().executeUpdate(statement)

    def quoted(self, name: str) -> str:
        """Quote a table or column identifier for this database's SQL dialect."""
        quote_char = "`" if self._product == "mysql" else '"'
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def exact_text(self, column: str) -> str:
        """Return a SQL expression for case- and accent-sensitive grouping by a text column.

        Some databases still ignore trailing spaces, so group by its ``LENGTH`` as well.
        """
        return _EXACT_TEXT_CASTS.get(self._product, "{}").format(self.quoted(column))

    def _schema(self, table: str) -> StructType:
        return self._reader().option("dbtable", self.quoted(table)).load().schema

    def _sql_state(self, error) -> str:
        sql_exception_class = self.spark._jvm.Class.forName("java.sql.SQLException")
        while error is not None and not sql_exception_class.isInstance(error):
            error = error.getCause()
        return "" if error is None else error.getSQLState() or ""

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").options(**self._options)
        # Derby stores text as CLOB, which it cannot compare, so disable predicate pushdown.
        return (
            reader.option("pushDownPredicate", False)
            if self._product == "derby"
            else reader
        )

    def _write(self, table: str, df: DataFrame, mode: str, truncate: bool) -> None:
        writer = (
            _serialize_nested_columns(df)
            .write.format("jdbc")
            .mode(mode)
            .options(**self._options)
        )
        writer.save(
            dbtable=self.quoted(table),
            truncate=truncate,
            numPartitions=self.connections,
        )

    def _count(self, table: str) -> int:
        return self.query(f"SELECT COUNT(*) AS n FROM {self.quoted(table)}").first()[0]

    def _load(
        self,
        table: str,
        df: DataFrame,
        mode: str,
        truncate: bool = False,
        kept: int = 0,
    ) -> None:
        """Materialize ``df`` once before writing, so bad rows fail before the table is modified."""
        with spilled(df) as materialized:
            self._write(table, materialized, mode, truncate)
            expected = kept + materialized.count()
        # If an executor is lost just after a commit, its task is retried and inserts duplicates.
        if (actual := self._count(table)) != expected:
            raise LoadError(
                f"the table {table} holds {actual} rows instead of {expected}"
            )


def _serialize_nested_columns(df: DataFrame) -> DataFrame:
    nested = (ArrayType, MapType, StructType)
    return df.withColumns(
        {
            f.name: to_json(named(f.name))
            for f in df.schema
            if isinstance(f.dataType, nested)
        }
    )
