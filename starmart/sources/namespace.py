"""Tables in a Spark catalog namespace, queryable by name from SQL."""

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.store import Store, align_to_table_schema


class NamespaceStore(Store):
    """Managed tables in ``namespace``, which is created on the first write if absent."""

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__(spark)
        self.namespace = namespace

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._name(table))

    def replace(self, table: str, rows: DataFrame) -> None:
        self.spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": self.namespace}
        )
        rows.write.mode("overwrite").saveAsTable(self._name(table))

    def reload(self, table: str, rows: DataFrame) -> None:
        self._insert(table, rows, overwrite=True)

    def append(self, table: str, rows: DataFrame) -> None:
        self._insert(table, rows, overwrite=False)

    def _insert(self, table: str, rows: DataFrame, overwrite: bool) -> None:
        if self.exists(table):
            # insertInto resolves columns by position, so reorder them to match the table first.
            aligned_df = align_to_table_schema(rows, self.read(table).schema)
            aligned_df.write.insertInto(self._name(table), overwrite=overwrite)
        else:
            self.replace(table, rows)

    def _name(self, table: str) -> str:
        return f"{self.namespace}.`{table.replace('`', '``')}`"
