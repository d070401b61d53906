"""CSV reader and writer that round-trip rows losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting in UTF-8. A null is an empty field and an empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, folder_by: str) -> None:
    """Overwrite the CSV export at ``path``, partitioned by the ``folder_by`` column."""
    writer = (
        df.hint("rebalance", folder_by)
        .write.partitionBy(folder_by)
        .options(**_CSV_OPTIONS)
    )
    writer.option("partitionOverwriteMode", "static").mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with an explicit schema, failing on a header mismatch or malformed row."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    # Spark reads every field that equals nullValue as null, quoted or not. Use a random sentinel
    # that will not occur in the data, so only unquoted empty fields become null.
    reader = reader.options(nullValue=uuid.uuid4().hex, emptyValue="")
    return reader.options(
        multiLine=True, enforceSchema=False, mode="FAILFAST", recursiveFileLookup=True
    ).csv(path)
