"""Export monthly district totals as CSV for consumers without Spark or a database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import LongType, StringType, StructType

from starmart.functions.dates import month_of, year_of_month
from starmart.operators.picks import most_frequent
from starmart.operators.reshape import conform_to_schema, measure_sum_exprs
from starmart.schema import MEASURES, fields
from starmart.sources import files
from starmart.sources.csv_files import read_csv, write_csv

EXPORT_NAME = "district_monthly_csv"
EXPORT_SCHEMA = StructType(
    fields(StringType(), "district_id", "month", "district_name")
    + fields(LongType(), *MEASURES)
)


def build_district_months_wide(reports: DataFrame) -> DataFrame:
    """Aggregate by district and month, with the most frequent name and one column per measure."""
    group_keys = [
        col("kode_kab").alias("district_id"),
        month_of("tanggal").alias("month"),
    ]
    sum_exprs = measure_sum_exprs(reports, MEASURES)
    totals_by_name = reports.groupBy(*group_keys, "nama_kab").agg(
        count("nama_kab").alias("uses"), *sum_exprs
    )
    name = most_frequent(col("uses"), "nama_kab")["nama_kab"].alias("district_name")
    return conform_to_schema(
        totals_by_name.groupBy("district_id", "month").agg(name, *sum_exprs),
        EXPORT_SCHEMA,
    )


def export_district_months(reports: DataFrame, folder: str) -> None:
    """Replace the export in ``folder``: one subfolder per year, and ``year=unknown``."""
    year = coalesce(year_of_month("month"), lit("unknown"))
    monthly_totals = build_district_months_wide(reports).withColumn("year", year)
    write_csv(monthly_totals, files.child_path(folder, EXPORT_NAME), folder_by="year")


def read_district_months(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported rows from ``folder`` exactly as they were written."""
    return read_csv(spark, files.child_path(folder, EXPORT_NAME), EXPORT_SCHEMA)
