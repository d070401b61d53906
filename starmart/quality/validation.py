"""Validation rules for staged reports, and reconciliation of province totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    isnull,
    least,
    lit,
    nullif,
    posexplode,
    when,
    zeroifnull,
)

from starmart.functions.dates import parse_date_prefix, month_of
from starmart.operators.reshape import sum_measures, unpivot_by_catalog
from starmart.schema import MEASURES
from starmart.sources.folder import FolderStore

VALIDATED_TABLE = "validated_reports"


def rules() -> dict[str, Column]:
    """Map each rule name to its failure condition, in the order failures are reported."""
    report_date = parse_date_prefix("tanggal")
    has_province, has_district = (
        coalesce(col(column) != "", lit(False)) for column in ("kode_prov", "kode_kab")
    )
    return {
        "bad_date": report_date.isNull(),
        "future_date": report_date > col("received_at").cast("date"),
        "no_area": ~has_province | ~has_district,
        "unknown_district": has_district & isnull("is_registered"),
        "wrong_province": col("kode_prov") != col("registered_province"),
        "negative_count": least(*MEASURES) < 0,
        "no_counts": coalesce(*MEASURES).isNull(),
    }


def with_failure_reasons(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``reasons``: the comma-separated names of the failed rules, or null if all pass."""
    failures = concat_ws(
        ",", *(when(condition, name) for name, condition in rules().items())
    )
    reasons = nullif(failures, lit("")).alias("reasons")
    return _join_register(reports, register).select(*reports.columns, reasons)


def validate_reports(
    reports: DataFrame, register: DataFrame, store: FolderStore
) -> None:
    """Write each report, with all its columns, to ``outcome=passed`` or ``outcome=quarantined``."""
    outcome = when(isnull("reasons"), "passed").otherwise("quarantined")
    validated = with_failure_reasons(reports, register).withColumn("outcome", outcome)
    store.split(VALIDATED_TABLE, validated, by="outcome")


def read_passed_reports(store: FolderStore) -> DataFrame:
    """Read the reports that passed validation."""
    validated = store.read(VALIDATED_TABLE)
    return validated.filter(col("outcome") == "passed").drop("outcome", "reasons")


def read_quarantined_reports(store: FolderStore) -> DataFrame:
    """Read the reports that failed validation, with their ``reasons``."""
    return (
        store.read(VALIDATED_TABLE)
        .filter(col("outcome") == "quarantined")
        .drop("outcome")
    )


def find_province_discrepancies(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Find monthly province totals that differ from the sum over their registered districts.

    ``reported_total`` uses the province on each report and ``rolled_total`` the one in the
    register. Reports from unregistered districts roll up to a null province.
    """
    month = month_of("tanggal").alias("month")
    district_totals = sum_measures(reports, ["kode_prov", "kode_kab", month], MEASURES)
    province_codes = posexplode(array("kode_prov", "registered_province"))
    exploded = _join_register(district_totals, register).select(
        province_codes.alias("is_rolled", "province_id"), "month", *MEASURES
    )
    keys = ["province_id", "month", "is_rolled"]
    case_totals = unpivot_by_catalog(sum_measures(exploded, keys, MEASURES), keys)

    def sum_totals(is_rolled: int) -> Column:
        return zeroifnull(F.sum(when(col("is_rolled") == is_rolled, col("total"))))

    return (
        case_totals.groupBy("province_id", "month", "case_id")
        .agg(sum_totals(0).alias("reported_total"), sum_totals(1).alias("rolled_total"))
        .withColumn("difference", col("reported_total") - col("rolled_total"))
        .filter(col("difference") != 0)
    )


def _join_register(df: DataFrame, register: DataFrame) -> DataFrame:
    # No broadcast hint, because the register grows with the data. Spark broadcasts it while it is
    # small enough, and otherwise splits the skewed partitions of districts with many reports.
    district_lookup = register.select(
        "kode_kab",
        col("kode_prov").alias("registered_province"),
        lit(True).alias("is_registered"),
    )
    return df.join(district_lookup, "kode_kab", "left")
