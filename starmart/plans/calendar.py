"""Date dimension for grouping daily facts by calendar period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, weekday

from starmart.functions.dates import iso_week, parse_date, period_label, week_start
from starmart.operators.star import build_dimension
from starmart.plans.totals import KNOWN_DATE_FORMATS
from starmart.sources.store import Store

DIM_DATE_TABLE = "dim_date"


def build_date_dimension(
    reports: DataFrame, formats: Sequence[str] = KNOWN_DATE_FORMATS
) -> DataFrame:
    """Return one row per distinct ``date`` string, with its parsed date and calendar attributes.

    Daily facts keep the raw date strings, so each fact row joins to exactly one dimension row.
    ``weekday`` ranges from 1 (Monday) to 7. Strings that match no format get null attributes.
    """
    raw_dates = build_dimension(reports, {"tanggal": "date"})
    report_date = col("report_date")
    return raw_dates.withColumn("report_date", parse_date("date", formats)).withColumns(
        {
            "weekday": weekday(report_date) + 1,
            "week_start": week_start(report_date),
            "iso_week": iso_week(report_date),
            "month": period_label(report_date, "month"),
            "quarter": date_format(report_date, "yyyy-'Q'Q"),
            "year": period_label(report_date, "year"),
        }
    )


def load_date_dimension(reports: DataFrame, mart: Store) -> None:
    """Overwrite the date dimension's rows, preserving any existing table definition."""
    mart.reload(DIM_DATE_TABLE, build_date_dimension(reports))
