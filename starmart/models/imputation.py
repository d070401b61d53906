"""Impute daily recoveries in short reporting gaps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    dayofmonth,
    explode,
    expm1,
    expr,
    isnotnull,
    lead,
    log1p,
    sequence,
    struct,
    weekday,
    when,
)

from starmart.functions.numbers import clamp_non_negative
from starmart.models.daily import (
    district_day_window,
    interpolate_log_level,
    numbered_days,
    remove_weekly_seasonality,
)
from starmart.schema import RECOVERED
from starmart.series import daily_totals

# Number of valid observations on either side of a day that are used to estimate it.
_NEIGHBOURS = 4


def impute_recoveries(
    reports: DataFrame, max_gap: int = 14, holdout_day: int = 15
) -> DataFrame:
    """Return an ``estimate`` for each district and day in a gap of at most ``max_gap`` days.

    Interpolates from the nearest observations on both sides, on a log scale so that backlog spikes
    do not dominate, and then reapplies the district's weekly seasonality.

    For evaluation, day ``holdout_day`` of every month is held out and imputed as well. Only those
    rows have an actual ``recovered`` count to compare against.
    """
    is_holdout = dayofmonth("report_date") == holdout_day
    totals = daily_totals(reports.filter(isnotnull(RECOVERED)), recovered=RECOVERED)
    observed_level = when(~is_holdout & (col("recovered") >= 0), log1p("recovered"))
    deseasonalized = remove_weekly_seasonality(
        numbered_days(totals).withColumn("level", observed_level)
    )

    window = district_day_window()
    observation = when(isnotnull("level"), struct("report_date", "level"))
    neighbours = [
        expr(f"{direction}(usable, {offset}) IGNORE NULLS").over(window)
        for direction in ("lag", "lead")
        for offset in range(1, _NEIGHBOURS + 1)
    ]
    gap = lead("day").over(window) - col("day") - 1
    anchors = deseasonalized.withColumn("usable", observation).withColumns(
        {"gap": gap, "neighbours": array("usable", *neighbours)}
    )

    # Each reported day emits a row for itself if held out, and one per day of a short gap after it.
    min_offset = when(is_holdout, 0).otherwise(1)
    max_offset = when(col("gap") <= max_gap, col("gap")).otherwise(0)
    targets = anchors.filter(min_offset <= max_offset).withColumn(
        "offset", explode(sequence(min_offset, max_offset))
    )
    target_date = date_add("report_date", "offset")
    level = (
        interpolate_log_level(col("neighbours"), target_date)
        + col("rhythm")[weekday(target_date)]
    )
    return targets.select(
        "district_id",
        target_date.alias("report_date"),
        when(col("offset") == 0, col("recovered")).alias("recovered"),
        clamp_non_negative(expm1(level)).alias("estimate"),
    )
