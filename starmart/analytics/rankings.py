"""District rankings by case totals and fatality ratio."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    expr,
    first,
    isnotnull,
    least,
    row_number,
    trunc,
    when,
)

from starmart.functions.dates import period_label
from starmart.functions.numbers import safe_ratio
from starmart.operators.numbering import with_cumulative_weight
from starmart.operators.reshape import sum_measures, unpivot_by_catalog
from starmart.schema import DEATHS, MEASURES, RECOVERED
from starmart.series import select_dated_reports
from starmart.workspace import checkpoint

# Deaths of people whose infection was never confirmed.
OTHER_DEATH_COLUMNS = (
    "closecontact_meninggal",
    "probable_meninggal",
    "suspect_meninggal",
)


def rank_top_districts(reports: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the districts with the highest positive totals per province, month and case.

    ``share`` is a district's fraction of all positive totals in its group. Spark applies the
    ``top_n`` limit within each task before the shuffle, so no single task receives all rows of a
    large province.
    """
    month = trunc("report_date", "month").alias("month")
    keys = [col("kode_prov").alias("province_id"), month, "district_id"]
    monthly_totals = sum_measures(
        select_dated_reports(reports).filter(isnotnull("kode_prov")), keys, MEASURES
    )
    # Rank a province subtotal row alongside the districts to compute shares without a join.
    district_keys = ["province_id", "month", "district_id"]
    positive_sums = [
        expr(f"sum({name}) FILTER (WHERE {name} > 0) AS {name}") for name in MEASURES
    ]
    with_subtotals = monthly_totals.groupingSets(
        [district_keys, district_keys[:2]], *district_keys
    ).agg(*positive_sums)
    candidates = unpivot_by_catalog(with_subtotals, district_keys).filter(
        isnotnull("total")
    )

    partition_keys = ["province_id", "month", "case_id"]
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        desc("total"), asc_nulls_first("district_id")
    )
    return (
        candidates.withColumn("row", row_number().over(rank_window))
        .filter(col("row") <= top_n + 1)
        .withColumn("share", safe_ratio("total", first("total").over(rank_window)))
        .filter(isnotnull("district_id"))
        .withColumns({"month": period_label("month", "month"), "place": col("row") - 1})
        .select(*partition_keys, "place", "district_id", "total", "share")
    )


def compute_yearly_fatality_ratio(reports: DataFrame) -> DataFrame:
    """Compute the share of closed confirmed cases that ended in death, per district and year.

    ``standing`` ranks all districts within a year by descending ratio; ties get the same rank.
    """
    year = trunc("report_date", "year").alias("year")
    yearly_totals = sum_measures(
        select_dated_reports(reports),
        ["district_id", year],
        [DEATHS, RECOVERED, *OTHER_DEATH_COLUMNS],
    )
    deaths = col(DEATHS)
    recovered = col(RECOVERED)
    fatality = when(
        least(deaths, recovered) >= 0, safe_ratio(deaths, deaths + recovered)
    )
    yearly_ratios = checkpoint(
        yearly_totals.fillna(0).select(
            "district_id",
            period_label("year", "year").alias("year"),
            deaths.alias("deaths"),
            recovered.alias("recovered"),
            sum(col(column) for column in OTHER_DEATH_COLUMNS).alias("other_deaths"),
            fatality.alias("fatality"),
        )
    )
    # Rank over range partitions, since a per-year window would put every district in one partition.
    ratio_counts = (
        yearly_ratios.dropna(subset="fatality").groupBy("year", "fatality").count()
    )
    ranks = with_cumulative_weight(
        ratio_counts, ["year"], desc("fatality"), col("count")
    ).select("year", "fatality", (col("weight_before") + 1).alias("standing"))
    return yearly_ratios.join(ranks, ["year", "fatality"], "left").select(
        *yearly_ratios.columns, "standing"
    )
