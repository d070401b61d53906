"""Geographic metrics: rollups to current district boundaries and spatially smoothed rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, stack

from starmart.functions.dates import year_of
from starmart.functions.numbers import clamp_non_negative
from starmart.operators.graph import resolve_chains
from starmart.operators.reshape import (
    measure_sum_exprs,
    sum_measures,
    unpivot_by_catalog,
)
from starmart.operators.smoothing import smooth_rates
from starmart.schema import DEATHS, MEASURES


def get_unique_border_pairs(borders: DataFrame) -> DataFrame:
    """Return distinct pairs of adjacent district codes, normalised so that ``a < b``."""
    code_columns = ("kode_kab", "neighbour_kab")
    valid_borders = borders.filter(col("kode_kab") != col("neighbour_kab"))
    return valid_borders.select(
        least(*code_columns).alias("a"), greatest(*code_columns).alias("b")
    ).distinct()


def yearly_totals_after_mergers(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate totals per year and case, rolling merged districts up to their current successor.

    A district whose merger chain contains a cycle keeps its own code. ``source_codes`` is the
    number of reporting district codes included in the total.
    """
    mergers = register.select(
        col("kode_kab").alias("source"), col("merged_into").alias("target")
    )
    yearly_totals = sum_measures(
        reports,
        [col("kode_kab").alias("source"), year_of("tanggal").alias("year")],
        MEASURES,
    )
    merged = (
        yearly_totals.join(resolve_chains(mergers), "source", "left")
        .groupBy(coalesce("end", "source").alias("district_id"), "year")
        .agg(
            count("source").alias("source_codes"),
            *measure_sum_exprs(yearly_totals, MEASURES),
        )
    )
    totals = unpivot_by_catalog(merged, ["district_id", "year", "source_codes"])
    return totals.select("district_id", "year", "case_id", "source_codes", "total")


def compute_death_rates(
    reports: DataFrame, register: DataFrame, borders: DataFrame
) -> DataFrame:
    """Compute raw and smoothed deaths per 100,000 residents for each registered district.

    Raw rates have high variance in small districts. Smoothing uses the mean rate of a district's
    neighbours as a prior, weighted as an additional 100,000 residents.
    """
    exposures = register.filter(col("population") > 0).select(
        col("kode_kab").alias("node"), (col("population") / 100_000).alias("exposure")
    )
    deaths = reports.groupBy(col("kode_kab").alias("node")).agg(
        F.sum(DEATHS).alias("events")
    )
    nodes = exposures.join(deaths, "node", "left").withColumn(
        "events", clamp_non_negative("events")
    )

    pairs = get_unique_border_pairs(borders)
    for endpoint in ("a", "b"):
        pairs = pairs.join(
            exposures.select(col("node").alias(endpoint)), endpoint, "semi"
        )
    edges = pairs.select(stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour"))

    return smooth_rates(nodes, edges).select(
        col("node").alias("district_id"),
        col("events").alias("deaths"),
        "neighbours",
        (col("events") / col("exposure")).alias("raw_rate"),
        col("rate").alias("smoothed_rate"),
    )
