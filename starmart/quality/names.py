"""Detect conflicting area names and codes, normalize names and recover missing codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    stack,
    struct,
    zeroifnull,
)

from starmart.functions.text import fold_case_and_accents, normalize_name
from starmart.operators.joins import skew_join
from starmart.operators.picks import most_frequent
from starmart.operators.similarity import fuzzy_join
from starmart.plans.totals import outcome_sums
from starmart.schema import AREA_COLUMNS
from starmart.workspace import spill


def find_conflicting_codes(reports: DataFrame) -> DataFrame:
    """Return codes with multiple versions in a dimension, each with its most frequent version.

    Joining a fact table on such a code causes row fan-out. A version is the name for a province,
    and the combination of name and province for a district.
    """
    area_counts = reports.groupBy(*AREA_COLUMNS).count()
    province_columns = [
        lit("province"),
        "kode_prov",
        "nama_prov",
        lit(None).cast("string"),
    ]
    district_columns = [lit("district"), "kode_kab", "nama_kab", "kode_prov"]
    version_key = ["dimension", "code", "name", "province_id"]
    version_counts = (
        area_counts.select(
            stack(lit(2), *province_columns, *district_columns).alias(*version_key),
            "count",
        )
        .filter(isnotnull("code"))
        .groupBy(*version_key)
        .agg(F.sum("count").alias("rows"))
    )
    code_stats = version_counts.groupBy("dimension", "code").agg(
        count("*").alias("versions"),
        F.sum("rows").alias("row_count"),
        most_frequent(col("rows"), "name", "province_id").alias("main"),
        F.max("rows").alias("main_rows"),
    )
    return code_stats.filter(col("versions") > 1).select(
        "dimension",
        "code",
        "versions",
        "row_count",
        col("main.name").alias("main_name"),
        col("main.province_id").alias("main_province_id"),
        "main_rows",
    )


def totals_by_normalized_name(reports: DataFrame) -> DataFrame:
    """Sum deaths and recoveries by province and name, ignoring case, accents and trailing spaces.

    Each group is labelled with its most frequent spelling. Only distinct spellings are normalized.
    """
    name_variants = (
        reports.filter(isnotnull("nama_kab"))
        .groupBy(col("kode_prov").alias("province_id"), "nama_kab")
        .agg(count("*").alias("row_count"), *outcome_sums())
        .withColumn("folded", fold_case_and_accents("nama_kab"))
    )
    totals = name_variants.groupBy("province_id", "folded").agg(
        most_frequent(col("row_count"), "nama_kab")["nama_kab"].alias("district_name"),
        count("*").alias("spellings"),
        *(
            F.sum(column).alias(column)
            for column in ("row_count", "deaths", "recovered")
        ),
    )
    return totals.drop("folded")


def recover_district_codes(reports: DataFrame) -> DataFrame:
    """Infer the most likely district code for each province and name reported without one.

    Names are matched against coded reports in the same province, ignoring case and surrounding
    spaces, with a maximum edit distance of 2. Ties on distance go to the code with the most
    reports, and ``candidates`` counts the codes at that distance. Unmatched names get a null code.
    """
    district_id = nullif(col("kode_kab"), lit("")).alias("district_id")
    name_variants = spill(
        reports.dropna(subset=["kode_prov", "nama_kab"])
        .groupBy(col("kode_prov").alias("group"), "nama_kab", district_id)
        .agg(count("*").alias("rows"))
        .withColumn("text", normalize_name("nama_kab"))
    )
    uncoded = name_variants.filter(isnull("district_id"))
    coded = name_variants.filter(isnotnull("district_id"))
    join_keys = ["group", "text"]
    query_names = uncoded.select(*join_keys).distinct()
    candidate_names = coded.select(*join_keys).distinct()

    # Most names have an exact match, which is always the closest, so fuzzy match only the rest.
    exact_matches = skew_join(coded, query_names, join_keys, "semi").withColumn(
        "distance", lit(0)
    )
    fuzzy_matches = (
        fuzzy_join(
            query_names.join(candidate_names, join_keys, "anti"), candidate_names
        )
        .join(coded.withColumnRenamed("text", "offered"), ["group", "offered"])
        .withColumnRenamed("wanted", "text")
    )
    report_counts = (
        exact_matches.unionByName(fuzzy_matches.drop("offered"))
        .groupBy(*join_keys, "distance", "district_id")
        .agg(F.sum("rows").alias("rows"))
    )
    best_per_distance = report_counts.groupBy(*join_keys, "distance").agg(
        most_frequent(col("rows"), "district_id")["district_id"].alias("district_id"),
        count("*").alias("candidates"),
    )
    best_matches = best_per_distance.groupBy(*join_keys).agg(
        F.min(struct("distance", "district_id", "candidates")).alias("match")
    )
    return skew_join(uncoded, best_matches, join_keys, "left").select(
        col("group").alias("province_id"),
        col("nama_kab").alias("district_name"),
        col("rows").alias("row_count"),
        "match.district_id",
        "match.distance",
        zeroifnull("match.candidates").alias("candidates"),
    )
