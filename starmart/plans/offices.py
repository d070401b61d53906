"""Row-level reconciliation of multiple marts, using copies of their tables keyed by ``mart_id``.

:mod:`starmart.plans.audit` compares per-area totals for one mart. This module recomputes every fact
row from its mart's staging data, so it also detects totals swapped or shifted between periods.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from starmart.functions.dates import month_of, year_of
from starmart.operators.joins import null_safe_join
from starmart.operators.reshape import sum_measures, unpivot_by_catalog
from starmart.operators.star import FACT_TOTAL_EXPR
from starmart.plans.model import DIM_CASE_TABLE, FACTS
from starmart.schema import MEASURES

PROBLEM_TYPES = ("missing", "unexpected", "repeated", "wrong_total")

_FACT_KEY = ["mart_id", "fact"]
_ROW_KEY = [*_FACT_KEY, "area_id", "case_id", "period"]


def compare_facts(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row per stored or expected fact key, with its ``problem`` (null if valid).

    ``copies`` is the number of stored rows for the key, and ``stored_total`` their maximum total.
    Uses a union and one aggregation to avoid join skew from very large marts or duplicate loads.
    """
    stored = facts.select(
        *_ROW_KEY, col("total").alias("stored_total"), lit(1).alias("copy")
    )
    combined = _expected_facts(staged).unionByName(stored, allowMissingColumns=True)
    key_stats = combined.groupBy(*_ROW_KEY).agg(
        count("*").alias("rows"),
        count("copy").alias("copies"),
        F.max("expected_total").alias("expected_total"),
        F.max("stored_total").alias("stored_total"),
    )
    stored_count = col("copies")
    problem = (
        when(stored_count == 0, "missing")
        .when(stored_count == col("rows"), "unexpected")
        .when(stored_count > 1, "repeated")
        .when(~col("stored_total").eqNullSafe(col("expected_total")), "wrong_total")
    )
    return key_stats.withColumn("problem", problem).drop("rows")


def audit_offices(
    staged: DataFrame, dimensions: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count keys by problem type per mart and fact table, setting ``is_sound`` if all checks pass.

    ``bad_ids`` counts the ids missing from the range 1 to ``stored_rows``. ``orphans`` counts the
    areas and cases referenced by the fact table but missing from its dimensions.
    """
    problem_counts = (
        compare_facts(staged, facts)
        .groupBy(*_FACT_KEY)
        .agg(
            F.sum("copies").alias("stored_rows"),
            *(
                count_if(col("problem") == problem).alias(problem)
                for problem in PROBLEM_TYPES
            ),
        )
    )
    error_columns = [*PROBLEM_TYPES, "bad_ids", "orphans"]
    return (
        problem_counts.join(_count_bad_ids(facts), _FACT_KEY, "left")
        .join(_count_orphans(dimensions, facts), _FACT_KEY, "left")
        .fillna(0, error_columns)
        .withColumn("is_sound", greatest(*error_columns) == 0)
    )


def _expected_facts(staged: DataFrame) -> DataFrame:
    period_by_grain = {
        "day": col("tanggal"),
        "month": month_of("tanggal"),
        "year": year_of("tanggal"),
    }
    key_structs = (
        struct(
            lit(fact.table).alias("fact"),
            col(fact.area_code).alias("area_id"),
            period_by_grain[fact.grain].alias("period"),
        )
        for fact in FACTS
    )
    exploded = staged.select("mart_id", inline(array(*key_structs)), *MEASURES)
    keys = [*_FACT_KEY, "area_id", "period"]
    return unpivot_by_catalog(
        sum_measures(exploded, keys, MEASURES), keys, expected_total=FACT_TOTAL_EXPR
    )


def _count_bad_ids(facts: DataFrame) -> DataFrame:
    row_counts = facts.groupBy(*_FACT_KEY).agg(count("*").alias("size"))
    ids = null_safe_join(
        facts.select(*_FACT_KEY, "id").distinct(), row_counts, _FACT_KEY
    )
    in_range_count = count_if(col("id").between(1, col("size")))
    return ids.groupBy(*_FACT_KEY).agg(
        (F.max("size") - in_range_count).alias("bad_ids")
    )


def _count_orphans(dimensions: DataFrame, facts: DataFrame) -> DataFrame:
    area_dimension = concat(lit("dim_"), substring_index("fact", "_", 1))
    case_id = col("case_id").cast("string")
    references = create_map(area_dimension, "area_id", lit(DIM_CASE_TABLE), case_id)
    foreign_keys = facts.select(
        *_FACT_KEY, explode(references).alias("dimension", "member")
    ).distinct()
    member = when(col("dimension") == DIM_CASE_TABLE, case_id).otherwise(col("area_id"))
    dimension_keys = dimensions.select("mart_id", "dimension", member.alias("member"))
    orphans = null_safe_join(
        foreign_keys, dimension_keys, dimension_keys.columns, "anti"
    )
    return orphans.groupBy(*_FACT_KEY).agg(count("*").alias("orphans"))
