"""Validate a stored mart against its dimensions and staging data before downstream use.

Tables are replaced independently, so an interrupted run can leave facts and dimensions from
different nightly loads. A database can also be edited manually. The audit detects both.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from starmart.catalog import Measure, read_entries
from starmart.operators.joins import null_safe_join
from starmart.operators.reshape import sum_measures, unpivot_by_catalog
from starmart.plans.model import DIM_CASE_TABLE, FACTS
from starmart.plans.views import all_facts
from starmart.sources.store import Store
from starmart.workspace import spill

# Stored totals are doubles, so sums lose precision beyond 2^53. The tolerance is relative to the
# sum of their absolute values.
_ROUNDING_TOLERANCE = 1e-12

_TOTAL_KEY = ["fact", "area_id", "case_id"]


def audit_mart(staged: DataFrame, catalog: DataFrame, mart: Store) -> DataFrame:
    """Run the audit rules and return ``checked`` and ``failed`` counts per ``fact`` and ``rule``.

    - ``dense_ids``: each id is unique and between 1 and the row count.
    - ``unique_keys``: each area, period and case combination has exactly one row.
    - ``known_areas`` and ``known_cases``: each area and each case exists in its dimension.
    - ``staged_totals``: the total for each area and case matches staging.
    """
    facts = all_facts(mart)
    totals = spill(
        facts.groupBy(*_TOTAL_KEY).agg(
            F.sum("total").alias("total"), F.sum(F.abs("total")).alias("size")
        )
    )
    case_ids = mart.read(DIM_CASE_TABLE).select(col("id").alias("case_id"))
    results_by_rule = {
        "dense_ids": _ids(facts),
        "unique_keys": facts.groupBy(*_TOTAL_KEY, "period").agg(
            (count("*") > 1).alias("fails")
        ),
        "known_areas": _check_foreign_key(totals, "area_id", _dimension_areas(mart)),
        "known_cases": _check_foreign_key(totals, "case_id", case_ids),
        "staged_totals": _reconcile_totals(
            totals, _staged_totals(staged, read_entries(catalog))
        ),
    }
    summaries = (
        results.groupBy("fact").agg(
            lit(rule).alias("rule"),
            count("*").alias("checked"),
            count_if("fails").alias("failed"),
        )
        for rule, results in results_by_rule.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _ids(facts: DataFrame) -> DataFrame:
    # Safe to broadcast: there is one row per fact table, regardless of table size.
    row_counts = broadcast(facts.groupBy("fact").agg(count("*").alias("rows")))
    is_valid_id = col("id").between(1, col("rows")) & (col("count") == 1)
    id_counts = facts.groupBy("fact", "id").count().join(row_counts, "fact")
    return id_counts.withColumn("fails", _is_false_or_null(is_valid_id))


def _dimension_areas(mart: Store) -> DataFrame:
    areas_per_fact = (
        mart.read(f"dim_{fact.level}").select(
            lit(fact.table).alias("fact"), col(fact.area_id).alias("area_id")
        )
        for fact in FACTS
    )
    return reduce(DataFrame.unionByName, areas_per_fact)


def _check_foreign_key(
    totals: DataFrame, column: str, dimension: DataFrame
) -> DataFrame:
    foreign_keys = totals.select("fact", column).distinct()
    dimension_keys = dimension.distinct().withColumn("is_listed", lit(True))
    joined = null_safe_join(foreign_keys, dimension_keys, dimension.columns, "left")
    return joined.withColumn("fails", _is_false_or_null(col("is_listed")))


def _staged_totals(staged: DataFrame, catalog: Sequence[Measure]) -> DataFrame:
    measure_columns = [measure.column for measure in catalog]
    area_totals = sum_measures(staged, ["kode_prov", "kode_kab"], measure_columns)
    fact_keys = array(
        *(
            struct(lit(fact.table).alias("fact"), col(fact.area_code).alias("area_id"))
            for fact in FACTS
        )
    )
    totals = sum_measures(
        area_totals.select("*", inline(fact_keys)), ["fact", "area_id"], measure_columns
    )
    return unpivot_by_catalog(
        totals, ["fact", "area_id"], catalog, staged_total="double({column})"
    )


def _reconcile_totals(stored: DataFrame, staged: DataFrame) -> DataFrame:
    joined = null_safe_join(
        stored.withColumn("is_stored", lit(True)),
        staged.withColumn("is_staged", lit(True)),
        _TOTAL_KEY,
        "full",
    )
    total = col("total")
    staged_total = col("staged_total")
    is_close = F.abs(total - staged_total) <= col("size") * _ROUNDING_TOLERANCE
    is_match = (
        col("is_stored")
        & col("is_staged")
        & (total.eqNullSafe(staged_total) | is_close)
    )
    return joined.withColumn("fails", _is_false_or_null(is_match))


def _is_false_or_null(condition: Column) -> Column:
    """Return true where ``condition`` is false or null."""
    return ~condition.eqNullSafe(True)
