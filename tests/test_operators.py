import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, levenshtein, lit
from pyspark.sql.types import StructType

from starmart.catalog import Measure
from starmart.errors import ConvergenceError, SchemaError
from starmart.operators import reshape
from starmart.operators.graph import resolve_chains, connected_components
from starmart.operators.joins import null_safe_join
from starmart.operators.numbering import add_row_numbers, with_cumulative_weight
from starmart.operators.picks import latest_per_key, most_frequent
from starmart.operators.similarity import fuzzy_join
from starmart.operators.smoothing import smooth_rates
from starmart.operators.star import build_fact
from starmart.session import settings
from tests.support import row_multiset, table

TEXTS_SCHEMA = "group string, text string"


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small tables keep multiple partitions, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_conform_to_schema_orders_and_casts_columns_by_name(spark):
    df = table(spark, "`a.b` bigint, extra string, code bigint", [(1, "x", 32)])
    conformed_df = reshape.conform_to_schema(
        df, StructType.fromDDL("code string, `a.b` double")
    )
    assert conformed_df.dtypes == [("code", "string"), ("a.b", "double")]
    assert row_multiset(conformed_df) == row_multiset([("32", 1.0)])
    with pytest.raises(SchemaError, match="absent"):
        reshape.conform_to_schema(df, StructType.fromDDL("absent string"))


def test_column_names_are_not_evaluated_as_sql_expressions(spark):
    column_name = "a`) + sum(`b {place}"
    schema = (
        StructType()
        .add("k", "string")
        .add(column_name, "long")
        .add("a", "long")
        .add("b", "long")
    )
    fact_df = build_fact(
        table(spark, schema, [("x", 1, 20, 300)]),
        [Measure(1, column_name)],
        "k",
        "k",
        "day",
    )
    assert row_multiset(fact_df, "total") == row_multiset([(1.0,)])


@pytest.mark.parametrize(
    "date_type, when",
    [("date", date(2021, 3, 31)), ("timestamp_ntz", datetime(2021, 3, 31, 23, 59))],
)
def test_build_fact_supports_date_and_timestamp_columns(spark, date_type, when):
    df = table(
        spark,
        f"shop int, sold {date_type}, id double, total bigint",
        [
            (10, when, float("nan"), 2**53),
            (10, when, 1.5, 1),
            (10, when, 1.0, 1),
            (9, None, None, 0),
        ],
    )
    catalog = [Measure(10, "id"), Measure(2, "total")]
    for grain, period in {
        "day": "2021-03-31",
        "month": "2021-03",
        "year": "2021",
    }.items():
        assert row_multiset(
            build_fact(df, catalog, "shop", "sold", grain)
        ) == row_multiset(
            [
                (1, "10", 2, period, 2.0**53 + 2),
                (2, "9", 2, None, 0.0),
                (3, "10", 10, period, 2.5),
                (4, "9", 10, None, None),
            ]
        )


@pytest.mark.parametrize(
    "catalog, complaint",
    [
        ([Measure(1, "absent")], "absent"),
        ([Measure(1, "k")], "no sum"),
        ([Measure(1, "a"), Measure(1, "b")], "repeats"),
        ([], "empty"),
    ],
)
def test_build_fact_rejects_invalid_catalog(spark, catalog, complaint):
    df = table(spark, "k string, a bigint, b bigint", [("x", 1, 2)])
    with pytest.raises(SchemaError, match=complaint):
        build_fact(df, catalog, "k", "k", "day")


def test_null_safe_join_matches_null_keys(spark):
    left_df = table(spark, "k string, a int", [(None, 1), ("", 2)])
    right_df = table(spark, "k string, b int", [(None, 3), ("r", 4)])
    assert row_multiset(
        null_safe_join(left_df, right_df, ["k"], "anti")
    ) == row_multiset([("", 2)])
    assert row_multiset(
        null_safe_join(left_df, right_df, ["k"], "full")
    ) == row_multiset([(None, 1, 3), ("", 2, None), ("r", None, 4)])


def test_most_frequent_and_latest_per_key_select_whole_rows_and_break_ties_nulls_last(
    spark,
):
    df = table(
        spark, "k int, n int, name string", [(1, 2, None), (1, 2, "b"), (1, None, "a")]
    )
    assert df.agg(most_frequent(col("n"), "name")["name"]).first()[0] == "b"
    assert row_multiset(latest_per_key(df, ["k"], ["n", "name"])) == row_multiset(
        [(1, 2, "b")]
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_follow_code_point_order_regardless_of_partitioning(
    spark, many_partitions, partitions
):
    keys = sorted(
        [str(number) for number in range(500)] + ["", "Z", "a", "\uffff", "\U0001f33a"]
    )
    df = table(spark, "k string", [(key,) for key in [None, *reversed(keys)]])
    numbered_df, row_count = add_row_numbers(df.repartition(partitions), ["k"])
    assert (numbered_df.rdd.getNumPartitions() > 1) == (partitions > 1)
    assert row_count == len(keys) + 1
    assert row_multiset(numbered_df, "id", "k") == row_multiset(
        enumerate([*keys, None], start=1)
    )


def test_cumulative_weights_carry_across_range_partitions(spark, many_partitions):
    rng = random.Random(1)
    rows = [
        (rng.choice(["big"] * 8 + ["small", None]), n, rng.randrange(5))
        for n in range(400)
    ]
    cumulative_df = with_cumulative_weight(
        table(spark, "g string, n int, w int", rows), ["g"], desc("n"), col("w")
    )
    assert row_multiset(
        cumulative_df, "n", "weight_before", "group_weight"
    ) == row_multiset(
        (
            n,
            sum(w for h, m, w in rows if h == g and m > n),
            sum(w for h, _, w in rows if h == g),
        )
        for g, n, _ in rows
    )


def test_connected_components_on_shuffled_path_star_and_random_graph(spark):
    rng = random.Random(2)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        *((rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(120)),
    ]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    components_df = connected_components(
        table(spark, "a bigint, b bigint", [*edges, *edges[:9], (1, None)])
    )
    assert row_multiset(components_df) == row_multiset(
        (node, root) for node, root in roots.items() if node != root
    )


def test_resolve_chains_finds_terminal_nodes_and_excludes_cycles(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(70)]
    cycles = [
        ("self", "self"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("into", "x"),
        ("far", "into"),
    ]
    edges_df = table(
        spark, "source string, target string", [*chain, *cycles, ("c70", None)]
    )
    assert row_multiset(resolve_chains(edges_df)) == row_multiset(
        (source, "c70") for source, _ in chain
    )


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        current = [row]
        for column, b in enumerate(right):
            current.append(
                min(
                    previous[column] + (a != b),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("crowd", [256, 0])
def test_fuzzy_join_matches_brute_force_comparison(spark, crowd):
    rng = random.Random(3)
    alphabet = "ab \u00e9\U0001f33a"

    def apply_random_edits(word: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(word) + 1)
            inserted = rng.choice(["", *alphabet])
            num_deleted = rng.randrange(2)
            word = word[:position] + inserted + word[position + num_deleted :]
        return word

    lengths = [*range(20), *range(20), 40, 41, 120]
    candidates = {
        (rng.choice("xy"), "".join(rng.choices(alphabet, k=n))) for n in lengths
    }
    queries = {
        (rng.choice([g, g, "x"]), apply_random_edits(word))
        for g, word in sorted(candidates) * 12
    }
    matches_df = fuzzy_join(
        table(spark, TEXTS_SCHEMA, queries),
        table(spark, TEXTS_SCHEMA, candidates),
        crowd,
    )
    distances = [
        (g, a, b, edit_distance(a, b))
        for g, a in queries
        for h, b in candidates
        if g == h
    ]
    assert row_multiset(matches_df) == row_multiset(
        pair for pair in distances if pair[-1] <= 2
    )


def test_fuzzy_join_prunes_candidates_with_long_common_suffix(spark, monkeypatch):
    rng = random.Random(9)
    suffix = ", a long official title that every district carries" * 3
    names = {"".join(rng.choices("abcdefghij", k=10)) + suffix for _ in range(300)}
    queries = {("x", name[1:]) for name in sorted(names)[::10]}
    original_levenshtein = levenshtein

    def capped_levenshtein(left, right, threshold):
        return least(original_levenshtein(left, right), lit(threshold + 1))

    monkeypatch.setattr(F, "levenshtein", capped_levenshtein)
    candidates_df = table(spark, TEXTS_SCHEMA, [("x", name) for name in names])
    compared_pairs = fuzzy_join(
        table(spark, TEXTS_SCHEMA, queries), candidates_df, crowd=16
    ).collect()
    assert {row.wanted for row in compared_pairs if row.distance == 1} == {
        text for _, text in queries
    }
    assert len(compared_pairs) < len(queries) * len(names) / 20


def make_smoothing_input(spark):
    rng = random.Random(4)
    nodes = [
        (n, rng.randrange(50), rng.choice([1e-5, 1e-4, 0.3, 2.0, 30.0]))
        for n in range(14)
    ]
    pairs = {(n, n + 1) for n in range(11)} | {(0, n) for n in range(2, 8)}
    edges = [*pairs, *((b, a) for a, b in pairs)]
    input_dfs = (
        table(spark, "node int, events bigint, exposure double", nodes),
        table(spark, "node int, neighbour int", edges),
    )
    return nodes, edges, input_dfs


def test_smoothed_rates_solve_linear_system_with_tiny_exposures(spark):
    nodes, edges, input_dfs = make_smoothing_input(spark)
    matrix = np.diag([exposure for *_, exposure in nodes])
    for node, neighbour in edges:
        weight = 1 / sum(source == node for source, _ in edges)
        matrix[node, node] += weight
        matrix[node, neighbour] -= weight
    expected_rates = np.linalg.solve(matrix, [events for _, events, _ in nodes])
    rates = [row.rate for row in smooth_rates(*input_dfs).orderBy("node").collect()]
    assert rates == pytest.approx(expected_rates, rel=1e-9, abs=1e-8)


def test_smooth_rates_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        smooth_rates(*make_smoothing_input(spark)[2], max_iterations=1)
