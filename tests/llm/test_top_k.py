"""Test MaxScore top-k retrieval against brute-force scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starmart.llm.top_k import Postings, ShardIndex, Vectors, quantize_embedding, top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import row_multiset, table

SCHEMA = "vec_id long, vector map<long, long>"


def brute_force(queries, candidates, k: int, exclude_self: bool) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in candidates
            if not (exclude_self and vec_id == query_id)
        )
        results += [
            (query_id, rank, match_id, -neg_score)
            for rank, (neg_score, match_id) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "terms, filled, weights, k",
    [
        (16, 16, (-900, 900), 10),
        (300, 5, (1, 50), 10),
        (6, 3, (-1, 1), 7),
        (40, 2, (-9, 9), 500),
    ],
    ids=["dense", "sparse", "ties", "fewer than k"],
)
def test_results_are_exact_across_shards_and_blocks(spark, terms, filled, weights, k):
    rng = random.Random(terms)
    vectors = [
        {term: rng.randint(*weights) for term in rng.sample(range(terms), filled)}
        for _ in range(300)
    ]
    candidates = list(enumerate([*vectors, {}, *[vectors[0]] * 150]))
    queries = candidates[::20]
    result_df = top_k(
        table(spark, SCHEMA, queries),
        table(spark, SCHEMA, candidates),
        k,
        True,
        150,
        10,
    )
    assert row_multiset(result_df) == row_multiset(
        brute_force(queries, candidates, k, True)
    )


def test_frequent_low_weight_term_is_only_probed_for_competitive_rows(monkeypatch):
    rows = [{0: 1, 1: 100 + i} if i % 100 == 0 else {0: 1} for i in range(5000)]
    entries = np.array([entry for row in rows for entry in row.items()])
    index = ShardIndex(
        Vectors(np.arange(5000), np.array(list(map(len, rows))), *entries.T)
    )
    probe_sizes, original_probe = [], Postings.probe

    def spy_probe(postings: Postings, rows: np.ndarray) -> np.ndarray:
        probe_sizes.append(len(rows))
        return original_probe(postings, rows)

    monkeypatch.setattr(Postings, "probe", spy_probe)
    ids, scores = index.search({0: 1, 1: 1}, k=3)
    assert (ids.tolist(), scores.tolist()) == ([4900, 4800, 4700], [5001, 4901, 4801])
    assert probe_sizes[-1] == 3 and max(probe_sizes) <= 8


def test_search_raises_on_potential_score_overflow():
    index = ShardIndex(Vectors(*(np.array([value]) for value in (0, 1, 0, 2**40))))
    with pytest.raises(OverflowError):
        index.search({0: -(2**40)}, k=1)


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, {0: 2, 1: None}),
        (1, {0: 2, 1: None}),
        (2, {0: -3}),
        (3, None),
        (None, {0: 9}),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, SCHEMA, rows), "shard", "terms", "score"
    )
    assert row_multiset(top_k(vectors_df, vectors_df)) == row_multiset(
        [(1, 1, 1, 4), (1, 2, 2, -6), (2, 1, 2, 9), (2, 2, 1, -6)]
    )
    empty_df = table(spark, SCHEMA, [])
    assert (
        top_k(vectors_df, empty_df).collect()
        == top_k(empty_df, vectors_df).collect()
        == []
    )


def test_quantization_rounds_down_and_returns_null_for_invalid_embeddings(spark):
    embeddings = [[0.5, -0.0001], [], None, [None, 1.0], [math.nan], [-math.inf]]
    df = table(
        spark, "embedding array<float>", [(embedding,) for embedding in embeddings]
    )
    vectors = [
        row[0]
        for row in df.select(quantize_embedding(col("embedding"), 1024)).collect()
    ]
    assert vectors == [{0: 512, 1: -1}, {}, None, None, None, None]
