"""Exact top-k search by inner product, using the MaxScore algorithm.

Turtle and Flood, "Query Evaluation: Strategies and Optimizations" (1995). A term's posting list
gives an upper bound on its score contribution. Terms whose bounds sum to less than the k-th best
score are *non-essential*: a row with only those terms cannot enter the top k. Only the essential
posting lists are traversed, and the others are probed for rows that can still reach the threshold.

Vectors are sparse maps from integer terms to integer weights, which may be negative. Candidates are
hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one
shard, runs one block of queries, and returns k rows per query, which Spark merges.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from starmart.llm.arrays import is_run_start, sizes_to_offsets, run_offsets

_LOWEST = int(np.iinfo(np.int64).min)
_HIGHEST = int(np.iinfo(np.int64).max)


def quantize_embedding(embedding: Column, scale: int) -> Column:
    """Quantize a dense vector into a map from each dimension to ``floor(scale * x)``.

    Returns null if the vector is null or any of its components is null or not finite.
    """
    values = embedding.cast("array<double>")
    is_finite = forall(values, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    dimensions = transform(values, lambda _, index: index.cast("long"))
    weights = transform(values, lambda x: floor(x * scale))
    return when(is_finite, map_from_arrays(dimensions, weights))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_own: bool = False,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs need a ``vec_id`` and a ``vector`` of type ``map<long, long>``; other columns are
    ignored. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by
    ascending id. ``exclude_own`` excludes the candidate with the same id as the query.

    Rows with a null id or vector are dropped. Null or missing weights count as 0, so rows without
    a common term score 0. Rows are deduplicated by id deterministically. The result is empty if
    either input is empty. The job fails if a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_shards = max(math.ceil(candidates.count() / shard_rows), 1)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        index = ShardIndex(Vectors.of(shard))
        results = [np.empty((3, 0), np.int64)]
        for query_id, query in Vectors.of(block).each():
            ids, scores = index.search(query, k, query_id if exclude_own else None)
            results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    query_groups = _replicate_to_grid(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    candidate_groups = _replicate_to_grid(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = map_filter(
        col("vector").cast("map<long, long>"), lambda _, weight: weight != 0
    )
    df = df.select(col("vec_id").cast("long"), vector.alias("vector")).dropna()
    return df.select(
        "vec_id",
        map_keys("vector").alias("terms"),
        map_values("vector").alias("weights"),
    ).withColumn("version", xxhash64("terms", "weights"))


def _replicate_to_grid(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash rows into buckets by id and replicate them for each bucket of the other table."""
    bucketed = df.withColumn(
        bucket_col, pmod(xxhash64("vec_id"), num_buckets).cast("int")
    )
    return bucketed.withColumn(
        replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
    )


class Vectors(NamedTuple):
    """Sparse vectors sorted by id, with their terms and weights stored in flat arrays."""

    ids: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Vectors":
        order = np.lexsort((table["version"].to_numpy(), table["vec_id"].to_numpy()))
        table = table.take(order[is_run_start(table["vec_id"].to_numpy()[order])])
        terms, weights = (
            pc.list_flatten(table[name]).to_numpy() for name in ("terms", "weights")
        )
        sizes = pc.list_value_length(table["terms"]).to_numpy()
        return cls(table["vec_id"].to_numpy(), sizes, terms, weights)

    def each(self) -> Iterator[tuple[int, dict[int, int]]]:
        offsets = sizes_to_offsets(self.sizes)
        for vec_id, start, stop in zip(self.ids.tolist(), offsets, offsets[1:]):
            span = slice(start, stop)
            yield vec_id, dict(
                zip(self.terms[span].tolist(), self.weights[span].tolist())
            )


class Postings:
    """One term's posting list within a shard: ascending row indices and their weights."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray):
        self.rows, self.weights = rows, weights
        self._extremes = int(weights.min()), int(weights.max())
        self._by_weight = rows[np.argsort(weights)]

    def bound(self, query_weight: int) -> int:
        """Return the term's maximum score contribution. Rows without the term get 0."""
        return max(
            0, query_weight * self._extremes[0], query_weight * self._extremes[1]
        )

    def champions(self, query_weight: int, count: int) -> np.ndarray:
        """Return the champion list: the ``count`` rows with the highest score contribution."""
        return self._by_weight[-count:] if query_weight > 0 else self._by_weight[:count]

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the weights of ``rows`` by binary search, returning 0 for absent rows."""
        idx = np.searchsorted(self.rows, rows)
        return self.weights.take(idx, mode="clip") * (
            self.rows.take(idx, mode="clip") == rows
        )


class ShardIndex:
    """The inverted index of one shard."""

    def __init__(self, vectors: Vectors):
        order = np.argsort(vectors.terms, kind="stable")
        offsets = run_offsets(vectors.terms[order])
        self._ids = vectors.ids
        self._rows = np.repeat(np.arange(len(vectors.ids)), vectors.sizes)[order]
        self._weights = vectors.weights[order]
        self._terms = vectors.terms[order[offsets[:-1]]]
        self._bounds = offsets
        self._opened: dict[int, Postings | None] = {}

    def search(
        self, query: dict[int, int], k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows."""
        terms = [
            (p, weight) for term, weight in query.items() if (p := self._postings(term))
        ]
        if (
            sum(max(p.bound(weight), p.bound(-weight)) for p, weight in terms)
            > _HIGHEST
        ):
            raise OverflowError("scores may not fit in 64 bits; scale the weights down")
        terms.sort(key=lambda term: term[0].bound(term[1]))
        # upper_bounds[i] is the maximum total contribution of the i terms with the lowest bounds.
        upper_bounds = sizes_to_offsets(
            np.array([p.bound(weight) for p, weight in terms], np.int64)
        )
        threshold = self._first_threshold(terms, k, excluded_id)
        num_non_essential = int(np.searchsorted(upper_bounds[1:], threshold))

        scores = np.zeros(len(self._ids), np.int64)
        for postings, weight in terms[num_non_essential:]:
            np.add.at(scores, postings.rows, weight * postings.weights)
        # Keep rows that can only match the threshold, since they may win the tie-break on id.
        rows = np.flatnonzero(scores + upper_bounds[num_non_essential] >= threshold)
        rows = rows[self._ids[rows] != excluded_id]
        scores = scores[rows]
        for i in reversed(range(num_non_essential)):
            postings, weight = terms[i]
            scores += weight * postings.probe(rows)
            is_competitive = scores + upper_bounds[i] >= threshold
            rows = rows[is_competitive]
            scores = scores[is_competitive]
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return self._ids[rows[top_indices]], scores[top_indices]

    def _first_threshold(
        self, terms: list[tuple[Postings, int]], k: int, excluded_id: int | None
    ) -> int:
        """Return a lower bound on the k-th best score by fully scoring the champion lists."""
        champions = [postings.champions(weight, k + 1) for postings, weight in terms]
        rows = np.unique(np.concatenate([self._rows[:0], *champions]))
        rows = rows[self._ids[rows] != excluded_id]
        if len(rows) < k:
            return _LOWEST
        scores = sum(weight * postings.probe(rows) for postings, weight in terms)
        return int(np.partition(scores, -k)[-k])

    def _postings(self, term: int) -> Postings | None:
        if term not in self._opened:
            start, stop = (
                np.searchsorted(self._terms, term, side) for side in ("left", "right")
            )
            span = slice(self._bounds[start], self._bounds[stop])
            postings = (
                Postings(self._rows[span], self._weights[span])
                if stop > start
                else None
            )
            self._opened[term] = postings
        return self._opened[term]
