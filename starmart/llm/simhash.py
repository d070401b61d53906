"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

If two fingerprints are within a small Hamming distance, at least one of their segments is within a
proportionally smaller one (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing",
2012). Each segment is therefore indexed separately, each fingerprint probes the small Hamming ball
around its own segment, and candidates are verified on all 64 bits. There are no false negatives.

Hamming balls are enumerated inside tasks rather than shuffled. A probe within radius r flips bits
in at most r of a segment's 2r blocks and leaves the other r unchanged, so those blocks serve as a
partition key that colocates both ends of an edge. A distance of four bits over two segments needs
eight such probe groups.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import chain, combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from starmart.llm.arrays import bounded_slices, concat_ranges, run_offsets
from starmart.llm.words import as_bytes, batched_text_udf
from starmart.operators.graph import connected_components
from starmart.operators.joins import skew_join
from starmart.workspace import spill

_SEED = 42
_HASHES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 20


def simhash_components(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (64 bits as a signed long) and
    ``component_id``, the smallest document ID in its component. Other columns are ignored.

    Null texts and texts without words have fingerprint 0 and are matched like any other. IDs only
    label rows, so duplicate or null IDs do not affect edges; a component whose IDs are all null has
    a null label. Empty input yields empty output. Exact duplicates share a fingerprint, which is
    searched only once.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in as_bytes(texts)], pa.int64()
        )

    fingerprint_col = batched_text_udf(simhash, "long")(col("text").cast("string"))
    hashed_df = spill(documents.select("doc_id", fingerprint_col.alias("fingerprint")))
    distinct_df = spill(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots_df = connected_components(build_hamming_edges(distinct_df, max_distance))
    members_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members_df = members_df.withColumn("root", coalesce("root", "fingerprint"))
    labels_df = members_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components_df = skew_join(members_df, labels_df, ["root"]).select(
        "fingerprint", "component_id"
    )
    return skew_join(hashed_df, components_df, ["fingerprint"])


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text shorter than ``shingle_words`` is a single shingle.
    """
    words = text.lower().split()
    offsets = range(min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, offset, None) for offset in offsets)))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int | None = None,
    slice_rows: int = 50_000,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all pairs within ``max_distance``.

    The input fingerprints must be distinct. ``n_segments`` defaults to the smallest count that
    keeps every search radius at most 2, because long segments stay selective across billions of
    fingerprints.

    Each probe group hash-partitions the fingerprints into cells. Cells skewed by near-duplicates
    are split into slices of about ``slice_rows`` fingerprints, with one task per pair of slices, so
    a task processes at most two slices. Each task returns a spanning forest, which has fewer edges
    than the task has fingerprints.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    probe_groups = list(
        plan_probe_groups(max_distance, n_segments or max_distance // 3 + 1)
    )
    # Target an average cell size of half a slice so that only skewed cells are split.
    n_cells = max(math.ceil(2 * fingerprints.count() / slice_rows), 1)
    fingerprint_col = col("fingerprint")
    keys = (
        fingerprint_col.bitwiseAND(lit(_to_signed_int64(group.fixed)))
        for group in probe_groups
    )
    cell_by_group = array(*(pmod(xxhash64(key), n_cells) for key in keys))
    cells_df = fingerprints.select(
        fingerprint_col, posexplode(cell_by_group).alias("route", "cell")
    )
    slice_counts_df = cells_df.groupBy("route", "cell").agg(
        ceil(count("*") / slice_rows).alias("slices")
    )
    slice_pairs_df = (
        skew_join(cells_df, slice_counts_df, ["route", "cell"])
        .withColumn("own", pmod(F.hash(fingerprint_col), col("slices")))
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
        .select("route", "cell", "low", "high", "own", "fingerprint")
    )

    def build_forest(table: pa.Table) -> pa.Table:
        table = table.sort_by("fingerprint")
        values, slice_ids, low, high = (
            table[c].to_numpy() for c in ("fingerprint", "own", "low", "high")
        )
        probe_rows = np.flatnonzero(slice_ids == low)
        build_rows = np.flatnonzero(slice_ids == high)
        group = probe_groups[table["route"][0].as_py()]
        roots = np.arange(len(values))
        for left, right in _table_matches(
            values.view(np.uint64), probe_rows, build_rows, group
        ):
            is_match = (
                np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
                <= max_distance
            )
            _union_components(roots, left[is_match], right[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        return pa.table({"a": values[non_roots], "b": values[roots[non_roots]]})

    return slice_pairs_df.groupBy("route", "cell", "low", "high").applyInArrow(
        build_forest, "a long, b long"
    )


class ProbeGroup(NamedTuple):
    """XOR masks (``flips``) in a ``segment``'s Hamming ball that preserve the ``fixed`` bits."""

    segment: int
    fixed: int
    flips: list[int]


def plan_probe_groups(max_distance: int, n_segments: int) -> Iterator[ProbeGroup]:
    """Yield probe groups that together cover each segment's Hamming ball exactly once.

    The sum of ``radius + 1`` over all segments exceeds ``max_distance``, so by the pigeonhole
    principle every pair within that distance falls inside at least one ball.
    """
    for index in range(min(n_segments, max_distance + 1)):
        bits = range(64 * index // n_segments, 64 * (index + 1) // n_segments)
        radius = (max_distance - index) // n_segments
        blocks = [bits[offset :: 2 * radius] for offset in range(2 * radius)]
        seen: set[int] = set()
        for free_blocks in combinations(blocks, radius):
            free_bits = list(chain(*free_blocks))
            ball = {
                _bitmask(subset)
                for size in range(radius + 1)
                for subset in combinations(free_bits, size)
            }
            yield ProbeGroup(
                _bitmask(bits),
                _bitmask(bits) & ~_bitmask(free_bits),
                sorted(ball - seen),
            )
            seen |= ball


def _table_matches(
    values: np.ndarray,
    probe_rows: np.ndarray,
    build_rows: np.ndarray,
    group: ProbeGroup,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (probe, build) row indices whose segments differ by a flip mask."""
    if not len(build_rows):
        return
    keys = values & np.uint64(group.segment)
    is_self_join = np.array_equal(probe_rows, build_rows)
    probe_rows, build_rows = (
        rows[np.argsort(keys[rows])] for rows in (probe_rows, build_rows)
    )
    offsets = run_offsets(keys[build_rows])
    build_keys = keys[build_rows[offsets[:-1]]]
    probe_keys = keys[probe_rows]
    for flip in group.flips:
        lookup_keys = probe_keys ^ np.uint64(flip)
        slots = np.searchsorted(build_keys, lookup_keys) % len(build_keys)
        is_match = build_keys[slots] == lookup_keys
        if is_self_join:
            is_match &= lookup_keys >= probe_keys
        matched_rows = probe_rows[is_match]
        slots = slots[is_match]
        starts = offsets[slots]
        sizes = offsets[slots + 1] - offsets[slots]
        for batch in bounded_slices(sizes, _PAIRS_PER_BATCH):
            yield np.repeat(matched_rows[batch], sizes[batch]), build_rows[
                concat_ranges(starts[batch], sizes[batch])
            ]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, pointing every node at its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _bitmask(bits: Iterable[int]) -> int:
    return sum(1 << bit for bit in bits)


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)
