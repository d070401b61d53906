"""Test SimHash connected components against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from starmart.llm.simhash import (
    fingerprint,
    build_hamming_edges,
    plan_probe_groups,
    simhash_components,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import row_multiset, table

ALL_BITS = 2**64 - 1


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def distance(a: int, b: int) -> int:
    return ((a ^ b) & ALL_BITS).bit_count()


def test_components_match_brute_force(spark):
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(12):
        words = prose(seed, 300).split()
        for edit in range(8):
            words[edit * 37] = f"edit{edit}"
            texts.append(" ".join(words))
    texts += [texts[-1].upper(), texts[-1].replace(" ", "\n\t")]
    expected = dict(enumerate(map(plain_fingerprint, texts)))
    pairs = combinations(expected, 2)
    close_pairs = [(a, b) for a, b in pairs if distance(expected[a], expected[b]) <= 4]
    rows = simhash_components(documents(spark, texts)).collect()
    assert {row.doc_id: row.fingerprint & ALL_BITS for row in rows} == expected
    assert {row.doc_id: row.component_id for row in rows} == reference_components(
        expected, close_pairs
    )
    assert any(
        distance(row.fingerprint, expected[row.component_id]) > 4 for row in rows
    )


@pytest.mark.parametrize(
    "limit, segments, slice_rows",
    [(4, None, 50_000), (4, None, 80), (4, 3, 200), (7, None, 500)],
)
def test_edges_preserve_connectivity_in_skewed_buckets_and_at_max_distance(
    spark, limit, segments, slice_rows
):
    rng = random.Random(limit)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    fingerprints = {flip_random_bits(centre, rng.randrange(9)) for _ in range(400)}
    for _ in range(200):
        value = rng.getrandbits(64)
        fingerprints |= {
            value,
            flip_random_bits(value, limit),
            flip_random_bits(value, limit + 1),
        }
    fingerprints = [value - 2**63 for value in fingerprints]
    df = table(spark, "fingerprint long", [(value,) for value in fingerprints])
    edges = build_hamming_edges(df, limit, segments, slice_rows).collect()
    close_pairs = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= limit
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, close_pairs
    )


def test_probe_groups_cover_each_flip_once_and_preserve_fixed_bits():
    probe_groups = list(plan_probe_groups(4, 2))
    flips = [(group.segment, flip) for group in probe_groups for flip in group.flips]
    assert len(probe_groups) == 8 and len(flips) == len(set(flips)) == (
        1 + 32 + 496
    ) + (1 + 32)
    assert not any(flip & group.fixed for group in probe_groups for flip in group.flips)


def test_fingerprint_does_not_truncate_long_text():
    text = prose(1, 30_000) + " tail" * 70_000
    assert fingerprint(text.encode(), 4) & ALL_BITS == plain_fingerprint("tail " * 4)


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    text_a, text_b, text_c = (prose(seed, 40) for seed in range(3))
    df = make_documents_df(
        spark,
        [
            (7, text_a),
            (7, text_a),
            (None, text_a),
            (7, text_b),
            (3, text_b),
            (None, text_c),
        ],
    )
    components_df = simhash_components(
        with_conflicting_columns(df, "fingerprint", "component_id", "root")
    )
    assert row_multiset(components_df, "doc_id", "component_id") == row_multiset(
        [(7, 7), (7, 7), (None, 7), (7, 3), (3, 3), (None, None)]
    )


def test_handles_empty_input(spark):
    assert simhash_components(documents(spark, [])).collect() == []
