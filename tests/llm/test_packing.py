"""Tests for best-fit sequence packing with multiple sequence lengths."""

import random
from collections import Counter

import pytest

from starmart.llm.packing import pack_best_fit, pack_sequences, transformer_costs
from tests.llm.corpus import with_conflicting_columns
from tests.support import row_multiset, table

LENGTHS_SCHEMA = "doc_id long, n_tokens long"
COSTS = transformer_costs([512, 1024, 2048, 4096])


def test_single_capacity_matches_best_fit_decreasing():
    rng = random.Random(0)
    sizes = sorted((rng.randint(1, 100) for _ in range(500)), reverse=True)
    loads, expected = [], []
    for size in sizes:
        candidate_bins = [i for i, load in enumerate(loads) if load + size <= 100]
        best_bin = max(candidate_bins, key=loads.__getitem__, default=len(loads))
        loads += [0] * (best_bin == len(loads))
        loads[best_bin] += size
        expected.append(best_bin)
    assert pack_best_fit(sizes, {100: 1.0})[0] == expected


def test_new_sequence_capacity_depends_on_costs_and_remaining_items():
    assert pack_best_fit([6, 6, 4, 4], {10: 10, 20: 22})[2] == [10, 10]
    assert pack_best_fit([6, 6, 4, 4], {10: 10, 20: 15})[2] == [20]
    assert pack_best_fit([6] * 6, {10: 10, 20: 22})[2] == [20, 20]


def test_underfilled_sequence_is_downsized():
    assert pack_best_fit([9, 9, 2], {10: 10, 11: 10.2, 20: 15})[2] == [20]
    assert pack_best_fit([7, 7, 7], {14: 14, 20: 17}) == (
        [0, 0, 1],
        [0, 7, 0],
        [14, 14],
    )


def test_packs_every_token_once_with_low_padding(spark):
    rng = random.Random(1)
    lengths = {i: 1 + int(rng.lognormvariate(6, 1.2)) for i in range(4000)} | {
        4000: 1_000_000
    }
    df = table(spark, LENGTHS_SCHEMA, lengths.items())
    packed_df = pack_sequences(df, COSTS, shard_pieces=1000)
    assert row_multiset(packed_df) == row_multiset(
        pack_sequences(df.repartition(7), COSTS, shard_pieces=1000)
    )
    pieces = packed_df.collect()
    sequence_tokens = Counter()
    doc_tokens = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_tokens[piece.sequence_id]
        sequence_tokens[piece.sequence_id] += piece.n_tokens
    for piece in sorted(pieces):
        assert piece.token_start == doc_tokens[piece.doc_id] == 4096 * piece.piece
        doc_tokens[piece.doc_id] += piece.n_tokens
        assert piece.capacity == min(
            size for size in COSTS if size >= sequence_tokens[piece.sequence_id]
        )
    capacities = {piece.sequence_id: piece.capacity for piece in pieces}
    assert doc_tokens == lengths and len(set(capacities.values())) > 2
    assert doc_tokens.total() > 0.99 * sum(capacities.values())


def test_sequence_ids_follow_order_columns(spark):
    df = table(spark, f"{LENGTHS_SCHEMA}, place int", [(i, 5, -i) for i in range(8)])
    packed_df = pack_sequences(df, {10: 1}, order=["place"], shard_pieces=2)
    assert row_multiset(packed_df, "doc_id", "sequence_id") == row_multiset(
        enumerate([7, 7, 5, 5, 3, 3, 1, 1])
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    df = table(
        spark, LENGTHS_SCHEMA, [(1, 4), (1, 4), (None, 2), (2, None), (3, 0), (4, -1)]
    )
    packed_df = pack_sequences(
        with_conflicting_columns(df, "piece", "order", "shard"), {10: 1}
    )
    assert row_multiset(packed_df, "doc_id", "offset") == row_multiset(
        [(1, 0), (1, 4), (None, 8)]
    )
    assert set(row_multiset(packed_df, "sequence_id")) == {(1,)}


def test_accepts_empty_input_and_rejects_empty_costs(spark):
    assert pack_sequences(table(spark, LENGTHS_SCHEMA, []), COSTS).collect() == []
    with pytest.raises(ValueError):
        pack_sequences(table(spark, LENGTHS_SCHEMA, []), {})
