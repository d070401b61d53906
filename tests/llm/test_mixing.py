"""Test Pfair mixing against a sequential earliest-deadline-first (EDF) reference scheduler."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from starmart.llm.deadlines import earliest_deadline_first
from starmart.llm.mixing import (
    SourceWeights,
    document_sizes,
    mix_sources,
    temperature_targets,
    to_integer_weights,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import row_multiset, executed_plan, table

SIZES_SCHEMA = "doc_id long, source string, size long"


def reference_schedule(
    weights: dict[str, Fraction], block_counts: Counter
) -> list[tuple[str, int]]:
    served, schedule = Counter(), []
    while True:
        released = [
            s
            for s in sorted(weights)
            if math.floor(served[s] / weights[s]) <= len(schedule)
        ]
        source = min(released, key=lambda s: math.ceil((served[s] + 1) / weights[s]))
        if served[source] == block_counts[source]:
            return schedule
        schedule.append((source, served[source]))
        served[source] += 1


@pytest.mark.parametrize(
    "shares", [[1, 1, 1], [5, 3, 2], [61, 7, 5, 3, 3, 2, 1, 1, 1, 1, 1], [4]]
)
def test_mix_matches_edf_schedule_with_lag_under_one_block(spark, shares):
    rng = random.Random(0)
    weights = {
        f"s{i:02}": Fraction(share, sum(shares)) for i, share in enumerate(shares)
    }
    sources = rng.choices(list(weights), shares, k=1500)
    rows = [(i, source, rng.randint(1, 60)) for i, source in enumerate(sources)]
    targets = SourceWeights(
        {source: float(weight) for source, weight in weights.items()}
    )
    parts = mix_sources(
        table(spark, SIZES_SCHEMA, rows), targets, block_size=100
    ).collect()
    block_counts = Counter(
        source for source, _ in {(part.source, part.block) for part in parts}
    )
    mix = sorted(
        {(part.slot, (part.source, part.block)) for part in parts if part.in_mix}
    )
    assert mix == list(enumerate(reference_schedule(weights, block_counts))) and len(
        mix
    ) > sum(shares)
    assert all(part.release <= part.slot < part.deadline for part in parts)
    served = Counter()
    for slot, (source, _) in mix:
        served[source] += 1
        assert all(
            abs(served[s] - weight * (slot + 1)) < 1 for s, weight in weights.items()
        )


def test_blocks_are_full_and_documents_complete_regardless_of_partitioning(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 4}", 1 + i * 37 % 90) for i in range(600)]
    sizes = table(spark, SIZES_SCHEMA, [*rows, (600, "hot", 100_000)])
    targets = SourceWeights({"hot": 1}, others=1)
    parts = mix_sources(sizes, targets, block_size=64)
    assert row_multiset(parts) == row_multiset(
        mix_sources(sizes.repartition(5), targets, block_size=64)
    )
    assert not re.search("Python|Arrow|Pandas", executed_plan(parts))
    lane_offsets, doc_offsets = Counter(), Counter()
    for part in parts.orderBy("slot", "offset").collect():
        assert part.block * 64 + part.offset == lane_offsets[part.lane]
        assert part.offset + part.length <= 64
        assert part.start == doc_offsets[part.doc_id]
        lane_offsets[part.lane] += part.length
        doc_offsets[part.doc_id] += part.length
    assert doc_offsets == {row.doc_id: row.size for row in sizes.collect()}


def test_handles_nulls_duplicates_and_unweighted_or_empty_sources(spark):
    rows = [
        (1, None, "a"),
        (1, None, "a"),
        (None, "", None),
        (2, "", None),
        (3, "é", "unlisted"),
    ]
    docs = table(spark, "doc_id long, text string, source string", rows)
    sizes = document_sizes(with_conflicting_columns(docs, "size"))
    sizes = with_conflicting_columns(sizes, "lane", "slot")
    parts = mix_sources(
        sizes, SourceWeights({"a": 1, None: 1, "absent": 5}), block_size=1
    )
    assert row_multiset(parts, "source", "slot", "in_mix") == row_multiset(
        [("a", 0, True), (None, 1, True), ("a", 2, True), (None, 3, True)]
        + [("unlisted", None, False)] * 3
    )


def test_temperature_downsamples_dominant_source_and_tiny_source_does_not_truncate_mix(
    spark,
):
    sources = ["hot"] * 9000 + [f"s{i % 3}" for i in range(3000)] + [None]
    sizes = table(
        spark, SIZES_SCHEMA, [(i, source, 10) for i, source in enumerate(sources)]
    )
    mixed = mix_sources(sizes, temperature_targets(sizes), block_size=10).where(
        "in_mix"
    )
    counts = dict(mixed.groupBy("source").count().collect())
    assert counts["hot"] == pytest.approx(6000, rel=0.02)
    assert all(counts[f"s{i}"] > 990 for i in range(3))


def assert_shares_within_one_block(parts: list, shares: dict[str, int]) -> None:
    period, served = sum(shares.values()), Counter()
    assert len({part.lane for part in parts}) == len(shares)
    assert all(
        math.isclose(part.weight, shares[part.source] / period) for part in parts
    )
    assert all(part.release <= part.slot < part.deadline for part in parts)
    mix = sorted({(part.slot, part.source) for part in parts if part.in_mix})
    assert [slot for slot, _ in mix] == list(range(len(mix))) and len(mix) >= period
    # A source's lag is highest just before one of its slots and lowest just after it.
    for slot, source in mix:
        assert abs(served[source] * period - shares[source] * slot) < period
        served[source] += 1
        assert abs(served[source] * period - shares[source] * (slot + 1)) < period
    assert all(
        abs(served[s] * period - share * len(mix)) < period
        for s, share in shares.items()
    )


def test_many_skewed_sources_meet_targets_with_lag_under_one_block(spark):
    counts = {f"s{i:03}": 1 + 3000 // (i + 1) + i % 7 for i in range(1000)}
    sources = Counter(counts).elements()
    sizes = table(
        spark, SIZES_SCHEMA, [(i, source, 10) for i, source in enumerate(sources)]
    )
    parts = mix_sources(sizes, temperature_targets(sizes), block_size=30).collect()
    scale = sum(counts.values()) / sum(map(math.sqrt, counts.values()))
    target_counts = {
        s: min(count, math.ceil(math.sqrt(count) * scale))
        for s, count in counts.items()
    }
    assert Counter(part.source for part in parts if part.in_mix) == target_counts
    assert_shares_within_one_block(
        parts, {s: math.ceil(count / 3) for s, count in target_counts.items()}
    )


@pytest.mark.parametrize("listed", [None, 0, 5000])
def test_assigns_one_lane_per_source_at_high_cardinality(spark, listed):
    hosts = [f"host{i}" for i in range(5000)]
    sizes = table(spark, SIZES_SCHEMA, [(i, host, 5) for i, host in enumerate(hosts)])
    weights = dict.fromkeys(hosts[:listed], 1)
    targets = (
        temperature_targets(sizes)
        if listed is None
        else SourceWeights(weights, others=1)
    )
    assert_shares_within_one_block(
        mix_sources(sizes, targets).collect(), dict.fromkeys(hosts, 1)
    )


def test_edf_with_small_bands_and_spans_matches_sequential_schedule(spark):
    rng = random.Random(1)
    releases = [
        rng.choice([0, 700, rng.randrange(900), rng.randrange(400)]) for _ in range(600)
    ]
    jobs = [
        (release + rng.randint(1, 300), job, release)
        for job, release in enumerate(releases)
    ]
    pending, expected = sorted(jobs), []
    for slot in range(1500):
        if next_job := next((job for job in pending if job[2] <= slot), None):
            pending.remove(next_job)
            expected.append((*next_job, slot))
    jobs_df = table(spark, "deadline long, job long, release long", jobs)
    assert row_multiset(
        earliest_deadline_first(jobs_df, ["job"], band_jobs=3, span=7)
    ) == row_multiset(expected)


def test_empty_input_produces_empty_mix(spark):
    sizes = table(spark, SIZES_SCHEMA, [])
    assert mix_sources(sizes, temperature_targets(sizes)).collect() == []


def test_converts_weights_to_integers_and_rejects_nan():
    assert to_integer_weights([0.2, 0.0, 0.7, 0.1]) == [2, 0, 7, 1]
    assert to_integer_weights([math.pi, 1, 1e-9]) == [3257934527, 1037032768, 1]
    with pytest.raises(ValueError):
        SourceWeights({"a": math.nan})
