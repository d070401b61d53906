"""Interleave sources to target weights with Pfair scheduling, using only DataFrame functions.

Baruah et al., "Proportionate Progress: A Notion of Fairness in Resource Allocation" (1996). Each
source's documents are shuffled and split into fixed-size blocks, and the mix is a sequence of slots
that hold one block each. Block k of a source with weight w is released at slot floor(k / w) and is
due before slot ceil((k + 1) / w). Each slot takes the released block with the earliest deadline.
After any t slots, each source's block count differs from w * t by less than one.

Every source is scheduled separately, regardless of its size or the number of sources. Sources and
blocks stay in DataFrames, and only totals are collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from starmart.llm.deadlines import earliest_deadline_first
from starmart.llm.expressions import integer_divide
from starmart.llm.words import byte_length
from starmart.operators.joins import null_safe_join
from starmart.operators.numbering import add_row_numbers, with_cumulative_weight
from starmart.workspace import spill

MAX_PERIOD = 1 << 32

# A block index multiplied by the sum of all shares can overflow 64 bits.
_WIDE_INTEGER = "decimal(38, 0)"


@dataclass(frozen=True)
class SourceWeights:
    """Relative weights by source, where the key ``None`` matches the null source.

    Unlisted sources split the ``others`` weight in proportion to their block counts.
    """

    weights: Mapping[str | None, float]
    others: float = 0.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.others)
        ):
            raise ValueError("weights must be finite and not negative")


def document_sizes(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` (text bytes plus one for a terminator)."""
    size = byte_length(col("text")) + 1
    return spill(
        documents.select("doc_id", col("source").cast("string"), size.alias("size"))
    )


def temperature_targets(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return a target ``amount`` per ``source``, proportional to its size raised to ``exponent``.

    Large sources are downsampled to that share of the corpus. Targets are capped at the source's
    size, so no data is repeated.
    """
    source_size = col("supply")
    totals = spill(_total_size_by_source(_normalize_sizes(sizes)))
    corpus_size, total_weight = totals.agg(
        F.sum(source_size), F.sum(source_size**exponent)
    ).first()
    scale = corpus_size / total_weight if corpus_size else 0.0
    amount = least(source_size, ceil(source_size**exponent * scale))
    return totals.select("source", amount.alias("amount"))


def mix_sources(
    sizes: DataFrame,
    targets: SourceWeights | DataFrame,
    block_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents, given their ``doc_id``, ``source`` and ``size`` in any unit.

    Documents are split into segments at block boundaries. Returns one row per segment: ``doc_id``,
    ``source``, the segment's ``start`` in the document, its ``length``, ``lane`` (source index),
    ``block`` and ``offset`` in the block, and the block's ``weight``, ``release``, ``deadline`` and
    ``slot``. Order by slot and offset to read the mix. It ends at the first slot whose source is
    exhausted, because the weights cannot be met beyond it; ``in_mix`` flags the rows before that.

    ``targets`` is either weights, or a DataFrame with one row per ``source`` and the ``amount`` to
    take from it. In the latter case, a source is weighted by the number of blocks needed to hold
    its amount, so an amount smaller than a block still gets a slot. Only segments that start within
    the amount are in the mix.

    Explicit weights are exact if they are ratios of small integers, and are otherwise rounded to
    about one part in ``MAX_PERIOD``. Weights of sources without documents are ignored. A source
    with no weight has null slots and is excluded from the mix. Deadline ties are broken by source
    order. A null or non-positive size counts as 1, null ids and duplicate rows are scheduled
    normally, and extra columns are ignored. Empty input produces empty output.

    Cumulative sizes are computed over sampled ranges, so a very large source spans many tasks.
    """
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    block = col("block")
    share = col("share")
    slot = col("slot")
    normalized = _normalize_sizes(sizes)
    allocations = _build_source_allocations(normalized, targets, block_size)
    period = lit(allocations.agg(F.sum(share)).first()[0]).cast(_WIDE_INTEGER)
    segments = spill(_split_into_blocks(normalized, block_size, seed))
    segments = null_safe_join(segments, allocations, ["source"])

    # Schedule a sentinel block past the end of each source; the earliest one ends the mix.
    sentinels = allocations.select(
        "lane", "share", "blocks", col("blocks").alias("block")
    )
    blocks = (
        segments.filter(col("offset") == 0)
        .select(*sentinels.columns)
        .unionByName(sentinels)
    )
    jobs = blocks.filter(share > 0).select(
        "lane",
        "block",
        (block == col("blocks")).alias("is_lacking"),
        integer_divide(block * period, share).alias("release"),
        _ceil_divide((block + 1) * period, share).alias("deadline"),
    )
    schedule = spill(earliest_deadline_first(jobs, ["lane"]))
    end_slot = schedule.filter("is_lacking").agg(F.min(slot)).first()[0] or 0

    within_target = coalesce(
        block * block_size + col("offset") < col("amount"), lit(True)
    )
    return segments.join(schedule, ["lane", "block"], "left").select(
        *("doc_id", "source", "start", "length", "lane", "block", "offset"),
        when(share > 0, share.cast("double") / period).alias("weight"),
        *("release", "deadline", "slot"),
        coalesce((slot < end_slot) & within_target, lit(False)).alias("in_mix"),
    )


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Convert weights to proportional integers. Only a weight of 0 maps to 0."""
    total = sum(weights)
    if not total:
        return [0] * len(weights)
    proportions = [weight / total for weight in weights]
    ratios = [
        Fraction(proportion).limit_denominator(MAX_PERIOD) for proportion in proportions
    ]
    period = math.lcm(*(ratio.denominator for ratio in ratios))
    if period > MAX_PERIOD or not all(map(math.isclose, ratios, proportions)):
        period = MAX_PERIOD
    return [
        max(round(proportion * period), 1) if proportion else 0
        for proportion in proportions
    ]


def _build_source_allocations(
    sizes: DataFrame, targets: SourceWeights | DataFrame, block_size: int
) -> DataFrame:
    """Return ``lane``, ``blocks``, ``share`` and a nullable ``amount`` for each ``source``."""
    n_blocks = _ceil_divide(col("supply"), block_size)
    sources = _total_size_by_source(sizes).select("source", n_blocks.alias("blocks"))
    if isinstance(targets, SourceWeights):
        shares = _with_shares(sources, targets).withColumn(
            "amount", lit(None).cast("long")
        )
    else:
        amount = greatest(ceil("amount").cast("long"), lit(0))
        amounts = targets.select(col("source").cast("string"), amount.alias("amount"))
        share = _ceil_divide(col("amount"), block_size).cast(_WIDE_INTEGER)
        shares = null_safe_join(sources, amounts, ["source"], "left").withColumn(
            "share", share
        )
    allocations, _ = add_row_numbers(shares, ["source"], "lane")
    return spill(allocations.withColumn("lane", (col("lane") - 1).cast("int")))


def _with_shares(sources: DataFrame, targets: SourceWeights) -> DataFrame:
    *listed_shares, others_share = to_integer_weights(
        [*targets.weights.values(), targets.others]
    )
    share_lookup = list(zip(targets.weights, listed_shares))
    share_lookup = sources.sparkSession.createDataFrame(
        share_lookup, "source string, share long"
    )
    sources = null_safe_join(sources, share_lookup, ["source"], "left")
    share = col("share").cast(_WIDE_INTEGER)
    n_blocks = col("blocks").cast(_WIDE_INTEGER)
    unlisted_blocks = (
        sources.filter(share.isNull()).agg(F.sum("blocks")).first()[0] or 1
    )
    return sources.withColumn(
        "share", coalesce(share * unlisted_blocks, n_blocks * others_share)
    )


def _ceil_divide(dividend: Column, divisor: Column | int) -> Column:
    return integer_divide(dividend + divisor - 1, divisor)


def _normalize_sizes(sizes: DataFrame) -> DataFrame:
    size = greatest(col("size").cast("long"), lit(1))
    return sizes.select("doc_id", col("source").cast("string"), size.alias("size"))


def _total_size_by_source(sizes: DataFrame) -> DataFrame:
    return sizes.groupBy("source").agg(F.sum("size").alias("supply"))


def _split_into_blocks(sizes: DataFrame, block_size: int, seed: int) -> DataFrame:
    sort_key = struct(xxhash64(lit(seed), "doc_id"), "doc_id", "source", "size")
    with_offsets = with_cumulative_weight(sizes, ["source"], sort_key, col("size"))
    start = col("weight_before")
    end = start + col("size")
    blocks = sequence(
        integer_divide(start, block_size), integer_divide(end - 1, block_size)
    )
    block_start = col("block") * block_size
    segment_start = greatest(start, block_start)
    return with_offsets.withColumn("block", explode(blocks)).select(
        "doc_id",
        "source",
        (segment_start - start).alias("start"),
        (least(end, block_start + block_size) - segment_start).alias("length"),
        "block",
        (segment_start - block_start).alias("offset"),
    )
