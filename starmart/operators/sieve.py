"""Prefilter rows that cannot match in a join, without shuffling them.

The wanted keys are stored in a blocked Bloom filter: a table of 64-bit words in which each key
sets three bits of one word. Its size is bounded, so it can always be broadcast. There are no false
negatives. The false positive rate is under 1% at two million keys and about 10% at thirteen
million; far beyond that, the filter saturates and all rows reach the join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

MAY_MATCH = "_may_match"

_BLOOM_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class PrefilterResult:
    """All rows, ``marked`` with a ``MAY_MATCH`` flag. Unpacks into (non-matches, candidates)."""

    marked: DataFrame

    def __iter__(self) -> Iterator[DataFrame]:
        may_match = col(MAY_MATCH)
        return (
            self.marked.filter(condition).drop(MAY_MATCH)
            for condition in (~may_match, may_match)
        )


def sift(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    words: int = _BLOOM_FILTER_WORDS,
) -> PrefilterResult:
    """Split ``rows`` into those whose key is definitely not in ``wanted``, and candidate matches.

    Each row is in exactly one output, and null keys match each other. The candidates still need
    an exact join. Each output re-evaluates both inputs, so the inputs must be deterministic.
    """
    row_types = dict(rows.dtypes)
    wanted_types = dict(wanted.dtypes)
    # Equal values can hash differently if their types differ or have a collation.
    hash_keys = [
        key
        for key in keys
        if row_types[key] == wanted_types[key] and "collate" not in row_types[key]
    ]
    key_hash = xxhash64(lit(0), *hash_keys)
    word_index = pmod(shiftrightunsigned(key_hash, 18), lit(words))
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
        for bit_index in (
            shiftright(key_hash, shift).bitwiseAND(63) for shift in (0, 6, 12)
        )
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)

    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
    return PrefilterResult(
        probed.withColumn(MAY_MATCH, may_match).drop("_word", "_bits")
    )
