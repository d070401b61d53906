"""Word utilities shared by all operators. Words are delimited by ASCII whitespace.

Tasks process Arrow arrays holding a few megabytes of whole texts. Words are handled as bytes, so
invalid UTF-8 is tolerated.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    zeroifnull,
)

from starmart.llm.arrays import bounded_slices, sizes_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROW_OVERHEAD_BYTES = 64


def words_of(text: Column) -> Column:
    """Split a text into an array of words. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def byte_length(text: Column) -> Column:
    """Return the length of a text in UTF-8 bytes, or 0 for null."""
    return zeroifnull(octet_length(text)).cast("long")


def corpus_bytes(documents: DataFrame) -> int:
    """Estimate the in-memory size of all ids and texts, for sizing partitions."""
    sizes = byte_length(col("text")) + _ROW_OVERHEAD_BYTES
    return documents.agg(F.sum(sizes)).first()[0] or 0


def batched_text_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on a few megabytes of whole texts at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in text_slices(texts)]
        )

    apply.__name__ = function.__name__
    return arrow_udf(apply, return_type)


def text_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[slice]:
    """Slice a batch at text boundaries to keep intermediate results small."""
    for chunk in bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    ):
        yield chunk
        # Arrow would otherwise retain its peak allocation for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def as_bytes(texts: pa.Array) -> Sequence[bytes]:
    """Convert texts or words to Python bytes, mapping null to empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


class Words(NamedTuple):
    """Flattened words of a batch. Text ``i`` spans ``values[bounds[i] : bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    def hashed(self, hash_fn: Callable[[bytes], int]) -> np.ndarray:
        """Return a uint64 hash of every word, calling ``hash_fn`` once per distinct word."""
        encoded = self.values.dictionary_encode()
        hashes = np.fromiter(map(hash_fn, as_bytes(encoded.dictionary)), np.uint64)
        return hashes[encoded.indices.to_numpy()]


def split_words(texts: pa.Array) -> Words:
    """Split each text into words. Null texts yield no words."""
    splits = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    values = splits.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(values).to_numpy() > 0
    return Words(
        values.filter(is_word), sizes_to_offsets(is_word)[splits.offsets.to_numpy()]
    )


class WordMemo:
    """A memory-bounded cache for an expensive per-word function.

    When full, it evicts the words that have had no cache hit since the last eviction. The function
    must not reference the cache's owner: the reference cycle would keep both alive on the worker
    long after the job has ended.
    """

    def __init__(
        self, function: Callable[[Sequence[bytes]], pa.Array], max_bytes: int = 48 << 20
    ):
        self._function = function
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._results = function([])
        self._is_reused = np.zeros(0, bool)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, calling the function only on distinct cache misses."""
        encoded = words.dictionary_encode()
        # Build the hash table on the batch's words and probe it with the much larger cache.
        codes = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        slots = np.full(len(encoded.dictionary), -1)
        slots[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        cached_words = pa.concat_arrays([self._words, new_words])
        results = pa.concat_arrays([self._results, self._function(as_bytes(new_words))])
        batch_results = results.take(slots)
        is_reused = np.pad(self._is_reused | (codes >= 0), (0, len(misses)))
        if cached_words.nbytes + results.nbytes > self._max_bytes:
            cached_words = cached_words.filter(is_reused)
            results = results.filter(is_reused)
            is_reused = np.zeros(len(cached_words), bool)
        self._words, self._results, self._is_reused = cached_words, results, is_reused
        return batch_results.take(encoded.indices)
