"""Learn word vectors by random indexing and pool them into one vector per document.

Sahlgren, "An Introduction to Random Indexing" (2005). Every word has a fixed, sparse, random *index
vector*. Its *context vector* is the sum of its neighbours' index vectors across the corpus, rotated
to distinguish left from right context. This takes one pass, and partial sums merge by addition.

Words are hashed into a fixed number of slots, so the model does not grow with the corpus. Each word
also maps to a slot for its shape, such as ``Aaa,`` or ``a###``, as a fallback for rare words.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from starmart.llm.words import Words, split_words, text_slices

_NOT_ASCII = bytes(range(128, 256))
_CHARACTER_CLASSES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + _NOT_ASCII,
    b"A" * 26 + b"0" * 10 + b"a" * (26 + len(_NOT_ASCII)),
)
_WORDS_PER_BATCH = 4096


@dataclass(frozen=True)
class IndexSpace:
    """The sizes and random seed that determine all index vectors."""

    dimensions: int = 64
    nonzeros: int = 4
    word_slots: int = 1 << 14
    shape_slots: int = 1 << 11
    seed: int = 0

    @property
    def slots(self) -> int:
        return self.word_slots + self.shape_slots

    def index_entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the dimension and sign of each index vector entry, indexed ``[entry, slot]``."""
        rng = np.random.default_rng(self.seed)
        shape = (self.nonzeros, self.slots)
        return rng.integers(self.dimensions, size=shape), rng.choice([-1, 1], shape)

    def slots_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word slot and the shape slot of each word."""
        hashes = words.hashed(_word_and_shape_hash).view(np.int64)
        word_hashes = hashes >> 32
        shape_hashes = hashes & 0xFFFFFFFF
        return (
            word_hashes % self.word_slots,
            self.word_slots + shape_hashes % self.shape_slots,
        )


@dataclass(frozen=True)
class WordVectors:
    """An embedding table indexed by slot. A word's vector sums its word and shape embeddings."""

    space: IndexSpace
    table: np.ndarray

    @property
    def pooled_size(self) -> int:
        return 3 * self.space.dimensions + 1

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool all word vectors of each text into one feature row, or zeros if it has no words.

        A row holds the mean vector, the mean square, the mean product of adjacent vectors (which
        captures consecutive repeated words), and the log of one plus the word count.
        """
        words = split_words(texts)
        word_slots, shape_slots = self.space.slots_of(words)
        sums = np.zeros((len(texts), 3, self.space.dimensions), np.float32)
        for row, (start, end) in enumerate(
            zip(words.bounds.tolist(), words.bounds[1:].tolist())
        ):
            for batch_start in range(start, end, _WORDS_PER_BATCH):
                # Overlap by one word to include the adjacent pair spanning the batch boundary.
                batch_slice = slice(
                    batch_start, min(batch_start + _WORDS_PER_BATCH + 1, end)
                )
                vectors = self.table.take(word_slots[batch_slice], axis=0)
                vectors += self.table.take(shape_slots[batch_slice], axis=0)
                batch = vectors[:_WORDS_PER_BATCH]
                sums[row, 0] += np.einsum("ij->j", batch)
                sums[row, 1] += np.einsum("ij,ij->j", batch, batch)
                sums[row, 2] += np.einsum("ij,ij->j", vectors[:-1], vectors[1:])
        counts = np.diff(words.bounds).astype(np.float32)[:, None]
        return np.hstack(
            [sums.reshape(len(texts), -1) / np.maximum(counts, 1), np.log1p(counts)]
        )


def learn_word_vectors(
    documents: DataFrame, space: IndexSpace = IndexSpace()
) -> WordVectors:
    """Learn word vectors from all words in ``text``. Unseen slots keep their index vectors."""
    context = _l2_normalize_rows(context_sums(documents, space).astype(np.float64))
    if (seen := context.any(axis=1)).any():
        # Subtract the mean: it reflects the most frequent words, which are not discriminative.
        context[seen] -= context[seen].mean(axis=0)
    index = np.zeros_like(context)
    for dims, signs in zip(*space.index_entries()):
        index[np.arange(space.slots), dims] += signs
    return WordVectors(
        space,
        (_l2_normalize_rows(context) + _l2_normalize_rows(index)).astype(np.float32),
    )


def context_sums(documents: DataFrame, space: IndexSpace) -> np.ndarray:
    """Compute context vectors, pre-aggregating per partition and collecting one row per slot."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((space.slots, space.dimensions), np.int64)
        for batch in batches:
            for text_slice in text_slices(batch["text"]):
                _add_contexts(sums, split_words(batch["text"][text_slice]), space)
        slots = np.flatnonzero(sums.any(axis=1))
        offsets = pa.array(np.arange(len(slots) + 1) * space.dimensions, pa.int32())
        vectors = pa.ListArray.from_arrays(offsets, sums[slots].ravel())
        yield pa.record_batch([slots, vectors], ["slot", "vector"])

    texts = documents.select(col("text").cast("string"))
    partial_sums = texts.mapInArrow(sum_partition, "slot long, vector array<long>")
    sum_exprs = [
        F.sum(col("vector")[dimension]) for dimension in range(space.dimensions)
    ]
    totals = (
        partial_sums.groupBy("slot").agg(array(*sum_exprs).alias("vector")).toArrow()
    )
    sums = np.zeros((space.slots, space.dimensions), np.int64)
    vectors = totals["vector"].combine_chunks().flatten().to_numpy()
    sums[totals["slot"].to_numpy()] = vectors.reshape(-1, space.dimensions)
    return sums


def _add_contexts(sums: np.ndarray, words: Words, space: IndexSpace) -> None:
    word_slots, shape_slots = space.slots_of(words)
    right_idx = np.delete(np.arange(len(word_slots) + 1), words.bounds)
    for targets, contexts, shift in (
        (right_idx, right_idx - 1, -1),
        (right_idx - 1, right_idx, 1),
    ):
        offsets = (
            word_slots[targets] * space.dimensions,
            shape_slots[targets] * space.dimensions,
        )
        context_slots = word_slots[contexts]
        for dims, signs in zip(*space.index_entries()):
            cols = ((dims + shift) % space.dimensions)[context_slots]
            values = signs[context_slots]
            for row_offsets in offsets:
                np.add.at(sums.reshape(-1), row_offsets + cols, values)


def _word_and_shape_hash(word: bytes) -> int:
    char_classes = word.translate(_CHARACTER_CLASSES)
    shape = char_classes[:1] + char_classes[1:][-3:]
    return xxhash.xxh32_intdigest(word.lower()) << 32 | xxhash.xxh32_intdigest(shape)


def _l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
