"""Exact substring deduplication using fixed-block anchors.

1. *Index.* Split each text into non-overlapping blocks of half the minimum repeat length, so the
   first occurrence of any repeat contains at least one complete block.
2. *Probe.* Look up every block-sized sliding window in the block index. This is the only step that
   shuffles a value for every word, at four bytes each.
3. *Extend.* Extend each hit left and right, in every alignment that reaches the minimum repeat
   length. A passage in n documents would need n * n probe-block comparisons, so extensions are
   grouped by fingerprint instead, and each is matched to its earliest occurrence.
4. *Chain.* Merge extensions that are consecutive in both texts into maximal exact repeats.

The corpus is hash-partitioned into chunks of bounded size, and the keys into the same number of
buckets. A chunk emits each key at most twice, so even a passage that makes up a third of the corpus
causes no bucket skew. Texts are shuffled once, and three steps reuse the shuffle output.
"""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, pmod, xxhash64
from pyspark.sql.types import StructType

from starmart.functions.columns import named
from starmart.llm.arrays import is_run_start, sizes_to_offsets, run_offsets
from starmart.llm.words import as_bytes, corpus_bytes, split_words, text_slices
from starmart.session import task_count

_ANCHORS_SCHEMA = "bucket int, tag array<int>, n_blocks int, chunk int"
_HITS_SCHEMA = "chunk int, tag array<int>, bucket int"
_EXTENSIONS_SCHEMA = "bucket int, fingerprint array<long>, doc_id array<long>, start array<int>, chunk int"
_MATCHES_SCHEMA = "chunk int, doc_id array<long>, start array<int>, source_id array<long>, shift array<int>"
_RESULT_SCHEMA = (
    "n_words long, n_removed long, "
    "repeats array<struct<start: int, length: int, source_id: long, source_start: int>>"
)

# Two arbitrary odd multipliers that give each word sequence two independent hashes.
_HASH_BASES = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4B)
_SPACE_AND_WORD = re.compile(rb"\s*\S+")


def remove_duplicate_substrings(
    documents: DataFrame, min_words: int = 20, chunk_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id`` or starts earlier in the same text, as
    evaluated on the original input. Returns every row with its deduplicated ``text`` and three
    columns that overwrite any of the same name: ``n_words``, ``n_removed`` and ``repeats``. Each
    repeat has a ``start`` and ``length`` in words, and the ``source_id`` and ``source_start`` of
    its first occurrence.

    Retained words keep their leading whitespace. Texts without repeats are returned unchanged,
    including those that are null, empty or shorter than ``min_words``. Rows with the same ID are
    ordered by text, so the second of two identical rows is a repeat. Rows with a null ID are
    neither searched nor modified. Empty input yields empty output.

    Words are compared by 64-bit hashes within buckets of bounded size. Memory per task is about 25
    times ``chunk_bytes`` or 25 times the longest text, whichever is larger.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    retained_cols = [
        name for name in documents.columns if name.lower() not in result_schema.names
    ]
    passthrough_cols = [
        name for name in retained_cols if name not in ("doc_id", "text")
    ]
    min_chunks = math.ceil(corpus_bytes(documents) / chunk_bytes)
    n_chunks = max(min_chunks, task_count(documents.sparkSession))
    search = _SubstringSearch(min_words, n_chunks)

    doc_id = col("doc_id").cast("long")
    partition_hash = xxhash64(coalesce(doc_id, xxhash64("text")))
    chunked_df = documents.select(
        pmod(partition_hash, n_chunks).cast("int").alias("chunk"),
        doc_id.alias("doc_id"),
        col("text").cast("string").alias("text"),
        *(
            named(name).alias(f"other_{index}")
            for index, name in enumerate(passthrough_cols)
        ),
    )
    chunks = chunked_df.groupBy("chunk")
    anchors_df = _apply_per_group(search.anchors, _ANCHORS_SCHEMA, chunks)
    hits_df = _apply_per_group(
        _probe_bucket, _HITS_SCHEMA, anchors_df.groupBy("bucket")
    )
    extensions_df = _apply_per_chunk(search.extend, _EXTENSIONS_SCHEMA, chunks, hits_df)
    matches_df = _apply_per_group(
        _match_earliest, _MATCHES_SCHEMA, extensions_df.groupBy("bucket")
    )
    output_schema = StructType(
        chunked_df.drop("chunk").schema.toNullable().fields + result_schema.fields
    )
    result_df = _apply_per_chunk(search.cut, output_schema, chunks, matches_df)
    result_df = result_df.toDF(
        "doc_id", "text", *passthrough_cols, *result_schema.names
    )
    return result_df.select(*map(named, retained_cols), *result_schema.names)


def _apply_per_group(
    func: Callable[..., pa.Table], schema: str, groups: GroupedData
) -> DataFrame:
    """Apply ``func`` to each group's key and rows."""
    return groups.applyInArrow(lambda key, table: func(key[0].as_py(), table), schema)


def _apply_per_chunk(
    func: Callable[..., pa.Table],
    schema: StructType | str,
    chunks: GroupedData,
    bucket_results_df: DataFrame,
) -> DataFrame:
    """Apply ``func`` to each chunk's ID, rows and cogrouped bucket results."""
    cogrouped = chunks.cogroup(bucket_results_df.groupBy("chunk"))
    return cogrouped.applyInArrow(
        lambda key, left, right: func(key[0].as_py(), left, right), schema
    )


class _Chunk:
    """The sorted rows of one chunk, with their word hashes concatenated into a flat array."""

    def __init__(self, rows: pa.Table, min_words: int):
        sort_keys = [("doc_id", "ascending"), ("text", "ascending")]
        self.rows = rows.drop_columns("chunk").sort_by(sort_keys)
        self._hashes, self.sizes = _hash_words(self.rows["text"].combine_chunks())
        self.bounds = sizes_to_offsets(self.sizes)
        # Null IDs sort last, so dropping them keeps the remaining IDs aligned with their rows.
        self._ids = self.rows["doc_id"].drop_null().to_numpy()
        is_searchable = (self.sizes >= min_words) & (
            np.arange(len(self.sizes)) < len(self._ids)
        )
        ends = np.where(is_searchable, self.bounds[1:], 0).astype(np.int32)
        self._words_left = np.repeat(ends, self.sizes) - np.arange(
            self.bounds[-1], dtype=np.int32
        )

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of start positions where ``length`` words fit in one searchable text."""
        return self._words_left >= length

    def rolling_hash(self, length: int, base: np.uint64) -> np.ndarray:
        """Return the polynomial hash of the ``length``-word window starting at each position."""
        hashes = self._hashes.copy()
        for offset in range(1, length):
            hashes *= base
            hashes[:-offset] += self._hashes[offset:]
        return hashes

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def address(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert chunk-local positions to global (document ID, word offset) addresses."""
        row_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)[positions]
        doc_starts = self.bounds[np.searchsorted(self._ids, self._ids)]
        return self._ids[row_indices], (positions - doc_starts[row_indices]).astype(
            np.int32
        )

    def locate(self, doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Convert global addresses to chunk-local positions; the inverse of :meth:`address`."""
        return self.bounds[np.searchsorted(self._ids, doc_ids)] + starts


@dataclass(frozen=True)
class _SubstringSearch:
    """The three per-chunk steps that need access to the document texts."""

    min_words: int
    buckets: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def anchors(self, chunk_id: int, rows: pa.Table) -> pa.Table:
        """Return the chunk's hash tags per bucket, with block tags ahead of probe window tags."""
        chunk = _Chunk(rows, self.min_words)
        offsets = np.arange(chunk.bounds[-1]) - np.repeat(
            chunk.bounds[:-1], chunk.sizes
        )
        is_probe = offsets % self.block_words > 0
        keys = self._anchor_keys(chunk) | is_probe.astype(np.int64) << 32
        keys = np.sort(keys[chunk.fits(self.block_words)])
        keys = keys[_is_first_or_second_occurrence(keys)]
        by_bucket = _group_by_target("bucket", keys >> 33, tag=keys.astype(np.int32))
        prefixes = by_bucket["bucket"].to_numpy().astype(np.int64) << 33
        n_blocks = np.searchsorted(keys, prefixes | 1 << 32) - np.searchsorted(
            keys, prefixes
        )
        by_bucket = by_bucket.append_column("n_blocks", pa.array(n_blocks, pa.int32()))
        return _with_constant(by_bucket, "chunk", chunk_id)

    def extend(self, chunk_id: int, rows: pa.Table, hits: pa.Table) -> pa.Table:
        """Fingerprint each ``min_words`` window starting at a hit or under one block before it."""
        chunk = _Chunk(rows, self.min_words)
        hit_keys = _repeat_per_list_item(
            hits, "bucket", "tag"
        ) << 33 | _flatten_list_column(hits, "tag").view(np.uint32)
        is_hit = (
            _first_index_of(self._anchor_keys(chunk), hit_keys) >= 0
        ) & chunk.fits(self.block_words)
        is_extension_start = is_hit.copy()
        for offset in range(1, self.block_words):
            is_extension_start[:-offset] |= is_hit[offset:]
        positions = np.flatnonzero(is_extension_start & chunk.fits(self.min_words))

        fingerprints = self._fingerprints(chunk)
        positions = positions[np.argsort(fingerprints[positions], kind="stable")]
        positions = np.sort(
            positions[_is_first_or_second_occurrence(fingerprints[positions])]
        )
        buckets = self._bucket(
            chunk.rolling_hash(self.min_words, _HASH_BASES[1])[positions]
        )
        doc_ids, starts = chunk.address(positions)
        fingerprints = fingerprints[positions]
        by_bucket = _group_by_target(
            "bucket", buckets, fingerprint=fingerprints, doc_id=doc_ids, start=starts
        )
        return _with_constant(by_bucket, "chunk", chunk_id)

    def cut(self, _: int, rows: pa.Table, matches: pa.Table) -> pa.Table:
        """Merge matched extensions into repeats and remove those spans from the texts."""
        chunk = _Chunk(rows, self.min_words)
        positions, lengths, source_ids, source_starts = self._chain(chunk, matches)
        size = chunk.bounds[-1] + 1
        coverage_deltas = np.bincount(positions, minlength=size) - np.bincount(
            positions + lengths, minlength=size
        )
        keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
        n_removed = chunk.sizes - np.diff(sizes_to_offsets(keep_mask)[chunk.bounds])

        texts = chunk.rows["text"].combine_chunks()
        changed_rows = np.flatnonzero(n_removed)
        deduped_texts = [
            _keep_words(text, keep_mask[chunk.bounds[row] : chunk.bounds[row + 1]])
            for row, text in zip(changed_rows, as_bytes(texts.take(changed_rows)))
        ]
        deduped_texts = (
            pa.array(deduped_texts, pa.large_binary())
            .view(pa.large_string())
            .cast(texts.type)
        )
        starts = positions - chunk.bounds[chunk.row_at(positions)]
        repeats = pa.StructArray.from_arrays(
            [
                starts.astype(np.int32),
                lengths.astype(np.int32),
                source_ids,
                source_starts,
            ],
            ["start", "length", "source_id", "source_start"],
        )
        repeat_offsets = pa.array(np.searchsorted(positions, chunk.bounds), pa.int32())
        return (
            chunk.rows.set_column(
                1, "text", pc.replace_with_mask(texts, n_removed > 0, deduped_texts)
            )
            .append_column("n_words", pa.array(chunk.sizes))
            .append_column("n_removed", pa.array(n_removed))
            .append_column("repeats", pa.ListArray.from_arrays(repeat_offsets, repeats))
        )

    def _chain(self, chunk: _Chunk, matches: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the position, length, source ID and source start of each maximal repeat."""
        starts = _flatten_list_column(matches, "start")
        fingerprints = self._fingerprints(chunk)
        # A match also applies to identical extensions that the chunk did not emit.
        emitted_positions = chunk.locate(
            _flatten_list_column(matches, "doc_id"), starts
        )
        match_indices = _first_index_of(fingerprints, fingerprints[emitted_positions])
        positions = np.flatnonzero((match_indices >= 0) & chunk.fits(self.min_words))
        source_ids = _flatten_list_column(matches, "source_id")[
            match_indices[positions]
        ]
        source_starts = (starts + _flatten_list_column(matches, "shift"))[
            match_indices[positions]
        ]
        doc_ids, word_offsets = chunk.address(positions)
        is_duplicate = (doc_ids != source_ids) | (word_offsets != source_starts)
        positions = positions[is_duplicate]
        source_ids = source_ids[is_duplicate]
        source_starts = source_starts[is_duplicate]

        indices = np.arange(len(positions))
        chain_offsets = run_offsets(
            chunk.row_at(positions),
            positions - indices,
            source_ids,
            source_starts - indices,
        )
        chain_starts = chain_offsets[:-1]
        lengths = np.diff(chain_offsets) - 1 + self.min_words
        return (
            positions[chain_starts],
            lengths,
            source_ids[chain_starts],
            source_starts[chain_starts],
        )

    def _anchor_keys(self, chunk: _Chunk) -> np.ndarray:
        """Return a packed key per window: its bucket, one reserved bit and a 32-bit hash tag."""
        hashes = chunk.rolling_hash(self.block_words, _HASH_BASES[0])
        return self._bucket(hashes) << 33 | hashes.astype(np.uint32)

    def _fingerprints(self, chunk: _Chunk) -> np.ndarray:
        return chunk.rolling_hash(self.min_words, _HASH_BASES[0]).view(np.int64)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).view(np.int64) * self.buckets >> 32


def _probe_bucket(bucket: int, anchors: pa.Table) -> pa.Table:
    """Index and probe a bucket's blocks, returning the matching tags grouped by chunk."""
    tags = _flatten_list_column(anchors, "tag")
    sizes = pc.list_value_length(anchors["tag"]).to_numpy()
    block_ends = sizes_to_offsets(sizes)[:-1] + anchors["n_blocks"].to_numpy()
    block_tags = tags[np.arange(len(tags)) < np.repeat(block_ends, sizes)]
    block_indices = _first_index_of(tags, block_tags)
    matched = np.flatnonzero(block_indices >= 0)
    # Every block matches itself, so a hit requires at least two matches.
    hits = matched[np.bincount(block_indices[matched])[block_indices[matched]] > 1]
    by_chunk = _group_by_target(
        "chunk", _repeat_per_list_item(anchors, "chunk", "tag")[hits], tag=tags[hits]
    )
    return _with_constant(by_chunk, "bucket", bucket)


def _match_earliest(_: int, extensions: pa.Table) -> pa.Table:
    """Match each extension in a bucket to its earliest occurrence, excluding self-matches."""
    fingerprints, doc_ids, starts = (
        _flatten_list_column(extensions, c) for c in ("fingerprint", "doc_id", "start")
    )
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    starts = starts[order]
    fingerprints = fingerprints[order]
    earliest = _first_index_of(fingerprints, fingerprints)
    duplicates = np.flatnonzero(earliest != np.arange(len(order)))
    return _group_by_target(
        "chunk",
        _repeat_per_list_item(extensions, "chunk", "start")[order[duplicates]],
        doc_id=doc_ids[duplicates],
        start=starts[duplicates],
        source_id=doc_ids[earliest[duplicates]],
        shift=starts[earliest[duplicates]] - starts[duplicates],
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes and each text's word count, splitting in batches to bound memory."""
    hashes, word_counts = [], []
    for batch_slice in text_slices(texts, max_bytes=1 << 20):
        words = split_words(texts[batch_slice])
        hashes.append(words.hashed(xxhash.xxh3_64_intdigest))
        word_counts.append(np.diff(words.bounds))
    return np.concatenate(hashes), np.concatenate(word_counts)


def _keep_words(text: bytes, keep_mask: np.ndarray) -> bytes:
    filtered = b"".join(
        compress(_SPACE_AND_WORD.findall(text.rstrip()), keep_mask.tolist())
    )
    return filtered if keep_mask[0] else filtered.lstrip()


def _is_first_or_second_occurrence(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first two occurrences of each value in a sorted array."""
    mask = is_run_start(sorted_values)
    mask[1:] |= mask[:-1].copy()
    return mask


def _first_index_of(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``lookup``, or -1 if absent."""
    return pc.index_in(pa.array(values), pa.array(lookup)).fill_null(-1).to_numpy()


def _group_by_target(
    key_col: str, targets: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Collect each column into one list per target to reduce per-row shuffle overhead."""
    order = np.argsort(targets, kind="stable")
    bounds = run_offsets(targets[order])
    offsets = pa.array(bounds, pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.table(
        {key_col: targets[order[bounds[:-1]]].astype(np.int32), **list_columns}
    )


def _with_constant(table: pa.Table, name: str, value: int) -> pa.Table:
    return table.append_column(name, pa.array(np.full(table.num_rows, value, np.int32)))


def _flatten_list_column(table: pa.Table, list_col: str) -> np.ndarray:
    return pc.list_flatten(table[list_col]).to_numpy()


def _repeat_per_list_item(table: pa.Table, value_col: str, list_col: str) -> np.ndarray:
    """Repeat each row's ``value_col`` once per element of its ``list_col``."""
    sizes = pc.list_value_length(table[list_col]).to_numpy()
    return np.repeat(table[value_col].to_numpy().astype(np.int64), sizes)
