"""Broadcast a Hugging Face ``tokenizers`` definition to executors and encode texts with it."""

import os
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starmart.llm.words import WordMemo, Words, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_MARKER, _WORDS_PER_CALL = b" ~ ", 32
_END_SENTINEL = -1

# Covers every ASCII whitespace character, between character classes that tokenize differently.
_WHITESPACE_SAMPLE = (
    " It 's  the\tend .\n\n42 7\r\nÉté ́a\x0b中 文\x0c! ? ΟΔΟΣ Σ of the "
)


def tokenizer_path(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class PortableTokenizer:
    """A broadcastable tokenizer definition, built lazily once per Python worker.

    Truncation and padding are disabled regardless of the file's settings.
    """

    def __init__(self, path: str | Path):
        self.definition = Path(path).read_text(encoding="utf-8")

    def build(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def library(self) -> Tokenizer:
        return self.build()

    def largest_id(self) -> int:
        return max(self.build().get_vocab().values())

    def units(self, texts: pa.Array) -> Words:
        """Split texts into the smallest units that can be encoded independently of context.

        Units are words if the tokenizer drops whitespace, and whole texts otherwise. Words repeat
        so often that most can be served from the cache.
        """
        if self._drops_white_space:
            return split_words(texts)
        return Words(
            texts.cast(pa.large_binary()).fill_null(b""), np.arange(len(texts) + 1)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, without adding special tokens."""
        units = self.units(texts)
        ids = self._unit_ids(units.values)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[units.bounds]

    @cached_property
    def _unit_ids(self) -> WordMemo:
        marker = _ids(self.library, _MARKER) if self._drops_white_space else []
        return WordMemo(partial(_encode_units, self.library, marker))

    @cached_property
    def _drops_white_space(self) -> bool:
        added_tokens = self.library.get_added_tokens_decoder().values()
        sample = _WHITESPACE_SAMPLE.encode()
        per_word_ids = [
            token for word in sample.split() for token in _ids(self.library, word)
        ]
        are_single_words = all(
            token.content.split() == [token.content] for token in added_tokens
        )
        return are_single_words and per_word_ids == _ids(self.library, sample)


def _encode_units(
    library: Tokenizer, marker: list[int], units: Sequence[bytes]
) -> pa.Array:
    batches = (
        units[i : i + _WORDS_PER_CALL] for i in range(0, len(units), _WORDS_PER_CALL)
    )
    ids = np.concatenate(
        [
            [_END_SENTINEL],
            *(_encode_with_sentinels(library, marker, batch) for batch in batches),
        ]
    )
    sentinel_indices = np.flatnonzero(ids == _END_SENTINEL)
    offsets = (sentinel_indices - np.arange(len(sentinel_indices))).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, ids[ids != _END_SENTINEL].astype(np.uint32)
    )


def _encode_with_sentinels(
    library: Tokenizer, marker: list[int], units: Sequence[bytes]
) -> np.ndarray:
    """Return the token ids of each unit, terminated by ``_END_SENTINEL``.

    Per-call overhead is about the cost of encoding a word, so words are batched into one call,
    delimited by a marker. If a word contains the marker token, the marker count does not match
    and encoding falls back to one call per word.
    """
    if len(marker) == 1:
        ids = np.array(_ids(library, _MARKER.join(units) + _MARKER), np.int64)
        if np.count_nonzero(is_marker := ids == marker[0]) == len(units):
            ids[is_marker] = _END_SENTINEL
            return ids
    return np.concatenate([[*_ids(library, unit), _END_SENTINEL] for unit in units])


def _ids(library: Tokenizer, text: bytes) -> list[int]:
    texts = [text.decode(errors="replace")]
    return library.encode_batch_fast(texts, add_special_tokens=False)[0].ids
