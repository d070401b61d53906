"""Encode text and count tokens with a SentencePiece BPE model.

These models have no pre-tokenizer; they replace spaces with a whitespace marker and merge across
the whole text. However, if no piece contains the marker after a non-marker character, no merge can
cross the start of a run of markers. Each run and the word after it then form a pre-token that
encodes the same in isolation as in context.
"""

import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from starmart.llm.arrays import sizes_to_offsets
from starmart.llm.words import as_bytes

_PRE_TOKEN = re.compile("▁*[^▁]+|▁+")


def is_sentencepiece_model(path: str | Path) -> bool:
    """Return whether the path names a SentencePiece model rather than a ``tokenizers`` file."""
    return Path(path).suffix == ".model"


class SentencePieceTokenizer:
    """A serialized model for broadcasting. Each Python worker loads it once, on first use."""

    def __init__(self, path: str | Path):
        self.definition = Path(path).read_bytes()

    def build(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return self.build()

    def largest_id(self) -> int:
        return len(self.build()) - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without BOS or EOS tokens, and each text's offsets."""
        ids = [
            self.library.encode(text.decode(errors="replace"))
            for text in as_bytes(texts)
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(
            list(map(len, ids))
        )


class SentencePieceCounter:
    """A token counter that skips BPE merging for pre-tokens known to encode to a single piece."""

    def __init__(self, path: str | Path):
        self._tokenizer = SentencePieceTokenizer(path)
        sp = self._tokenizer.build()
        pieces = sp.id_to_piece(list(range(len(sp))))
        if not all(map(_PRE_TOKEN.fullmatch, pieces)):
            raise ValueError(
                "the shortcut needs a model whose pieces do not span words"
            )
        self._added_mark = sp.normalize("a").removesuffix("a")
        self.whole_tokens = frozenset(
            piece for piece in pieces if self._merge(sp, piece) == 1
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.fromiter(map(self._count_text, as_bytes(texts)), np.int64)

    def _count_text(self, raw: bytes) -> int:
        sp = self._tokenizer.library
        text = raw.decode(errors="replace")
        pre_tokens = _PRE_TOKEN.findall(sp.normalize(text))
        to_merge = [
            pre_token for pre_token in pre_tokens if pre_token not in self.whole_tokens
        ]
        count = self._merge(sp, "".join(to_merge))
        return (
            len(sp.encode(text))
            if count is None
            else len(pre_tokens) - len(to_merge) + count
        )

    def _merge(self, sp: SentencePieceProcessor, normalized: str) -> int | None:
        """Return the token count of normalized text, or None if renormalizing would change it."""
        text = normalized.removeprefix(self._added_mark)
        return len(sp.encode(text)) if sp.normalize(text) == normalized else None
