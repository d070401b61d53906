"""BPE token counting, with a fast path for pre-tokens that encode to a single token.

Vocabulary membership is not sufficient for the fast path, because the merge rules may never produce
a string's own token. Before any document is read, every vocabulary string is therefore tokenized
once in isolation, and only those that yield a single token qualify. Tasks count these directly and
apply BPE merges only to the rest.
"""

import re
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models

from starmart.llm.arrays import sizes_to_offsets
from starmart.llm.pieces import SentencePieceCounter, is_sentencepiece_model
from starmart.llm.sharing import share
from starmart.llm.tokenizer import PortableTokenizer
from starmart.llm.words import WordMemo, batched_text_udf


def count_tokens(documents: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text`` as encoded by the tokenizer library.

    Uses ``sentencepiece`` for ``.model`` files and ``tokenizers`` otherwise.

    BOS and EOS tokens are not added, but a special token within a text counts as one token. Null
    and empty texts have a count of 0. All rows are preserved, including duplicates, and an existing
    ``n_tokens`` is overwritten. There is no shuffle; only the fixed-size tokenizer is broadcast.
    """
    counter_cls = (
        SentencePieceCounter if is_sentencepiece_model(tokenizer_file) else TokenCounter
    )
    broadcast_counter = share(documents.sparkSession, counter_cls(tokenizer_file))

    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_counter.value.count(texts))

    counts = batched_text_udf(token_count, "long")(col("text").cast("string"))
    return documents.withColumn("n_tokens", counts)


def find_single_token_pretokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that the BPE model encodes as exactly one token."""
    model = tokenizer.model
    if not isinstance(model, models.BPE) or model.dropout:
        raise ValueError("the shortcut needs a BPE model without dropout")
    suffix = model.end_of_word_suffix or ""
    candidates = {token.removesuffix(suffix) for token in tokenizer.get_vocab(False)}
    return frozenset(
        candidate for candidate in candidates if len(model.tokenize(candidate)) == 1
    )


class TokenCounter:
    """Counts tokens exactly by reusing the library's normalizer, pre-tokenizer and BPE model."""

    def __init__(self, tokenizer_file: str | Path):
        self._tokenizer = PortableTokenizer(tokenizer_file)
        hf_tokenizer = self._tokenizer.build()
        self._whole_tokens = find_single_token_pretokens(hf_tokenizer)
        added_tokens = hf_tokenizer.get_added_tokens_decoder().values()
        if hf_tokenizer.normalizer and any(token.normalized for token in added_tokens):
            raise ValueError(
                "added tokens that match after normalizing are not supported"
            )
        self._added = re.compile(
            "|".join(re.escape(token.content) for token in added_tokens) or "(?!)"
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        units = self._tokenizer.units(texts)
        return np.diff(
            sizes_to_offsets(self._unit_counts(units.values).to_numpy())[units.bounds]
        )

    @cached_property
    def _unit_counts(self) -> WordMemo:
        hf_tokenizer = self._tokenizer.library
        single_tokens = self._whole_tokens
        added_pattern = self._added
        normalizer = hf_tokenizer.normalizer
        pre_tokenizer = hf_tokenizer.pre_tokenizer
        tokenize = hf_tokenizer.model.tokenize

        def count_unit(unit: str) -> int:
            if added_pattern.search(unit):
                return len(hf_tokenizer.encode(unit, add_special_tokens=False))
            if normalizer:
                unit = normalizer.normalize_str(unit)
            total = 0
            for pre_token, _ in (
                pre_tokenizer.pre_tokenize_str(unit)
                if pre_tokenizer
                else [(unit, None)]
            ):
                total += 1 if pre_token in single_tokens else len(tokenize(pre_token))
            return total

        def count_batch(units: Sequence[bytes]) -> pa.Array:
            return pa.array(
                [count_unit(unit.decode(errors="replace")) for unit in units],
                pa.int32(),
            )

        return WordMemo(count_batch)
