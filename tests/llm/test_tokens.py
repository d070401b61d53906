"""Test token counts and token files against full-text encoding with the tokenizers library."""

import io
import json
import random
import weakref

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer, models, pre_tokenizers

from starmart.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from starmart.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_pretokens,
)
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokenizer import PortableTokenizer, tokenizer_path
from starmart.llm.words import WordMemo
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import row_multiset, table

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(seed, 10 * seed) for seed in range(30)),
    prose(0, 60_000),
]
TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def reference_token_ids(
    texts: list[str | None], name: str = TOKENIZERS[0]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def stored(rows) -> list[tuple[int, int, list[int]]]:
    rows = sorted(rows.collect(), key=lambda row: row.start)
    assert all(len(row.ids) == 4 * row.n_tokens for row in rows)
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


def expected_token_layout(
    doc_ids, token_ids: list[list[int]], end_id: int = 2
) -> list[tuple[int, int, list[int]]]:
    starts = np.cumsum([0, *(len(tokens) + 1 for tokens in token_ids)]).tolist()
    return [
        (doc_id, start, [*tokens, end_id])
        for doc_id, start, tokens in zip(doc_ids, starts, token_ids)
    ]


def make_small_file() -> bytes:
    stream = io.BytesIO()
    writer = FrameWriter(stream, id_bytes=2)
    for doc_id in (5, 6, 9):
        writer.add(doc_id, np.arange(doc_id))
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_match_reference_tokenizer(spark, name):
    counts_df = count_tokens(documents(spark, TEXTS), tokenizer_path(name))
    assert row_multiset(counts_df, "doc_id", "n_tokens") == row_multiset(
        enumerate(map(len, reference_token_ids(TEXTS, name)))
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_random_edge_case_texts_match_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [*" \t\n\x0b\x1c\x85  'sTdΣİß1٣.́가中😀", "<|endoftext|>", "'ll"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts += ["~ a~b ~~ c~"]
    expected = reference_token_ids(texts, name)
    ids, offsets = PortableTokenizer(tokenizer_path(name)).encode(pa.array(texts))
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected
    counts = TokenCounter(tokenizer_path(name)).count(pa.array(texts))
    assert counts.tolist() == list(map(len, expected))


def test_single_token_fast_path_excludes_tokens_unreachable_by_merges(tmp_path):
    vocabulary = {
        token: i for i, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "tiny.json"))
    assert json.loads((tmp_path / "tiny.json").read_text())["truncation"]
    assert find_single_token_pretokens(tokenizer) == {"a", "b", "c", "ab", "bc"}
    assert TokenCounter(tmp_path / "tiny.json").count(
        pa.array(["abc ab abc"])
    ).tolist() == [5]


def test_count_tokens_preserves_rows_and_overwrites_conflicting_column(spark):
    df = make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "a")])
    df = with_conflicting_columns(df, "n_tokens")
    assert row_multiset(
        count_tokens(df, tokenizer_path()), "doc_id", "n_tokens", "`a.b`"
    ) == row_multiset([(1, 2, "extra"), (1, 2, "extra"), (None, 1, "extra")])
    assert count_tokens(documents(spark, []), tokenizer_path()).collect() == []


@pytest.mark.parametrize(
    "kind, method", [(PortableTokenizer, "encode"), (TokenCounter, "count")]
)
def test_tokenizer_is_freed_when_last_reference_is_deleted(kind, method):
    tokenizer = kind(tokenizer_path())
    getattr(tokenizer, method)(pa.array(["some words"]))
    tokenizer_ref = weakref.ref(tokenizer)
    del tokenizer
    assert tokenizer_ref() is None


def test_full_cache_evicts_words_that_were_not_reused():
    cache_misses = []

    def compute_lengths(words) -> pa.Array:
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int32())

    cache = WordMemo(compute_lengths, max_bytes=50)
    for words in (
        [b"a", b"bb", b"a"],
        [b"bb", b"ccc"],
        [b"dddd", b"ccc"],
        [b"a", b"bb"],
        [],
    ):
        assert cache(pa.array(words, pa.large_binary())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == [b"a", b"bb", b"ccc", b"dddd", b"a"]


@pytest.mark.parametrize("name, end_id", [(TOKENIZERS[0], 2), (TOKENIZERS[1], 70_000)])
def test_token_files_round_trip_ids_in_order(spark, tmp_path, name, end_id):
    df = with_conflicting_columns(documents(spark, TEXTS), "file", "start", "n_tokens")
    write_token_files(
        df, str(tmp_path / "a folder"), tokenizer_path(name), end_id, 40_000
    )
    expected = expected_token_layout(
        range(len(TEXTS)), reference_token_ids(TEXTS, name), end_id
    )
    assert stored(read_token_files(spark, str(tmp_path / "a folder"))) == expected
    doc_ids_df = table(
        spark, "doc_id long", [(0,), (17,), (18,), (18,), (20,), (999,), (None,)]
    )
    subset_df = read_token_files(spark, str(tmp_path / "a folder"), doc_ids_df)
    assert stored(subset_df) == [expected[i] for i in (0, 17, 18, 20)]


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_path(), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_standard_zstd_decoder_reads_file_as_raw_token_ids():
    reader = zstandard.ZstdDecompressor().stream_reader(
        make_small_file(), read_across_frames=True
    )
    assert np.frombuffer(reader.read(), "<u2").tolist() == [
        *range(5),
        *range(6),
        *range(9),
    ]


def test_corruption_is_isolated_to_affected_frame():
    # Synthetic files, deliberately corrupted by a bit flip or truncation.
    corrupted = bytearray(make_small_file())
    corrupted[12] ^= 1
    reader = FrameReader(pa.BufferReader(bytes(corrupted)))
    assert reader.doc_ids.tolist() == [5, 6, 9] and reader.read(2, 3)[
        0
    ].tolist() == list(range(9))
    with pytest.raises(CorruptFileError):
        reader.read(0, 1)
    for truncated in (b"", make_small_file()[:-1], make_small_file()[1:]):
        with pytest.raises(CorruptFileError):
            FrameReader(pa.BufferReader(truncated))
