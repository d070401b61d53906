"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, unhex

from starmart.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import row_multiset, executed_plan


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def brute_force(texts: list[str | None], size: int) -> list[list[bytes]]:
    seen, deduplicated = set(), []
    for doc_words in map(words, texts):
        removed_positions = set()
        for start in range(len(doc_words) - size + 1):
            window = tuple(doc_words[start : start + size])
            if window in seen:
                removed_positions.update(range(start, start + size))
            seen.add(window)
        deduplicated.append(
            [word for i, word in enumerate(doc_words) if i not in removed_positions]
        )
    return deduplicated


def assert_matches_brute_force(
    spark, texts: list[str | None], size: int = 20, **options
) -> list:
    rows = sorted(
        remove_duplicate_substrings(documents(spark, texts), size, **options).collect()
    )
    assert [words(row.text) for row in rows] == brute_force(texts, size)
    words_by_doc = list(map(words, texts))
    for row, doc_words in zip(rows, words_by_doc):
        assert (row.n_words, row.n_removed) == (
            len(doc_words),
            len(doc_words) - len(words(row.text)),
        )
        assert row.n_removed or row.text == texts[row.doc_id]
        for start, length, source_id, source_start in row.repeats:
            assert (source_id, source_start) < (row.doc_id, start) and length >= size
            assert (
                doc_words[start : start + length]
                == words_by_doc[source_id][source_start:][:length]
            )
    return rows


@pytest.mark.parametrize("size", [1, 2, 7, 20])
def test_matches_brute_force_on_two_word_vocabulary(spark, size):
    rng = random.Random(size)
    texts = [
        " ".join(rng.choices("ab", [4, 1], k=rng.randrange(120))) for _ in range(80)
    ]
    assert_matches_brute_force(spark, texts + EDGE_CASE_TEXTS, size, chunk_bytes=500)


def test_minimum_match_length_applies_at_any_offset(spark):
    texts = []
    for length in (19, 20, 21):
        for offset in range(22):
            passage = " ".join(f"p{length}.{offset}.{i}" for i in range(length))
            for prefix_length in (offset, offset * 7 % 11):
                texts.append(
                    f"{prose(len(texts), prefix_length)} s{len(texts)} {passage} e{len(texts)}"
                )
    assert {row.n_removed for row in assert_matches_brute_force(spark, texts)} == {
        0,
        20,
        21,
    }


def test_removes_maximal_match_and_preserves_remaining_whitespace(spark):
    passage = prose(1, 57)
    rows = assert_matches_brute_force(
        spark, [f"a b c {passage} d", f"Title\n\n{passage}\nThe  end", f"{passage} z"]
    )
    assert [row.text for row in rows[1:]] == ["Title\nThe  end", "z"]
    assert [list(map(tuple, row.repeats)) for row in rows] == [
        [],
        [(1, 57, 0, 3)],
        [(0, 57, 0, 3)],
    ]


def test_windows_do_not_span_documents(spark):
    all_words = prose(2, 70).split()
    rows = assert_matches_brute_force(
        spark,
        [" ".join(part) for part in (all_words[:35], all_words[35:], all_words[20:50])],
    )
    assert not any(row.n_removed for row in rows)


def test_handles_frequent_passage_and_long_document(spark):
    passage = prose(0, 60)
    texts = [f"{prose(i, i % 31)} {passage} {prose(-i, 5)}" for i in range(1, 400)]
    assert_matches_brute_force(
        spark,
        [*texts, prose(500, 100_000) + "\n" + prose(500, 100_000)],
        chunk_bytes=100_000,
    )


def test_result_is_independent_of_chunk_size(spark):
    df = documents(spark, [prose(i % 7, 50 + i) + " la" * i for i in range(60)])
    large_chunk_rows, small_chunk_rows = (
        sorted(remove_duplicate_substrings(df, 20, size).collect())
        for size in (1 << 20, 1000)
    )
    assert large_chunk_rows == small_chunk_rows


@pytest.mark.parametrize("chunk_bytes", [300, 1 << 20])
def test_small_and_large_chunks_match_brute_force(spark, chunk_bytes):
    texts = [f"{prose(i, i % 31)} {prose(i % 7, 15 + i % 40)}" for i in range(150)]
    assert_matches_brute_force(spark, texts + EDGE_CASE_TEXTS, chunk_bytes=chunk_bytes)


def test_texts_without_duplicates_are_unchanged(spark):
    assert_matches_brute_force(spark, [None, "short", prose(1, 40)])


def test_shuffle_count_is_independent_of_chunk_count(spark):
    texts = ["x" * 300_000, prose(1, 40), f"{prose(2, 7)} {prose(1, 40)}"]
    df = documents(spark, texts)
    large_chunk_plan, small_chunk_plan = (
        executed_plan(remove_duplicate_substrings(df, 20, size))
        for size in (1 << 20, 1)
    )
    assert small_chunk_plan.count("Exchange") == large_chunk_plan.count("Exchange")
    assert [
        row.n_removed for row in assert_matches_brute_force(spark, texts, chunk_bytes=1)
    ] == [0, 0, 40]


def test_deduplicates_text_in_duplicate_rows_and_skips_null_ids(spark):
    text = prose(3, 30)
    df = make_documents_df(
        spark, [(-5, text), (-5, text), (None, text), (2**62, text), (None, None)]
    )
    assert row_multiset(
        remove_duplicate_substrings(df), "doc_id", "text"
    ) == row_multiset([(-5, text), (-5, ""), (None, text), (2**62, ""), (None, None)])


def test_passes_through_extra_columns(spark):
    duplicates_df = documents(spark, [prose(1, 25)] * 2)
    df = with_conflicting_columns(duplicates_df, "chunk", "other_0", "n_words")
    assert row_multiset(
        remove_duplicate_substrings(df),
        "chunk",
        "other_0",
        "`a.b`",
        "n_words",
        "n_removed",
    ) == row_multiset(
        [("extra", "extra", "extra", 25, 0), ("extra", "extra", "extra", 25, 25)]
    )


def test_preserves_invalid_utf8_bytes(spark):
    # Synthetic text, deliberately corrupted with an invalid UTF-8 byte.
    corrupted_text = concat(unhex(lit("FF")).cast("string"), "doc_id", lit(" "), "text")
    result_df = remove_duplicate_substrings(
        documents(spark, [prose(1, 25)] * 2).withColumn("text", corrupted_text)
    )
    assert result_df.filter("doc_id = 1").select(F.hex("text")).first()[0] == "FF31"


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark, sample_dir):
    plan = executed_plan(
        remove_duplicate_substrings(
            spark.read.parquet(f"{sample_dir}/documents.parquet")
        )
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2
