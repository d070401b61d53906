"""Test the built-in queries on the sample tables against SQL or Python references."""

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from starmart.llm import queries
from starmart.registry import get_reference_sql
from tests.llm.test_quality_rules import reference_measures
from tests.llm.test_simhash import distance, plain_fingerprint, reference_components
from tests.llm.test_tokens import expected_token_layout, reference_token_ids
from tests.support import assert_matches_sql, row_multiset


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    return dict(zip(texts, reference_token_ids(list(texts.values()))))


@pytest.mark.parametrize("query", [queries.nearest_vectors, queries.repeated_passages])
def test_queries_match_reference_sql(spark, sample_dir, query):
    assert assert_matches_sql(
        query(spark, sample_dir).toArrow(), get_reference_sql(query), sample_dir
    )


def test_stored_tokens(spark, sample_dir, token_ids):
    assert row_multiset(queries.stored_tokens(spark, sample_dir)) == row_multiset(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected_token_layout(
            token_ids, list(token_ids.values())
        )
    )


def test_token_counts(spark, sample_dir, texts, token_ids):
    assert row_multiset(queries.token_counts(spark, sample_dir)) == row_multiset(
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 2048)
        for doc_id, ids in token_ids.items()
    )


def test_near_duplicates(spark, sample_dir, texts):
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    assert row_multiset(queries.near_duplicates(spark, sample_dir)) == row_multiset(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(
            fingerprints, close_pairs
        ).items()
    )


def test_quality_verdicts(spark, sample_dir, texts):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    expected = ((doc_id, *reference_measures(text)) for doc_id, text in texts.items())
    assert row_multiset(verdicts_df.drop("kept", "failed_rules")) == row_multiset(
        expected
    )
    assert verdicts_df.filter(
        "kept <> (NOT base_failed AND failed_rules = '')"
    ).isEmpty()


def test_source_mix_schedules_every_byte(spark, sample_dir, texts):
    scheduled_bytes = Counter()
    for row in queries.source_mix(spark, sample_dir).collect():
        scheduled_bytes[row.doc_id] += row.length
    assert scheduled_bytes == {
        doc_id: len(text.encode()) + 1 for doc_id, text in texts.items()
    }
