"""Test random indexing against a reference implementation and the classifier on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from starmart.llm import queries
from starmart.llm.classifier import score_quality, train_quality_model
from starmart.llm.labels import is_held_out
from starmart.llm.network import fit_network, fit_temperature
from starmart.llm.random_indexing import IndexSpace, WordVectors, context_sums
from starmart.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import row_multiset, table

LABELS_SCHEMA = "doc_id long, quality int"
INDEX_SPACE = IndexSpace(dimensions=16, word_slots=64, shape_slots=16)


def test_context_vectors_sum_rotated_index_vectors_of_neighbours(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 200), prose(2, 50)]
    index_vectors = np.zeros((INDEX_SPACE.slots, INDEX_SPACE.dimensions), int)
    for dimensions, signs in zip(*INDEX_SPACE.index_entries()):
        index_vectors[np.arange(INDEX_SPACE.slots), dimensions] += signs
    expected = np.zeros_like(index_vectors)
    for text in texts:
        slots = list(
            zip(*INDEX_SPACE.slots_of(split_words(pa.array([text], pa.string()))))
        )
        for left, right in zip(slots, slots[1:]):
            expected[list(left)] += np.roll(index_vectors[right[0]], 1)
            expected[list(right)] += np.roll(index_vectors[left[0]], -1)
    assert np.array_equal(context_sums(documents(spark, texts), INDEX_SPACE), expected)


def test_pooling_does_not_truncate_long_text():
    embeddings = np.random.default_rng(0).random(
        (INDEX_SPACE.slots, INDEX_SPACE.dimensions), np.float32
    )
    texts = pa.array([prose(0, 20_000) + " ###" * 5000, None])
    word_slots, shape_slots = INDEX_SPACE.slots_of(split_words(texts))
    vectors = embeddings[word_slots].astype(float) + embeddings[shape_slots]
    means = (
        term.mean(axis=0) for term in (vectors, vectors**2, vectors[1:] * vectors[:-1])
    )
    long_text_features, null_text_features = WordVectors(INDEX_SPACE, embeddings).pool(
        texts
    )
    assert long_text_features == pytest.approx(
        np.hstack([*means, np.log(25_001)]), rel=1e-3
    )
    assert not null_text_features.any()


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features[:, 0] * features[:, 1]))
    labels = (rng.random(len(true_probs)) < true_probs).astype(int)
    predicted_probs = fit_network(features[:8000], labels[:8000]).probabilities(
        features[8000:]
    )
    assert np.abs(predicted_probs - true_probs[8000:]).mean() < 0.04
    confidence = np.maximum(predicted_probs, 1 - predicted_probs).mean()
    assert confidence == pytest.approx(
        np.mean((predicted_probs > 0.5) == labels[8000:]), abs=0.02
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_held_out_accuracy_meets_per_class_thresholds(spark, data_root):
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    held_out = queries.quality_scores(spark, str(data_root / "sf0.1")).filter(
        "held_out"
    )
    is_correct = (col("predicted") == col("quality")).cast("int")
    accuracy = dict(
        held_out.join(labels, "doc_id")
        .groupBy("quality")
        .agg(avg(is_correct))
        .collect()
    )
    assert accuracy[1] > 0.98 and accuracy[0] > 0.93


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample_dir, tmp_path
):
    flipped_label = when(is_held_out(col("doc_id")), 1 - col("quality")).otherwise(
        col("quality")
    )
    blank_metadata = {"lang": lit(""), "source": lit("")}
    overrides = {"labels": {"quality": flipped_label}, "documents": blank_metadata}
    for name, columns in overrides.items():
        df = spark.read.parquet(f"{sample_dir}/{name}.parquet").withColumns(columns)
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    original_scores, new_scores = (
        dict(queries.quality_scores(spark, folder).select("doc_id", "score").collect())
        for folder in (sample_dir, str(tmp_path))
    )
    assert new_scores == pytest.approx(original_scores)


def test_handles_edge_case_texts_duplicates_noisy_labels_and_conflicting_columns(spark):
    rows = [(i, prose(i, 40) if i % 2 else "$$$ " * (i + 1)) for i in range(20)]
    rows += [rows[0], rows[1], (None, prose(0, 40)), *enumerate(EDGE_CASE_TEXTS, 100)]
    labels = [(i, i % 2) for i in range(20)] + [
        (1, 1),
        (2, 1),
        (3, None),
        (None, 0),
        (999, 0),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "quality", "features"
    )
    scored = score_quality(
        docs, train_quality_model(docs, table(spark, LABELS_SCHEMA, labels))
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] > 0.5 > scores[2] and scores[100] == pytest.approx(scores[101])


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark):
    docs = documents(spark, ["a", None])
    empty_docs = documents(spark, [])
    for corpus, labels, prior in (
        (empty_docs, [], 0.5),
        (docs, [(0, 1), (1, 1)], 0.75),
    ):
        model = train_quality_model(
            corpus, table(spark, LABELS_SCHEMA, labels), space=INDEX_SPACE
        )
        assert row_multiset(
            score_quality(docs, model).select(F.round("score", 9))
        ) == row_multiset([(prior,)] * 2)
    assert score_quality(empty_docs, model).collect() == []
