"""Quality classifier: a small calibrated network on pooled random-indexing word vectors.

The word vectors are trained unsupervised on the whole corpus. Only the network is fitted on the
driver, using a bounded sample of labelled documents. Text is never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from starmart.llm.labels import get_consistent_labels
from starmart.llm.network import Network, fit_network
from starmart.llm.random_indexing import IndexSpace, WordVectors, learn_word_vectors
from starmart.llm.sharing import share
from starmart.llm.words import as_bytes, batched_text_udf


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and network for scoring, sized by the index space (about 5 MB by default)."""

    vectors: WordVectors
    network: Network


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    space: IndexSpace = IndexSpace(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from document ``text``, joined on ``doc_id``.

    The network is fitted on at most ``max_examples`` labelled documents, sampled by id hash so the
    model does not depend on partitioning. Null, conflicting and unmatched labels are ignored, and
    examples are deduplicated by id. Unless both classes are present, the model predicts a constant
    score, which is 0.5 if there are no examples.
    """
    vectors = learn_word_vectors(documents, space)
    broadcast = share(documents.sparkSession, vectors)

    def pool_vectors(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in broadcast.value.pool(texts)], pa.binary()
        )

    sample = (
        get_consistent_labels(labels)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    features = batched_text_udf(pool_vectors, "binary")(col("text").cast("string"))
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "quality", features.alias("features"))
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    broadcast.unpersist()
    matrix = np.frombuffer(
        b"".join(as_bytes(examples["features"].combine_chunks())), np.float32
    )
    matrix = matrix.reshape(-1, vectors.pooled_size)
    network = fit_network(matrix, examples["quality"].to_numpy(), seed=space.seed)
    return QualityModel(vectors, network)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is good, based only on its full ``text``.

    Null text is scored as an empty string. All rows are preserved, including duplicates, and an
    existing ``score`` column is overwritten.
    """
    broadcast = share(documents.sparkSession, model)

    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(
            broadcast.value.network.probabilities(broadcast.value.vectors.pool(texts))
        )

    score = batched_text_udf(predict_quality, "double")(col("text").cast("string"))
    return documents.withColumn("score", score)
