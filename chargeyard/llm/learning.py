"""Shared classifier training utilities: bounded sampling of labelled texts and gradient descent."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from chargeyard.llm.batches import map_texts
from chargeyard.llm.columns import text_or_empty
from chargeyard.sources.scratch import materialize

MAX_TRAINING_ROWS = 20_000
BATCH_SIZE = 256


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash and deduplicate them by text.

    ``labels_df`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored; if a
    document or text has both labels, 1 takes precedence.
    """
    sampled_labels_df = (
        labels_df.filter(col("label").isin(0, 1))
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    deduplicated_df = texts_df.groupBy("text").agg(F.max("label").alias("label"))
    return materialize(deduplicated_df.withColumn("text_hash", xxhash64("text")))


def build_feature_matrix(
    sample_df: DataFrame, feature_fn: Callable[[pa.Array], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute features on the executors and collect the feature matrix and labels.

    Rows are sorted by text hash, which gives a deterministic pseudorandom order.
    """

    def serialize_features(texts: pa.Array) -> list[list[bytes]]:
        return [[row.tobytes() for row in feature_fn(texts)]]

    features_df = map_texts(
        sample_df, serialize_features, "features binary", keep=("text_hash", "label")
    )
    table = features_df.toArrow().sort_by("text_hash")
    dummy_features = feature_fn(pa.array([""]))
    matrix = np.frombuffer(
        b"".join(table["features"].to_pylist()), dummy_features.dtype
    )
    return matrix.reshape(len(table), dummy_features.shape[1]), table[
        "label"
    ].to_numpy().astype(float)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def prior_logit(labels: np.ndarray) -> float:
    """Return the smoothed log odds of label 1; with no labels, the prior probability is 1/3."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2)))


def optimize_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    n_rows: int,
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with Adam, using random mini-batches of row indexes.

    The learning rate decays linearly from ``rate`` to zero.
    """
    rng = np.random.default_rng(0)
    first_moments, second_moments = (
        [np.zeros_like(p) for p in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1 if n_rows else 0):
        step_size = (
            rate * (1 - step / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        batch = rng.integers(n_rows, size=BATCH_SIZE)
        for parameter, m, v, gradient in zip(
            parameters, first_moments, second_moments, gradient_fn(batch)
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
