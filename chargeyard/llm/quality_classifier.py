"""A quality classifier based on random-indexing word vectors (Kanerva et al., 2000).

Every word has a sparse random index vector, with a few signed entries hashed from its spelling and
a few from its shape, such as ``Aa,`` or ``a###``. A word's context vector is the sum of its
neighbors' index vectors over the whole corpus. Documents are represented by mean-pooling both
vectors over their words. A network with one hidden layer is trained on these features, and its
output is calibrated by temperature scaling on a holdout set.

Null or empty texts map to the zero vector and are scored normally. Every input row gets a score,
and identical texts get identical scores. Without labelled documents every score is 1/3.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from chargeyard.llm.batches import hash_strings, map_texts, slice_batches, split_words
from chargeyard.llm.learning import (
    MAX_TRAINING_ROWS,
    optimize_with_adam,
    build_feature_matrix,
    sample_labelled_documents,
    prior_logit,
    sigmoid,
)

DIMENSIONS = 64
NONZEROS_PER_HASH = 4
# Words are hashed into this many context vectors, which bounds the model size for any corpus.
WORD_BUCKETS = 2**14
HIDDEN_UNITS = 32
WEIGHT_DECAY = 1e-3
SHAPE_CLASSES = ((r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "9"))


def _build_index_vectors(vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash bucket and index vector."""
    shapes = pa.array(vocabulary, pa.string())
    for pattern, replacement in SHAPE_CLASSES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    word_hashes = hash_strings(vocabulary)
    shape_hashes = hash_strings(shapes.dictionary.to_pylist())[
        shapes.indices.to_numpy()
    ]

    vectors = np.zeros((len(vocabulary), DIMENSIONS), np.int8)
    for hashes, half in zip((word_hashes, shape_hashes), np.hsplit(vectors, 2)):
        for hash_bytes in hashes.view(np.uint8).reshape(-1, 8).T[-NONZEROS_PER_HASH:]:
            half[np.arange(len(hash_bytes)), hash_bytes % half.shape[1]] += np.where(
                hash_bytes < 128, 1, -1
            )
    return (word_hashes % WORD_BUCKETS).astype(np.int64), vectors


def _compute_partial_context_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the partial context vector sums for one partition."""
    sums = np.zeros((WORD_BUCKETS, DIMENSIONS), np.int64)
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        buckets, vectors = _build_index_vectors(words.vocabulary)
        doc_indices = np.repeat(np.arange(len(batch)), words.counts)
        adjacent = np.flatnonzero(doc_indices[:-1] == doc_indices[1:])
        left = words.indexes[adjacent]
        right = words.indexes[adjacent + 1]
        targets = buckets[np.append(left, right)]
        neighbors = np.append(right, left)
        for dimension, signs in enumerate(np.ascontiguousarray(vectors.T, float)):
            batch_sums = np.bincount(targets, signs.take(neighbors), WORD_BUCKETS)
            sums[:, dimension] += batch_sums.astype(np.int64)
    nonzero_buckets = np.flatnonzero(sums.any(axis=1))
    if len(nonzero_buckets):
        yield pa.record_batch(
            {"slot": nonzero_buckets, "sums": list(sums[nonzero_buckets])}
        )


def build_context_vectors(docs: DataFrame) -> np.ndarray:
    """Build L2-normalised context vectors from the whole corpus, one row per hash bucket."""
    texts = docs.select("text").dropna()
    totals = (F.sum(col("sums")[i]) for i in range(DIMENSIONS))
    bucket_sums = (
        texts.mapInArrow(_compute_partial_context_sums, "slot long, sums array<long>")
        .groupBy("slot")
        .agg(array(*totals).alias("sums"))
        .toArrow()
    )
    vectors = np.zeros((WORD_BUCKETS, DIMENSIONS))
    sums = pc.list_flatten(bucket_sums["sums"]).to_numpy().reshape(-1, DIMENSIONS)
    vectors[bucket_sums["slot"].to_numpy()] = sums
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _compute_pooled_features(contexts: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return each text's mean index and context vectors, plus its spelling and shape similarities:
    the mean dot product of index vectors over all word pairs and over adjacent pairs.
    """
    words = split_words(texts)
    buckets, vectors = _build_index_vectors(words.vocabulary)
    pooled = []
    for word_ids in words.per_text(np.arange(len(buckets))):
        index_vectors, n_words = vectors[word_ids], max(len(word_ids), 2)
        total = index_vectors.sum(axis=0, dtype=np.int32).astype(float)
        squares, adjacent = (
            (index_vectors[lag:] * index_vectors[: len(word_ids) - lag]).sum(
                axis=0, dtype=np.int32
            )
            for lag in (0, 1)
        )
        products = np.append((total**2 - squares) / n_words, adjacent) / (n_words - 1)
        unique_buckets, counts = np.unique(buckets[word_ids], return_counts=True)
        means = np.append(total, counts @ contexts[unique_buckets]) / n_words
        pooled.append(np.append(means, products.reshape(4, -1).sum(axis=1)))
    return np.array(pooled)


class MultilayerPerceptron:
    """Binary classifier with standardised inputs, one ReLU hidden layer, and one output logit."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, steps: int = 1500):
        n_features = inputs.shape[1]
        self._center = inputs.mean(axis=0) if len(inputs) else 0.0
        self._scale = inputs.std(axis=0) + 0.01 if len(inputs) else 1.0
        self._first = np.random.default_rng(0).normal(
            0, n_features**-0.5, (n_features, HIDDEN_UNITS)
        )
        self._first_bias = np.zeros(HIDDEN_UNITS)
        self._second = np.zeros(HIDDEN_UNITS)
        self._second_bias = np.array(prior_logit(labels))
        optimize_with_adam(
            [self._first, self._first_bias, self._second, self._second_bias],
            lambda batch_indices: self._gradients(
                inputs[batch_indices], labels[batch_indices]
            ),
            len(labels),
            steps,
            rate=0.01,
        )

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled_inputs = (inputs - self._center) / self._scale
        hidden = np.maximum(scaled_inputs @ self._first + self._first_bias, 0)
        return scaled_inputs, hidden, hidden @ self._second + self._second_bias

    def _gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        scaled_inputs, hidden, logits = self._layers(inputs)
        errors = (sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, self._second) * (hidden > 0)
        return [
            scaled_inputs.T @ hidden_errors + WEIGHT_DECAY * self._first,
            hidden_errors.sum(axis=0),
            errors @ hidden + WEIGHT_DECAY * self._second,
            errors.sum(),
        ]

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._layers(inputs)[2]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature (logit divisor) that minimises log loss.

    Labels are smoothed as in Platt scaling; otherwise perfect predictions would drive it to zero.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    temperatures = np.geomspace(0.1, 10, 201)
    scaled = logits / temperatures[:, None]
    return float(
        temperatures[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


@dataclass(frozen=True)
class QualityModel:
    contexts: np.ndarray
    network: MultilayerPerceptron
    temperature: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1 given only the text."""

        def predict_probabilities(texts: pa.Array) -> list[np.ndarray]:
            logits = self.network.logits(_compute_pooled_features(self.contexts, texts))
            # Round because floating-point error in a matrix product depends on the rest of the batch.
            return [sigmoid(logits / self.temperature).round(9)]

        return map_texts(docs, predict_probabilities, "score double")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Build word vectors from all documents and fit the classifier on up to ``max_rows`` labelled ones.

    20% of the labelled sample is held out for calibration; the rest is used for training.
    """
    contexts = build_context_vectors(docs)
    sample = sample_labelled_documents(docs, labels, max_rows)
    inputs, targets = build_feature_matrix(
        sample, partial(_compute_pooled_features, contexts)
    )
    n_holdout = len(targets) // 5
    network = MultilayerPerceptron(inputs[n_holdout:], targets[n_holdout:])
    temperature = fit_temperature(
        network.logits(inputs[:n_holdout]), targets[:n_holdout]
    )
    return QualityModel(contexts, network, temperature)
