"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Spark computes each n-gram's document
frequency per label and selects those with a statistically significant ratio. Each feature is that
ratio times the log of the n-gram's count, so a single insult is not diluted by a long text and
repeated insults weigh more. Text length is also a feature, since long texts contain some suspect
n-grams by chance. Logistic regression then learns the feature weights.

Null or empty text has no n-grams and gets the baseline score. Every input row gets one score, and
identical texts score the same. With no labelled documents, every score is one third.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log

from chargeyard.llm.batches import map_texts, slice_batches
from chargeyard.llm.learning import (
    MAX_TRAINING_ROWS,
    optimize_with_adam,
    build_feature_matrix,
    sample_labelled_documents,
    prior_logit,
    sigmoid,
)
from chargeyard.sources.scratch import materialize

NGRAM_SIZES = range(3, 8)
BUCKET_BITS = 22
MAX_FEATURES = 2048
# Feature selection thresholds: an n-gram must reach both this absolute log-count ratio and this
# likelihood-ratio statistic, which corresponds to a p-value of about 0.001.
MIN_RATIO = 1.5
MIN_SIGNIFICANCE = 11.0
# Quantization resolution, chosen so that the log of any possible count fits in one byte.
LEVELS_PER_DOUBLING = 8
# Length is measured in LENGTH_UNIT characters and scaled like an n-gram with ratio LENGTH_SCALE.
LENGTH_UNIT = 1000
LENGTH_SCALE = 2.0
WEIGHT_DECAY = 1e-3
CHUNK_CHARS = 2**18
# Normalize ASCII punctuation and whitespace to spaces.
ASCII_NORMALIZATION_TABLE = np.array(
    [c if chr(c).isalnum() else 32 for c in range(128)], np.uint32
)


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams in the text, in chunks of bounded size."""
    text = f" {text.lower()} "
    for start in range(0, len(text), CHUNK_CHARS):
        chunk = text[start : start + CHUNK_CHARS + NGRAM_SIZES[-1] - 1]
        chars = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        chars = np.where(
            chars < 128, ASCII_NORMALIZATION_TABLE.take(chars, mode="clip"), chars
        )
        hashes = np.zeros(len(chars) + 1, np.uint32)
        hashes_by_size = []
        for size in range(1, NGRAM_SIZES[-1] + 1):
            hashes = (hashes[:-1] + chars[size - 1 :]) * np.uint32(0x9E3779B1)
            hashes_by_size.append(hashes)
        yield np.concatenate(hashes_by_size[NGRAM_SIZES[0] - 1 :]) >> (32 - BUCKET_BITS)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's document frequency by label within one partition."""
    counts = np.zeros((2, 2**BUCKET_BITS), np.int32)
    last_seen_row = np.zeros(2**BUCKET_BITS, np.int32)
    rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
    for row_number, row in enumerate(rows, 1):
        for buckets in _hash_ngrams(row["text"]):
            new_buckets = buckets[last_seen_row[buckets] != row_number]
            counts[row["label"], new_buckets] += 1
            last_seen_row[new_buckets] = row_number
    used = np.flatnonzero(last_seen_row)
    yield pa.record_batch(
        {"bucket": used, "benign": counts[0, used], "toxic": counts[1, used]}
    )


def compute_log_count_ratios(
    sample: DataFrame, max_features: int = MAX_FEATURES
) -> pa.Table:
    """Return the ``bucket`` and log-count ``ratio`` of the most discriminative n-grams (G-test)."""
    counts = materialize(
        sample.select("text", "label")
        .mapInArrow(_count_document_frequencies, "bucket long, benign int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("benign").alias("benign"), F.sum("toxic").alias("toxic"))
    )
    total_benign, total_toxic = (
        n or 1 for n in counts.agg(F.sum("benign"), F.sum("toxic")).first()
    )
    toxic_share = total_toxic / (total_toxic + total_benign)
    classes = (col("toxic"), toxic_share), (col("benign"), 1 - toxic_share)
    # Additive smoothing: split one pseudo-count proportionally so that it favors neither label.
    smoothed_toxic, smoothed_benign = (count / share + 1 for count, share in classes)
    ratio = log(smoothed_toxic / smoothed_benign)
    total = col("toxic") + col("benign")
    g_statistic = 2 * sum(
        count * log(greatest(count, lit(1)) / (share * total))
        for count, share in classes
    )
    return (
        counts.filter((F.abs(ratio) >= MIN_RATIO) & (g_statistic >= MIN_SIGNIFICANCE))
        .orderBy(g_statistic.desc(), "bucket")
        .limit(max_features)
        .select("bucket", ratio.alias("ratio"))
        .toArrow()
    )


@dataclass(frozen=True)
class NgramFeatures:
    """Feature extractor for the selected n-gram hash buckets."""

    buckets: np.ndarray

    @cached_property
    def _numbers(self) -> np.ndarray:
        feature_ids = np.zeros(2**BUCKET_BITS, np.min_scalar_type(len(self.buckets)))
        feature_ids[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return feature_ids

    def levels(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log length and log feature counts, quantized to one byte each."""
        levels = np.zeros((len(texts), 1 + len(self.buckets)), np.uint8)
        for row, text in zip(levels, texts.to_pylist()):
            counts = np.zeros(len(row))
            counts[0] = len(text) / LENGTH_UNIT
            for buckets in _hash_ngrams(text):
                feature_ids = self._numbers.take(buckets)
                counts += np.bincount(feature_ids[feature_ids > 0], minlength=len(row))
            nonzero = np.flatnonzero(counts > 0)
            row[nonzero] = np.rint(LEVELS_PER_DOUBLING * np.log2(1 + counts[nonzero]))
        return levels


@dataclass(frozen=True)
class ToxicityModel:
    """A trained logistic regression toxicity model.

    ``evidence`` holds the log-odds weights per quantization level: length first, then each bucket.
    """

    buckets: np.ndarray
    evidence: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1 given only the text."""
        featurizer = NgramFeatures(self.buckets)

        def predict_proba(texts: pa.Array) -> list[np.ndarray]:
            logits = np.array(
                [(row * self.evidence).sum() for row in featurizer.levels(texts)]
            )
            return [sigmoid(logits + self.bias)]

        return map_texts(docs, predict_proba, "score double")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a model to predict ``label`` from up to ``max_rows`` documents, each represented by up
    to ``max_features`` one-byte n-gram features."""
    sample = sample_labelled_documents(docs, labels, max_rows)
    buckets, ratios = (
        c.to_numpy() for c in compute_log_count_ratios(sample, max_features).columns
    )
    levels, targets = build_feature_matrix(sample, NgramFeatures(buckets).levels)
    scales = np.append(LENGTH_SCALE, ratios) / LEVELS_PER_DOUBLING
    # Center the length feature so that its weight does not absorb part of the bias.
    centers = np.append(levels[:, 0].sum() / max(len(levels), 1), np.zeros(len(ratios)))
    weights = np.zeros(len(scales))
    bias = np.array(prior_logit(targets))

    def compute_gradients(rows: np.ndarray) -> list[np.ndarray]:
        features = (levels[rows] - centers) * scales
        errors = (sigmoid(features @ weights + bias) - targets[rows]) / len(rows)
        return [errors @ features + WEIGHT_DECAY * weights, errors.sum()]

    optimize_with_adam(
        [weights, bias], compute_gradients, len(targets), steps=1000, rate=0.03
    )
    coefficients = scales * weights
    return ToxicityModel(buckets, coefficients, float(bias - centers @ coefficients))
