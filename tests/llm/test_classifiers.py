import zlib

import numpy as np
import pandas as pd
import pytest

from chargeyard.llm import queries
from chargeyard.llm.learning import sample_labelled_documents, sigmoid
from chargeyard.llm.quality_classifier import build_context_vectors, fit_temperature
from chargeyard.llm.toxicity import CHUNK_CHARS, train_toxicity_model
from chargeyard.sources.literals import create_local_df
from tests.llm.corpus import make_documents, collect_by_doc_id, random_prose
from tests.support import values

LABEL_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 4, 2),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, folds, fold
):
    labels = pd.read_parquet(sample_dir / "labels.parquet")
    scored = pd.DataFrame(collect_by_doc_id(query(spark, str(sample_dir))))
    held_out = scored[scored.held_out].merge(labels)
    recalls = (held_out.predicted == held_out[label]).groupby(held_out[label]).mean()
    assert (held_out.predicted == held_out[label]).mean() > 0.94
    assert recalls.mean() > 0.74

    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    )
    assert set(held_out.doc_id) == set(labels.doc_id[is_held_out])
    labels.loc[is_held_out, label] = 1 - labels[label]
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")
    assert (
        collect_by_doc_id(query(spark, str(tmp_path)), "score") == scored.score.tolist()
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5000)
    labels = (rng.random(5000) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_words_with_same_context_have_same_vector(spark):
    vectors = build_context_vectors(
        make_documents(spark, ["big cat sat", "big dog sat", "alone", None])
    )
    nonzero_vectors = vectors[vectors.any(axis=1)]
    assert (len(nonzero_vectors), len(np.unique(nonzero_vectors, axis=0))) == (4, 2)


def test_detects_toxic_word_at_chunk_boundary_in_long_text(spark):
    # "zorgblat" is a placeholder for a toxic word.
    texts = [
        random_prose(60, seed) + " zorgblat" * (seed % 4 == 0) for seed in range(200)
    ]
    labels = create_local_df(
        spark, [(seed, int(seed % 4 == 0)) for seed in range(200)], LABEL_SCHEMA
    )
    model = train_toxicity_model(make_documents(spark, texts), labels)
    clean_text = random_prose(100_000, seed=999)
    toxic_text = clean_text[: CHUNK_CHARS - 6] + " ZORGBLAT! " + clean_text
    scores = collect_by_doc_id(
        model.score(make_documents(spark, [clean_text, toxic_text, None, ""])), "score"
    )
    assert [score > 0.5 for score in scores] == [False, True, False, False]


def test_toxicity_score_depends_on_term_frequency(spark):
    # "zorgblat" is a placeholder for a word that is toxic only when repeated.
    def make_text(seed: int, count: int) -> str:
        return random_prose(60, seed) + " zorgblat" * count

    is_toxic = [seed % 4 == 0 for seed in range(400)]
    texts = [
        make_text(seed, 6 if is_toxic[seed] else seed % 12 == 1) for seed in range(400)
    ]
    labels = create_local_df(spark, enumerate(map(int, is_toxic)), LABEL_SCHEMA)
    model = train_toxicity_model(make_documents(spark, texts), labels)
    test_docs = make_documents(
        spark, [make_text(999, count) for count in (0, 1, 6, 100_000)]
    )
    scores = collect_by_doc_id(model.score(test_docs), "score")
    assert [score > 0.5 for score in scores] == [False, False, True, True]


def test_sample_respects_max_rows_and_skips_invalid_labels(spark):
    docs = make_documents(spark, ["a", "a", "b", "c", None, *map(str, range(50))])
    labels = [(0, 0), (1, 1), (2, None), (3, 7), (4, 0), (4, 0), (None, 1), (99, 1)]
    sample = sample_labelled_documents(
        docs, create_local_df(spark, labels, LABEL_SCHEMA), max_rows=3
    )
    assert sorted(values(sample, "text", "label")) == [("", 0), ("a", 1)]
    valid_labels = create_local_df(
        spark, [(n, n % 2) for n in range(5, 55)], LABEL_SCHEMA
    )
    assert sample_labelled_documents(docs, valid_labels, max_rows=10).count() == 10
