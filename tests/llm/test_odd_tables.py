"""Test every operator with nulls, duplicate rows, conflicting column names and empty input."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chargeyard.llm import bpe, documents, queries, token_files
from chargeyard.llm.decontamination import measure_contamination, decontaminate
from chargeyard.llm.near_duplicates import drop_near_duplicates, duplicate_groups
from chargeyard.llm.personal_data import find_personal_data, redact_personal_data
from chargeyard.llm.pretokens import load_tokenizer
from chargeyard.llm.quality_classifier import train_quality_model
from chargeyard.llm.quality_rules import clean_documents, quality_report
from chargeyard.llm.secret_scan import scan_secrets
from chargeyard.llm.token_counts import count_tokens
from chargeyard.llm.toxicity import train_toxicity_model
from chargeyard.sources.literals import create_local_df
from chargeyard.sources.scratch import new_scratch_path
from tests.llm.corpus import random_prose
from tests.support import get_query_plan

# The email address and credential are fake.
SENSITIVE_TEXT = " Mail ann@example.org with token=a1b2c3d4e5."
ROWS = [
    (1, random_prose(60, 1) + SENSITIVE_TEXT),
    (1, random_prose(60, 1) + SENSITIVE_TEXT),
    (None, random_prose(60, 2) + SENSITIVE_TEXT),
    (None, None),
    (2, ""),
    (3, random_prose(60_000, 3)),
]
CONFLICTING_COLUMNS = "row document words lines kept spans start count score ids label new_text a.b".split()


def make_benchmark(docs: DataFrame) -> DataFrame:
    return create_local_df(
        docs.sparkSession, [(1, "not there")], "item_id long, text string"
    )


def make_labels(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", (col("doc_id") % 2).alias("label"))


def stored(docs: DataFrame) -> DataFrame:
    output_dir = new_scratch_path(docs.sparkSession)
    token_files.write_token_files(
        docs, load_tokenizer(queries.WORD_TOKENIZER), 2, output_dir
    )
    return token_files.read_documents(docs.sparkSession, output_dir).drop("start")


NATIVE_REPORTS = {
    "contamination": lambda docs: measure_contamination(docs, make_benchmark(docs)),
    "secrets": scan_secrets,
    "quality_rules": quality_report,
    "personal_data": find_personal_data,
}
REPORTS = NATIVE_REPORTS | {
    "duplicates": duplicate_groups,
    "quality_scores": lambda docs: train_quality_model(docs, make_labels(docs)).score(
        docs
    ),
    "toxicity_scores": lambda docs: train_toxicity_model(docs, make_labels(docs)).score(
        docs
    ),
    "token_files": stored,
    "bpe": lambda docs: bpe.encode(docs, load_tokenizer(queries.WORD_TOKENIZER), True),
    "token_counts": lambda docs: count_tokens(
        docs, load_tokenizer(queries.BYTE_TOKENIZER)
    ),
}
# Operators that return documents, each paired with its expected output doc_ids.
TRANSFORMS = {
    "clean": (clean_documents, [1, 1, None, 3]),
    "deduplicate": (drop_near_duplicates, [1, None, None, 2, 3]),
    "decontaminate": (
        lambda docs: decontaminate(docs, make_benchmark(docs), True),
        [1, 1, None, None, 2, 3],
    ),
    "redact": (redact_personal_data, [1, 1, None, None, 2, 3]),
}


@pytest.fixture(scope="module")
def odd(spark) -> DataFrame:
    null_columns = {
        "source": lit(None).cast("string"),
        "n_chars": lit(None).cast("long"),
    }
    df = create_local_df(spark, ROWS, "doc_id long, text string").coalesce(1)
    return df.withColumns(
        null_columns | {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture(scope="module")
def results(odd):
    """Run all operators concurrently on edge-case and empty input, yielding futures by name."""
    operators = REPORTS | {name: operator for name, (operator, _) in TRANSFORMS.items()}

    def run_operator(operator) -> list:
        return [operator(docs).toArrow() for docs in (odd, odd.filter("doc_id < 0"))]

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_operator, operator)
            for name, operator in operators.items()
        }


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_one_row_per_input_row(results, name):
    result, empty_result = results[name].result()
    assert Counter(result["doc_id"].to_pylist()) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    first, second = (row for row in result.to_pylist() if row["doc_id"] == 1)
    assert first == second
    assert all(
        result[column].null_count == 0
        for column in result.column_names
        if not column.endswith("_id")
    )
    assert (len(empty_result), empty_result.column_names) == (0, result.column_names)


@pytest.mark.parametrize("name", TRANSFORMS)
def test_transform_preserves_all_columns(odd, results, name):
    result, empty_result = results[name].result()
    assert Counter(result["doc_id"].to_pylist()) == Counter(TRANSFORMS[name][1])
    assert result.column_names == empty_result.column_names == odd.columns
    assert all(
        set(result[column].to_pylist()) == {"mine"} for column in CONFLICTING_COLUMNS
    )
    assert len(empty_result) == 0


def test_redacts_rows_with_null_doc_id(results):
    texts = results["redact"].result()[0]["text"].drop_null().to_pylist()
    assert sum("[EMAIL]" in text for text in texts) == 3


@pytest.mark.parametrize("train", [train_quality_model, train_toxicity_model])
def test_scores_default_to_one_third_without_labels(odd, train):
    scores = (
        train(odd, make_labels(odd).limit(0)).score(odd).toArrow()["score"].to_pylist()
    )
    assert scores == pytest.approx([1 / 3] * len(ROWS))


def test_results_unchanged_when_findings_exceed_broadcast_limit(
    spark, odd, results, monkeypatch
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", 0)
    findings_df = scan_secrets(odd)
    assert not re.search(
        "strategy=broadcast|Python|Arrow", get_query_plan(findings_df, "extended")
    )
    expected = results["secrets"].result()[0].to_pylist()
    assert sorted(findings_df.toArrow().to_pylist(), key=str) == sorted(
        expected, key=str
    )
