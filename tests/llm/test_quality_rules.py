import re
from collections import Counter

import pyarrow.parquet as pq

from chargeyard.llm import queries
from chargeyard.llm.quality_rules import clean_documents, quality_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_by_doc_id,
    random_strings,
    random_prose,
    random_words,
)


def measures(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_quality_metrics_match_reference_implementation(spark, sample_dir):
    texts = pq.read_table(sample_dir / "documents.parquet")["text"].to_pylist()[:200]
    texts += [
        *EDGE_CASE_TEXTS,
        *random_strings([*"ab# \n\r😀"], 200, 150),
        random_prose(150_000, seed=1),
        "a " * 100_000,
    ]
    for text, row in zip(
        texts,
        collect_by_doc_id(quality_report(make_documents(spark, texts))),
        strict=True,
    ):
        assert measures(text).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])


def test_removes_failing_lines_and_rejects_heavily_filtered_documents(spark):
    clean_text = random_prose(120, seed=2)
    menu_text = " | ".join(random_words(60, seed=3))
    unterminated_text = clean_text + "\n\n" + " ".join(random_words(20, seed=4))
    texts = [
        f"Home | News | About\n{clean_text}\nAll rights reserved.\n### $$$ buy ***\nClick here\nWhat?!",
        f"{clean_text}\n{menu_text}",
        unterminated_text,
        random_prose(49, seed=5),
        None,
    ]
    docs = make_documents(spark, texts).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    first_row = collect_by_doc_id(quality_report(docs))[0]
    rules = ("navigation", "boilerplate", "punctuation")
    assert [first_row[f"n_{rule}_lines"] for rule in rules] == [1, 1, 2]
    assert collect_by_doc_id(clean_documents(docs)) == [
        {"doc_id": 0, "text": f"{clean_text}\nWhat?!", "n_chars": len(clean_text) + 7},
        {"doc_id": 2, "text": unterminated_text, "n_chars": len(unterminated_text)},
    ]


def test_filter_decisions_match_quality_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    report_df = queries.report_quality(spark, sample_dir).filter("NOT base_failed")
    report_df = report_df.join(labels_df, "doc_id")
    outcomes = Counter(
        (row["kept"], row["quality"]) for row in collect_by_doc_id(report_df)
    )
    assert set(outcomes) == {(True, 1), (False, 0)}
