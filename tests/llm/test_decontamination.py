from chargeyard.llm import queries, sql
from chargeyard.llm.decontamination import measure_contamination, decontaminate
from chargeyard.sources.literals import create_local_df
from tests.llm.corpus import (
    make_documents,
    collect_by_doc_id,
    random_prose,
    random_words,
)
from tests.support import assert_same_rows, run_sql

BENCHMARK_WORDS = random_words(30, seed=1)
BENCHMARK_ITEMS = [
    " ".join(BENCHMARK_WORDS),
    "Two Words",
    "lonely",
    None,
    "?!",
    "ÉCOLE x y z",
    *["two words"] * 6,
]
TEXTS = [
    None,
    "",
    random_prose(200, seed=2),
    "-".join(BENCHMARK_WORDS[:12]),
    "x " + ", ".join(BENCHMARK_WORDS[3:16]) + " y " + "\n".join(BENCHMARK_WORDS),
    "TWO_words, two wordsy",
    "lonely " + "x " * 19,
    "lonely " + "x " * 20,
    "école x y z, ÉCOLE x y",
    "lonely two words " * 30,
]


def make_benchmark(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def test_contamination_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sql.BENCHMARK_CONTAMINATION, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, str(sample_dir)), expected)


def test_short_benchmark_items_and_contamination_threshold(spark, corpus_dir):
    data_dir = corpus_dir(TEXTS, BENCHMARK_ITEMS)
    actual = (
        queries.benchmark_contamination(spark, data_dir).toArrow().sort_by("doc_id")
    )
    assert_same_rows(actual, run_sql(sql.BENCHMARK_CONTAMINATION, data_dir))
    assert actual["n_hit"].to_pylist() == [0, 0, 0, 0, 43, 2, 1, 1, 0, 90]
    assert actual["contaminated"].to_pylist()[6:8] == [True, False]


def test_handles_long_document_with_many_matches(spark):
    docs = make_documents(spark, ["lonely two words x " * 30_000])
    (row,) = collect_by_doc_id(
        measure_contamination(docs, make_benchmark(spark, enumerate(BENCHMARK_ITEMS)))
    )
    assert (row["n_words"], row["n_hit"], len(row["passages"])) == (
        120_000,
        90_000,
        30_000,
    )


def test_sharded_benchmark_matches_unsharded(spark):
    docs = make_documents(spark, TEXTS)
    benchmark_df = make_benchmark(spark, enumerate(BENCHMARK_ITEMS))
    unsharded = collect_by_doc_id(measure_contamination(docs, benchmark_df))
    assert (
        collect_by_doc_id(measure_contamination(docs, benchmark_df, shard_bytes=4000))
        == unsharded
    )
    assert unsharded[4]["passages"] == [
        {"start": 1, "end": 14},
        {"start": 15, "end": 45},
    ]


def test_decontaminate_drops_documents_or_removes_passages(spark):
    clean_text = random_prose(100, seed=3)
    docs = make_documents(
        spark,
        [f"😀 Two,  words! {clean_text} two words", "two words", clean_text, None],
    )
    benchmark_df = make_benchmark(spark, [(None, "two words")])
    assert collect_by_doc_id(decontaminate(docs, benchmark_df), "doc_id") == [0, 2, 3]
    cleaned_df = decontaminate(docs, benchmark_df, cut_passages=True)
    assert collect_by_doc_id(cleaned_df, "text") == [
        f"😀 ! {clean_text} ",
        clean_text,
        None,
    ]
    assert decontaminate(docs, make_benchmark(spark, [])).count() == 4
