import corpus_pipeline
from chargeyard.llm.pretokens import load_tokenizer
from chargeyard.llm.queries import WORD_TOKENIZER
from tests.llm.corpus import collect_by_doc_id, random_prose, random_words


def test_pipeline_applies_every_stage(spark, corpus_dir):
    clean_text, original_text, benchmark_text, filler_text = (
        random_prose(200, seed) for seed in range(4)
    )
    texts = [
        clean_text,
        " | ".join(random_words(80, seed=9)),
        f"Home | News | About\n{original_text}",
        original_text + " One more.",
        f"{random_prose(100, seed=8)}\n{benchmark_text}",
        # The email address is fake.
        f"Write to ann@example.org today. {filler_text}",
        None,
    ]
    rows = collect_by_doc_id(
        corpus_pipeline.run(spark, corpus_dir(texts, [benchmark_text]))
    )
    tokenizer = load_tokenizer(WORD_TOKENIZER)
    expected = {
        0: clean_text,
        2: original_text,
        5: f"Write to [EMAIL] today. {filler_text}",
    }
    assert {row["doc_id"]: row["ids"] for row in rows} == {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in expected.items()
    }


def test_empty_corpus_returns_no_rows(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir([])).isEmpty()
