import random

import numpy as np
import pyarrow as pa
import pytest

from chargeyard.llm import near_duplicates, queries, sql
from chargeyard.llm.minhash import SimilarityConfig, sketch
from chargeyard.llm.near_duplicates import duplicate_groups
from tests.llm.corpus import (
    make_documents,
    collect_by_doc_id,
    random_prose,
    random_words,
)
from tests.support import assert_same_rows, run_sql


def make_numbered_text(start: int, end: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def make_variants(
    base_words: list[str], count: int, most_edits: int, seed: int
) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(count):
        edited = list(base_words)
        for _ in range(rng.randint(1, most_edits)):
            edited[rng.randrange(len(base_words))] = f"edit{rng.randrange(50)}"
        texts.append(" ".join(edited))
    return texts


def test_duplicate_groups_match_reference_sql(spark, sample_dir):
    expected = run_sql(sql.NEAR_DUPLICATE_GROUPS, sample_dir)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.near_duplicate_groups(spark, str(sample_dir)), expected)


def test_small_blocks_preserve_sparse_clusters_chains_and_borderline_pairs(
    spark, corpus_dir
):
    long_text = random_prose(3000, seed=3)
    texts = [
        None,
        "",
        " \n",
        "",
        "One",
        "one\t",
        "É",
        "é",
        "a b c",
        "a  b\nc",
        "a b c d",
    ]
    texts += [make_numbered_text(0, 103, "p"), make_numbered_text(0, 83, "p")]
    texts += [make_numbered_text(0, 103, "q"), make_numbered_text(0, 82, "q")]
    texts += [
        long_text,
        long_text + " more",
        *(make_numbered_text(8 * i, 8 * i + 100) for i in range(30)),
    ]
    texts += make_variants(random_words(90, seed=1), 250, most_edits=4, seed=2)
    data_dir = corpus_dir(texts)
    docs = queries.read_table(spark, data_dir, "documents")
    groups = (
        duplicate_groups(docs, SimilarityConfig(4), block_documents=8)
        .toArrow()
        .sort_by("doc_id")
    )
    assert_same_rows(groups, run_sql(sql.NEAR_DUPLICATE_GROUPS, data_dir))
    components = groups["component_id"].to_pylist()
    assert (
        components[:47]
        == [0, 1, 2, 3, 4, 4, 6, 7, 8, 8, 10, 11, 11, 13, 14, 15, 15] + [17] * 30
    )
    assert 10 < len(set(components[47:])) < 200


def test_dense_clusters_skip_pairwise_block_comparison(spark, monkeypatch):
    link_counts = []
    original_remaining_links = near_duplicates._remaining_links

    def spy_remaining_links(*args):
        links_df = original_remaining_links(*args)
        link_counts.append(links_df.count())
        return links_df

    monkeypatch.setattr(near_duplicates, "_remaining_links", spy_remaining_links)
    long_text = random_prose(100_000, seed=6)
    texts = [
        *make_variants(random_words(300, seed=4), 1500, 1, seed=5),
        *["same old text"] * 1500,
    ]
    groups_df = duplicate_groups(
        make_documents(spark, [*texts, long_text, long_text[:-500]])
    )
    assert (
        collect_by_doc_id(groups_df, "component_id")
        == [0] * 1500 + [1500] * 1500 + [3000] * 2
    )
    assert link_counts == [0]


def test_minhash_collisions_follow_binomial_distribution_and_meet_threshold():
    config = SimilarityConfig(shingle_words=1)
    texts = [
        make_numbered_text(0, end, f"{pair_id}-")
        for pair_id in range(2000)
        for end in (100, 80)
    ]
    signatures = np.array(sketch(pa.array(texts), config)[2])
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.5)
    assert collisions.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.15)
    assert collisions.min() >= config.min_collisions > 64
