"""Builders for small synthetic corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chargeyard.sources.literals import create_local_df

SYLLABLES = "ka lo mi ne su ta ri po vé ñu dor fen".split()

# Synthetic tokenizer edge cases: special tokens, unusual whitespace and casing, combining marks,
# recently added Unicode characters, and long runs without a delimiter.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t\x0b\x0c\r  x  \n",
    "It's I'LL 'S we'd've 12345 3.14 a_b ''s",
    "a<|endoftext|>b  <|endoftext|><|startoftext|> <|ENDOFTEXT|> <|endoftext| </w> x</w>",
    "ΟΔΟΣ İstanbul ǅ ẞ é ́ Å Å ﬁ ½² 한국어 한",
    "a  b\x85 c\x1c\x1f d  　e᠎ f​﻿ \x00",
    "漢字かな 😀👍🏽 \U0001e4d0\U00011f04 \U0010ffff \U00011935\U00011930",
    "a" * 3001,
    "=" * 700 + " " * 5000 + "ab" * 2500 + "\n" * 300 + "é😀 " * 2000,
]


def random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(num_words: int, seed: int) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    words = random_words(num_words, seed)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def random_strings(fragments: list[str], count: int, max_fragments: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(2)


def collect_by_doc_id(df: DataFrame, column: str | None = None) -> list:
    """Collect the rows as dictionaries, or one column's values, sorted by ``doc_id``."""
    table = df.toArrow().sort_by("doc_id")
    return (table[column] if column else table).to_pylist()
