"""Rule-based quality filtering: remove non-prose lines, then filter documents.

Each line is checked against navigation, boilerplate and punctuation rules. A document is rejected
if too much of its text is removed, or if the original is too short or too repetitive. All checks
run per row, without a shuffle.

Words are runs of characters other than ASCII whitespace. Null or empty texts have no words and are
rejected. Blank lines are always kept, so a document with no failing lines is unchanged. Duplicate
rows get the same result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from chargeyard.llm.columns import with_columns_no_inline, text_or_empty
from chargeyard.llm.documents import pack_documents, unpack_documents

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
MARKUP_OR_EMPHASIS_PATTERN = r"[#*$%&|<>!?=_~^{}\[\]\\]"
SENTENCE_END_PATTERN = r"""[.!?…:;。！？؟।]["'”’»)\]]*\s*$"""
MENU_SEPARATOR_PATTERN = r"\s[|>/»›·•]\s"
MENU_ENTRY_PATTERN = (
    r"(?i)^\W*(home|menu|search|log ?in|sign (in|up)|read more|next|previous|back to top"
    r"|skip to (main )?content|share (this|on \w+))\W*$"
)
BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|(licensed|released) under (the|cc)\b|©|copyright (\(c\) )?\d{4}"
    r"|(privacy|cookie) policy|terms of (use|service)|uses? cookies|enable javascript"
    r"|subscribe to our|lorem ipsum"
)


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 50
    max_repeat_pct: int = 50
    max_lost_pct: int = 30
    # Maximum percentage of markup and emphasis characters in a line of prose.
    max_markup_pct: int = 10
    # Shorter lines must end in terminal punctuation; longer ones may be truncated prose.
    fragment_chars: int = 40
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    notice_chars: int = 200


def _first_failed_rule(line: Column, limits: QualityThresholds) -> Column:
    """Return the name of the first rule the line fails, or null if it passes."""
    n_chars = length(line).cast("long")

    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern)).cast("long")

    is_menu = (count_matches(MENU_SEPARATOR_PATTERN) >= 2) & (
        5 * count_matches(MENU_SEPARATOR_PATTERN) >= count_matches(WORD_PATTERN)
    )
    is_fragment = n_chars < limits.fragment_chars
    # Always allow up to three markup characters, so lines like "What?!" pass.
    allowed_markup = greatest(limits.max_markup_pct * n_chars, lit(300))
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu | (is_fragment & line.rlike(MENU_ENTRY_PATTERN)), "navigation")
        .when(
            (n_chars <= limits.notice_chars) & line.rlike(BOILERPLATE_PATTERN),
            "boilerplate",
        )
        .when(
            100 * count_matches(MARKUP_OR_EMPHASIS_PATTERN) > allowed_markup,
            "punctuation",
        )
        .when(is_fragment & ~line.rlike(SENTENCE_END_PATTERN), "punctuation")
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = size(words) - 2
    columns = [F.slice(words, i, n_trigrams).alias(f"word{i}") for i in (1, 2, 3)]
    trigrams = arrays_zip(*columns, sequence(lit(1), n_trigrams).alias("position"))
    return when(n_trigrams > 0, sort_array(trigrams)).otherwise(array())


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def is_same_trigram(a: Column, b: Column) -> Column:
        return (
            (a["word3"] == b["word3"])
            & (a["word2"] == b["word2"])
            & (a["word1"] == b["word1"])
        )

    repeated = F.filter(
        trigrams,
        lambda t, i: is_same_trigram(t, get(trigrams, i - 1))
        | is_same_trigram(t, get(trigrams, i + 1)),
    )
    word_positions = transform(
        repeated["position"], lambda start: sequence(start, start + 2)
    )
    return size(array_distinct(flatten(word_positions)))


def _assess_quality(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    text = text_or_empty()
    df = with_columns_no_inline(
        pack_documents(docs),
        words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines=split(text, "\n"),
    )
    df = with_columns_no_inline(df, trigrams=_sorted_trigrams(col("words")))
    df = with_columns_no_inline(
        df,
        n_words=size("words").cast("long"),
        n_repeat_words=_count_repeated_trigram_words(col("trigrams")).cast("long"),
        failures=transform("lines", lambda line: _first_failed_rule(line, limits)),
    )
    passing_lines = F.filter("lines", lambda _, i: col("failures")[i].isNull())
    df = with_columns_no_inline(df, clean_text=array_join(passing_lines, "\n"))

    n_chars = length(text).cast("long")
    lost_chars = n_chars - length("clean_text")
    base_failed = (col("n_words") < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_pct * col("n_words")
    )
    passes_checks = ~base_failed & (100 * lost_chars <= limits.max_lost_pct * n_chars)
    return df.withColumns(
        {"lost_chars": lost_chars, "base_failed": base_failed, "kept": passes_checks}
    )


def quality_report(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each document's metrics, ``kept`` flag, removed line counts by rule, and cleaned text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in repeated trigrams. ``base_failed`` means too short or too repetitive.
    """
    non_blank_lines = F.filter("lines", lambda line: line.rlike(WORD_PATTERN))

    def count_failing_lines(rule: str) -> Column:
        rule_failures = F.filter("failures", lambda failure: failure == rule)
        return size(rule_failures).cast("long").alias(f"n_{rule}_lines")

    return with_columns_no_inline(
        _assess_quality(docs, limits), worded=non_blank_lines
    ).select(
        "doc_id",
        "n_words",
        length(array_join("words", "")).cast("long").alias("word_chars"),
        regexp_count(text_or_empty(), lit(SYMBOL_PATTERN))
        .cast("long")
        .alias("n_symbols"),
        (size("worded") - size(array_distinct("worded")))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
        "base_failed",
        "kept",
        *map(count_failing_lines, ("navigation", "boilerplate", "punctuation")),
        "lost_chars",
        "clean_text",
    )


def clean_documents(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the documents that pass the quality checks, with failing lines removed."""
    return unpack_documents(
        _assess_quality(docs, limits).filter("kept"), col("clean_text")
    )
