"""Benchmark decontamination: detect and remove test items from training documents.

Texts are split into words on ASCII punctuation, spaces and control characters, with ASCII letters
lowercased. A window is an n-gram of ``window_size`` words from a benchmark item, or the whole item
if it is shorter. The windows are broadcast as a hash set, every position of every document is
looked up in it, and each hit is verified by exact comparison. Only the hits are shuffled.

Null or empty text has no words, in both documents and items. An item with a null id contributes to
the hit count but is not listed. Duplicate items count once; duplicate documents each produce an
output row.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from chargeyard.llm import spans
from chargeyard.llm.columns import (
    with_columns_no_inline,
    let,
    lower_ascii,
    text_or_empty,
)
from chargeyard.llm.documents import (
    MAX_BROADCAST_BYTES,
    ROW_OVERHEAD_BYTES,
    row_key,
    unpack_documents,
    join_findings,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PCT = 5
# Prefilter on this many leading words, since few positions share a prefix with any window.
PREFIX_WORDS = 3


def _with_words(df: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower_ascii(text_or_empty()), lit(WORD_PATTERN), 0)
    return with_columns_no_inline(df, words=words).filter(size("words") > 0)


def _explode_window_starts(window_size: int) -> Column:
    """Generate one row per zero-based window offset, or just offset 0 if no full window fits."""
    return explode(sequence(lit(0), greatest(size("words") - window_size, lit(0))))


def _build_benchmark_windows(benchmark_df: DataFrame, window_size: int) -> DataFrame:
    items_df = _with_words(benchmark_df.select("item_id", "text")).withColumn(
        "start", _explode_window_starts(window_size)
    )
    window = F.slice("words", col("start") + 1, window_size)
    return items_df.select("item_id", window.alias("window")).distinct()


def _find_window_matches(
    docs_df: DataFrame, windows_df: DataFrame, prefix_words: int
) -> DataFrame:
    """Return one row per matching document span and benchmark item."""

    def hash_prefix(words_col: str, start: Column) -> Column:
        return xxhash64(
            *(get(words_col, start + i) for i in range(prefix_words))
        ).alias("opening")

    prefixes_df = windows_df.select(
        hash_prefix("window", lit(0)), size("window").alias("width")
    )
    hashes_df = windows_df.select(xxhash64("window").alias("hash"))
    return (
        _with_words(docs_df.select(row_key(), "text"))
        .select("row", "words", _explode_window_starts(prefix_words).alias("start"))
        .select("*", hash_prefix("words", col("start")))
        .join(broadcast(prefixes_df.distinct()), "opening")
        .withColumn("window", F.slice("words", col("start") + 1, col("width")))
        .withColumn("hash", xxhash64("window"))
        .join(broadcast(hashes_df), "hash", "left_semi")
        .join(broadcast(windows_df), "window")
        .select(
            "row",
            size("words").alias("n_words"),
            struct("start", (col("start") + size("window")).alias("end")).alias(
                "place"
            ),
            "item_id",
        )
    )


def _with_benchmark_hits(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    """Return the packed documents with their matched word spans and benchmark item ids.

    A benchmark too large for one broadcast is sharded by hash. Scanning the corpus once per shard
    is much cheaper than shuffling the corpus's windows.
    """
    windows_df = _build_benchmark_windows(benchmark_df, window_size)
    window_bytes = (
        octet_length(array_join("window", "")) + 16 * window_size + ROW_OVERHEAD_BYTES
    )
    total_bytes, min_words = windows_df.agg(
        F.sum(window_bytes), F.min(size("window"))
    ).first()
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    shards = (
        windows_df.filter(pmod(xxhash64("window"), n_shards) == i)
        for i in range(n_shards)
    )
    prefix_words = min(min_words or 1, PREFIX_WORDS)
    matches_df = reduce(
        DataFrame.union,
        (_find_window_matches(docs_df, shard_df, prefix_words) for shard_df in shards),
    )

    hit_positions = transform(
        collect_set("place"), lambda span: sequence(span["start"], span["end"] - 1)
    )
    hits_df = matches_df.groupBy("row", "n_words").agg(
        sort_array(array_distinct(flatten(hit_positions))).alias("hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    next_positions = transform("hit", lambda position: position + 1)
    passages = zip_with(
        array_except("hit", next_positions),
        array_except(next_positions, "hit"),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    summary_cols = {"n_hit": size("hit").cast("long"), "passages": passages}
    return join_findings(docs_df, hits_df.withColumns(summary_cols).drop("hit"))


def _is_contaminated(threshold_pct: int) -> Column:
    return coalesce(
        100 * col("n_hit") >= threshold_pct * col("n_words").cast("long"), lit(False)
    )


def measure_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATION_THRESHOLD_PCT,
    shard_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return benchmark overlap metrics for each document.

    Each row has ``doc_id``, ``n_words``, ``n_hit`` (words inside a matched window), the matched
    ``item_ids``, the matched ``passages`` as word ranges, and a ``contaminated`` flag that is set
    when the hits cover at least ``threshold_pct`` percent of the words.
    """
    return _with_benchmark_hits(docs_df, benchmark_df, window_size, shard_bytes).select(
        "doc_id",
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("n_words"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("passages", array()).alias("passages"),
        _is_contaminated(threshold_pct).alias("contaminated"),
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    cut_passages: bool = False,
    window_size: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATION_THRESHOLD_PCT,
    shard_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop contaminated documents; with ``cut_passages``, remove matched passages from the rest."""
    retained_df = _with_benchmark_hits(
        docs_df, benchmark_df, window_size, shard_bytes
    ).filter(~_is_contaminated(threshold_pct))
    if not cut_passages:
        return unpack_documents(retained_df)

    def to_code_point_spans(word_spans: Column) -> Column:
        return transform(
            "passages",
            lambda span: word_spans[span["start"]].withField(
                "end", word_spans[span["end"] - 1]["end"]
            ),
        )

    word_spans = spans.find(col("text"), [spans.SpanKind("word", WORD_PATTERN)])
    retained_df = with_columns_no_inline(
        retained_df, cuts=when(col("n_hit") > 0, let(word_spans, to_code_point_spans))
    )
    return unpack_documents(
        retained_df, spans.replace(col("text"), col("cuts"), lambda _: lit(""))
    )
