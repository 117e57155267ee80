"""Find and replace text spans using only built-in Spark functions.

A span is a struct with ``kind``, ``start`` and ``end``. Offsets are in code points and ``end`` is
exclusive. Runtime is roughly linear in the text length, regardless of the number of spans.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    repeat,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from chargeyard.llm.columns import let, prefix_scan
from chargeyard.llm.documents import row_key, join_findings

CONTEXT_CHARS = 48


@dataclass(frozen=True)
class SpanKind:
    """A named regex with an optional match validator. The regex must not match an empty string."""

    name: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None


def _find_spans_of_kind(text: Column, kind: SpanKind) -> Column:
    """Find all spans of one kind.

    Spark does not return match offsets, so they come from a prefix sum of match and gap lengths.
    """

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts[0], parts[1]
        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(
            prefix_scan(offset_deltas, operator.add),
            lambda end, i: struct(
                lit(kind.name).alias("kind"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    parts = array(
        regexp_extract_all(text, lit(kind.pattern), 0), split(text, kind.pattern)
    )
    spans = let(parts, build_spans)
    if kind.accepts:
        spans = F.filter(spans, lambda span: kind.accepts(span["value"]))
    return when(text.rlike(kind.pattern), spans).otherwise(array())


def find(text: Column, kinds: Sequence[SpanKind]) -> Column:
    """Return each kind's leftmost non-overlapping matches as spans, with the matched ``value`` and
    its ``before`` and ``after`` context. Null text yields no spans."""
    return concat(*(_find_spans_of_kind(text, kind) for kind in kinds))


def extract_span_rows(
    docs: DataFrame, kinds: Sequence[SpanKind], fallback: SpanKind, *columns: Column
) -> DataFrame:
    """Return one row per span of ``kinds``, plus one per ``fallback`` span in the unmatched text."""
    text = col("text")

    def add_fallback_spans(spans: Column) -> Column:
        masked = replace(
            text, spans, lambda s: repeat(lit("\n"), s["end"] - s["start"])
        )
        return concat(
            spans,
            let(masked, lambda remaining: _find_spans_of_kind(remaining, fallback)),
        )

    # Compute the key before exploding to avoid copying the full text into every span row.
    keyed = docs.select(row_key(), *columns, text)
    return keyed.select(
        *keyed.columns[:-1], inline(let(find(text, kinds), add_fallback_spans))
    )


def _trim_overlaps(spans: Column) -> Column:
    """Sort spans and trim any overlap with earlier ones, dropping fully covered spans."""

    def clip(sorted_spans: Column) -> Column:
        def clip_starts(running_max_end: Column) -> Column:
            return transform(
                sorted_spans,
                lambda s, i: s.withField(
                    "start", greatest(s["start"], get(running_max_end, i - 1))
                ),
            )

        return let(prefix_scan(sorted_spans["end"], greatest), clip_starts)

    def longest_first_key(span: Column) -> Column:
        start, end, kind = (span[name].alias(name) for name in ("start", "end", "kind"))
        return struct(start, (-span["end"]).alias("order"), end, kind)

    clipped = let(sort_array(transform(spans, longest_first_key)), clip)
    return F.filter(clipped, lambda span: span["start"] < span["end"])


def _slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    """Slice UTF-32 encoded text. The fixed width allows seeking to an offset without a scan."""
    byte_slice = substring(code_points, 4 * start + 1, 4 * (end - start))
    # Prepend a space so the decoder does not treat a leading U+FEFF as a byte order mark.
    padded = decode(concat(lit(" ".encode("utf-32-be")), byte_slice), "UTF-32")
    return substr(padded, lit(2))


def replace(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace every span in the text. Spans may overlap and need not be sorted."""

    def rewrite(inputs: Column) -> Column:
        code_points = inputs["code_points"]
        trimmed_spans = inputs["cuts"]
        pieces = transform(
            trimmed_spans,
            lambda span, i: concat(
                _slice_code_points(
                    code_points,
                    coalesce(get(trimmed_spans, i - 1)["end"], lit(0)),
                    span["start"],
                ),
                replacement(span),
            ),
        )
        tail = substr(text, element_at(trimmed_spans, -1)["end"] + 1)
        return concat(array_join(pieces, ""), tail)

    inputs = struct(
        encode(text, "UTF-32").alias("code_points"), _trim_overlaps(spans).alias("cuts")
    )
    return when(size(spans) > 0, let(inputs, rewrite)).otherwise(text)


def with_spans(docs: DataFrame, span_rows: DataFrame) -> DataFrame:
    """Return the packed documents with a ``spans`` array collected from ``span_rows`` by row key."""
    span = struct(*(name for name in span_rows.columns if name != "row"))
    spans_by_row = span_rows.groupBy("row").agg(
        sort_array(collect_set(span)).alias("spans")
    )
    return join_findings(docs, spans_by_row).withColumn(
        "spans", coalesce("spans", array())
    )
