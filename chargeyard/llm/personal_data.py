"""Personal data (PII) detection using seed rules and bootstrapped context patterns.

Validated regex matches provide the seeds: e-mail and IP addresses, card and phone numbers. The
words around a seed, such as "call me on _", are context patterns. Patterns and identifiers form a
bipartite graph and are scored alternately: a pattern is trusted if most of its identifiers are of
one known kind, and an unlabelled identifier in a trusted pattern is labelled with that kind. This
finds formats the rules do not cover, like a local phone number or "ann [at] mail [dot] org".

Adjacent numbers merge into a single match, which fails validation. The candidate regex separates
them, and each one that passes a seed rule on its own is also used as a seed.

Null or empty texts have no personal data and are left unchanged. The graph counts distinct
identifiers, so duplicate rows add no evidence and get the same spans. Ties between kinds are broken
by the name that sorts last. Intermediate tables store hashes, not raw identifiers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    forall,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from chargeyard.llm import spans
from chargeyard.llm.documents import unpack_documents
from chargeyard.llm.spans import SpanKind
from chargeyard.operators.groups import join_aggregate
from chargeyard.sources.scratch import materialize

OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(match: Column) -> Column:
    return regexp_extract_all(match, lit("[0-9]"), 0)


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.rlike(f"^{OCTET_PATTERN}$"))


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(reverse(_extract_digits(match)), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return (size(_extract_digits(match)) <= 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
SEED_KINDS = (
    SpanKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanKind("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    SpanKind("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", _is_card_number),
    SpanKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: size(_extract_digits(m)).between(8, 15),
    ),
)
# Candidate identifiers: an obfuscated e-mail address, one of several adjacent card or phone numbers,
# grouped digits, or a token containing a digit or @.
CANDIDATE_KIND = SpanKind(
    "candidate",
    r"(?<![\w@.:/+%-])(?:"
    r"[\w.+-]++\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)++"
    r"|(?:[0-9]{16,19}+|[3-6][0-9]{3}(?:[\x20-][0-9]{4}){3})(?!\w)"
    r"|\+[0-9](?:[\x20().-]{0,2}+[0-9]){7,14}(?!\w)"
    r"|\(?[0-9]++\)?(?:[\x20./-][0-9]++){1,7}+(?!\w)"
    r"|(?=[A-Za-z_.:/+%-]*+[0-9@])[\w@.:/+%-]+\w)",
    lambda match: length(match) >= 6,
)


@dataclass(frozen=True)
class BootstrapConfig:
    max_passes: int = 3
    # Minimum count and weighted share of known identifiers of one kind for a pattern to be trusted.
    min_support: int = 5
    min_confidence: float = 0.7
    # Excludes values, such as dates, that mostly appear outside trusted patterns.
    min_trusted_share: float = 0.1


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's same-line patterns: previous word, previous two words, and both neighbors."""

    def extract_words(context: Column, direction: int) -> Column:
        line = substring_index(context, "\n", direction)
        return regexp_extract_all(lower(line), lit(r"\p{L}+"), 0)

    left = extract_words(before, -1)
    right = extract_words(after, 1)
    unigram = concat(try_element_at(left, lit(-1)), lit(" _"))
    bigram = concat(try_element_at(left, lit(-2)), lit(" "), unigram)
    return array_compact(
        array(unigram, bigram, concat(unigram, lit(" "), get(right, 0)))
    )


def _classify_number(value: Column) -> Column:
    """Return the numeric seed kind whose regex and validator accept the whole value, or null."""

    def name_if_valid(kind: SpanKind) -> Column:
        return when(value.rlike(f"^{kind.pattern}$") & kind.accepts(value), kind.name)

    return coalesce(*(name_if_valid(kind) for kind in SEED_KINDS if kind.accepts))


def _find_mentions(docs: DataFrame) -> DataFrame:
    is_candidate = col("kind") == CANDIDATE_KIND.name
    mentions = spans.extract_span_rows(docs, SEED_KINDS, CANDIDATE_KIND).select(
        "row",
        when(is_candidate, _classify_number(col("value")))
        .otherwise(col("kind"))
        .alias("seed_kind"),
        is_candidate.alias("learned"),
        "start",
        "end",
        xxhash64("value").alias("instance"),
        _context_patterns(col("before"), col("after")).alias("patterns"),
    )
    return materialize(mentions)


def _label(confidence: Column, kind: Column) -> Column:
    return struct(confidence.alias("confidence"), kind.alias("kind"))


def _find_trusted_patterns(
    edges: DataFrame, labels: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    """Return the patterns that meet the support and confidence thresholds, with their best label.

    The confidence denominator includes unlabelled identifiers, plus one for smoothing. Confidences
    are summed as decimals so that row order cannot affect the threshold comparison.
    """

    def score_kind(kind: SpanKind) -> Column:
        confidence = when(col("label.kind") == kind.name, col("label.confidence"))
        score = F.sum(confidence.cast("decimal(9, 8)")).cast("double") / (
            count("*") + 1
        )
        return when(
            count(confidence) >= rules.min_support, _label(score, lit(kind.name))
        )

    return (
        edges.join(labels, "instance", "left")
        .groupBy("pattern")
        .agg(greatest(*map(score_kind, SEED_KINDS)).alias("label"))
        .filter(col("label.confidence") >= rules.min_confidence)
    )


def _extract_identifiers(
    edges: DataFrame, patterns: DataFrame, rules: BootstrapConfig
) -> DataFrame:
    """Return the identifiers matched by trusted patterns, each with the label of its best pattern."""
    return (
        join_aggregate(edges, patterns, ["pattern"], "left")
        .groupBy("instance")
        .agg(
            F.max("label").alias("label"),
            (count("label") / count("*")).alias("trusted"),
        )
        .filter(col("trusted") >= rules.min_trusted_share)
        .drop("trusted")
    )


def _bootstrap_identifiers(mentions: DataFrame, rules: BootstrapConfig) -> DataFrame:
    """Propagate labels from the seeds until a pass adds no identifier or ``max_passes`` is reached."""

    def select_best_labels(labelled: DataFrame) -> DataFrame:
        return materialize(
            labelled.groupBy("instance").agg(F.max("label").alias("label"))
        )

    edges = mentions.select("instance", explode("patterns").alias("pattern"))
    edges = materialize(edges.distinct())
    seeds = mentions.filter(col("seed_kind").isNotNull())
    labels = select_best_labels(
        seeds.select("instance", _label(lit(1.0), col("seed_kind")).alias("label"))
    )
    n_labelled = labels.count()
    for _ in range(rules.max_passes):
        patterns = _find_trusted_patterns(edges, labels, rules)
        labels = select_best_labels(
            labels.unionByName(_extract_identifiers(edges, patterns, rules))
        )
        n_previous = n_labelled
        n_labelled = labels.count()
        if n_labelled == n_previous:
            break
    return labels


def _with_personal_data(docs: DataFrame, rules: BootstrapConfig) -> DataFrame:
    mentions = _find_mentions(docs)
    detected_spans = mentions.join(
        _bootstrap_identifiers(mentions, rules), "instance"
    ).select(
        "row",
        coalesce("seed_kind", "label.kind").alias("kind"),
        "start",
        "end",
        "learned",
        "label.confidence",
    )
    return spans.with_spans(docs, detected_spans)


def find_personal_data(
    docs: DataFrame, rules: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each document's PII ``spans``, each with a ``confidence`` and a ``learned`` flag."""
    return _with_personal_data(docs, rules).select("doc_id", "spans")


def redact_personal_data(
    docs: DataFrame, rules: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return all documents with each PII span replaced by a placeholder such as ``[EMAIL]``."""

    def build_placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    redacted = spans.replace(col("text"), col("spans"), build_placeholder)
    return unpack_documents(_with_personal_data(docs, rules), redacted)
