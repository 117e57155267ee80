"""Secret scanning: detect credentials and use ownership to separate examples from live secrets.

A tutorial key appears under many owners, while a leaked key appears under just one. Each candidate
is therefore hashed, and distinct repositories and owners are counted per hash across the corpus.
Plaintext credentials are never stored in the result or in any intermediate table.

Null or empty text yields no secrets. A null owner or repository counts as a single unknown owner or
repository. Duplicate rows are counted once and all receive the same spans.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    count,
    length,
    lit,
    log2,
    regexp_extract,
    replace,
    sha2,
    split,
    transform,
    when,
)

from chargeyard.llm import spans
from chargeyard.llm.spans import SpanKind
from chargeyard.operators.groups import join_aggregate
from chargeyard.sources.scratch import materialize

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Published token formats, a password inside a URL, and a private key block.
PROVIDER_TOKEN_PATTERNS = (
    r"\bgh[pousr]_[A-Za-z0-9]{30,}",
    r"\bxox[abprs]-[A-Za-z0-9-]{20,}",
    r"\b[sr]k_live_[A-Za-z0-9]{16,}",
    r"\bAIza[\w-]{35}",
    r"://[^\s/:@]++:[^\s/@]{6,}+@",
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]++-----END [A-Z ]*PRIVATE KEY-----",
)
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|x{4}|0{6}|123456"
)


def _extract_assigned_value(match: Column) -> Column:
    return regexp_extract(match, ASSIGNMENT_PATTERN, 2)


def _mixes_cases_and_digits(token: Column) -> Column:
    return token.rlike("[a-z]") & token.rlike("[A-Z]") & token.rlike("[0-9]")


# Base kinds are always reported; provider and opaque tokens only when classified as live.
BASE_KINDS = (
    SpanKind(
        "assign",
        ASSIGNMENT_PATTERN,
        lambda match: length(_extract_assigned_value(match)) >= 6,
    ),
    SpanKind("access", "AKIA[A-Z0-9]{16,}"),
    SpanKind("hex", "[0-9a-f]{24,}"),
)
PROVIDER_TOKEN_KIND = SpanKind(
    "issued", "(?=[gxsrA:-])(?:" + "|".join(PROVIDER_TOKEN_PATTERNS) + ")"
)
OPAQUE_TOKEN_KIND = SpanKind("opaque", "[A-Za-z0-9]{24,}", _mixes_cases_and_digits)


@dataclass(frozen=True)
class OwnershipThresholds:
    """Thresholds for classifying candidate secrets.

    A value is an example if it has at least ``example_owners`` owners, or if it has multiple owners
    and appears in at least ``example_repositories`` repositories.
    """

    example_owners: int = 3
    example_repositories: int = 10
    min_entropy_bits: float = 2.5


def _entropy_bits(value: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def char_frequency(char: Column) -> Column:
        return 1 - length(replace(value, char)) / length(value)

    frequencies = transform(array_distinct(split(value, "")), char_frequency)
    return aggregate(frequencies, lit(0.0), lambda acc, p: acc - p * log2(p))


def _find_candidates(
    docs: DataFrame, repository: str, owner: str, rules: OwnershipThresholds
) -> DataFrame:
    ownership_cols = col(repository).alias("repository"), col(owner).alias("owner")
    matches = spans.extract_span_rows(
        docs, [*BASE_KINDS, PROVIDER_TOKEN_KIND], OPAQUE_TOKEN_KIND, *ownership_cols
    )
    value = col("value")
    matches = matches.withColumn(
        "value",
        when(col("kind") == "assign", _extract_assigned_value(value)).otherwise(value),
    )
    looks_live = (
        value.rlike("[0-9]")
        & ~value.rlike(PLACEHOLDER_PATTERN)
        & (_entropy_bits(value) >= rules.min_entropy_bits)
    )
    hashed = matches.withColumns(
        {"secret_sha256": sha2(value, 256), "looks_live": looks_live}
    )
    return materialize(hashed.drop("value", "before", "after"))


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per secret hash.

    Each step aggregates map-side before its shuffle, so a common value does not become a hot key.
    """
    return (
        candidates.select("secret_sha256", "owner", "repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
        .count()
        .groupBy("secret_sha256")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    rules: OwnershipThresholds = OwnershipThresholds(),
) -> DataFrame:
    """Return each document's secret ``spans``. ``repository`` and ``owner`` are column names.

    Each span has the hash of its value, its repository and owner counts, and a verdict:
    ``example`` if widely copied, else ``live`` if it looks random, else ``placeholder``.
    """
    candidates = _find_candidates(docs, repository, owner, rules)
    is_example = (col("n_owners") >= rules.example_owners) | (
        (col("n_owners") > 1) & (col("n_repositories") >= rules.example_repositories)
    )
    verdict = when(is_example, "example").when(col("looks_live"), "live")
    is_base_kind = col("kind").isin([kind.name for kind in BASE_KINDS])
    classified = (
        join_aggregate(
            candidates, _count_owners_and_repositories(candidates), ["secret_sha256"]
        )
        .withColumn("verdict", verdict.otherwise("placeholder"))
        .filter(is_base_kind | (col("verdict") == "live"))
        .drop("repository", "owner", "looks_live")
    )
    return spans.with_spans(docs, classified).select("doc_id", "spans")
