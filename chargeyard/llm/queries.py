"""Query wrappers for the operators. Each takes ``(spark, data_dir)`` and returns a row per document.

``data_dir`` contains the ``documents``, ``benchmark`` and ``labels`` Parquet tables. Large outputs
such as token ids are reported as digests, so that two runs over a corpus are cheap to compare.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from chargeyard.llm import (
    bpe,
    decontamination,
    personal_data,
    quality_rules,
    secret_scan,
    token_files,
)
from chargeyard.llm.minhash import SimilarityConfig
from chargeyard.llm.near_duplicates import duplicate_groups
from chargeyard.llm.pretokens import load_tokenizer
from chargeyard.llm.quality_classifier import train_quality_model
from chargeyard.llm.spans import SpanKind
from chargeyard.llm.token_counts import count_tokens
from chargeyard.llm.toxicity import train_toxicity_model
from chargeyard.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _count_spans_by_kind(spans: Column, kinds: Sequence[SpanKind]) -> list[Column]:
    def count_kind(name: str) -> Column:
        matching_spans = F.filter(spans, lambda span: span["kind"] == name)
        return size(matching_spans).cast("long").alias(f"n_{name}")

    return [count_kind(kind.name) for kind in kinds]


def _listed(spans: Column, kinds: Sequence[SpanKind], sort_by: Sequence[str]) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, ordered by ``sort_by``.

    The sort keys are ``start`` and ``kind``; a kind sorts by its position in ``kinds``.
    """

    def to_sortable_entry(span: Column) -> Column:
        rank = array_position(lit([kind.name for kind in kinds]), span["kind"])
        sort_keys = {"kind": rank, "start": span["start"]}
        text = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            *(sort_keys[name].alias(name) for name in sort_by), text.alias("text")
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    report = decontamination.measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credentials per document, using ``doc_id`` as repository and ``source`` as owner."""
    base_kinds = secret_scan.BASE_KINDS
    kinds = [
        *base_kinds,
        secret_scan.PROVIDER_TOKEN_KIND,
        secret_scan.OPAQUE_TOKEN_KIND,
    ]
    base_spans = F.filter(
        "spans", lambda span: span["kind"].isin([kind.name for kind in base_kinds])
    )

    def count_verdict(verdict: str) -> Column:
        spans = F.filter("spans", lambda span: span["verdict"] == verdict)
        return size(spans).cast("long").alias(f"n_{verdict}")

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *_count_spans_by_kind(base_spans, base_kinds),
        sha2(_listed(base_spans, kinds, ("start", "kind")), 256).alias("base_sha256"),
        _listed(col("spans"), kinds, ("start", "kind")).alias("spans"),
        *map(count_verdict, ("live", "example", "placeholder")),
    )


def report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, line-level removals, and whether it is kept."""
    return quality_rules.quality_report(read_table(spark, data_dir, "documents")).drop(
        "clean_text"
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, from both seed patterns and learned contexts."""
    kinds = personal_data.SEED_KINDS
    seed_spans = F.filter("spans", lambda span: ~span["learned"])
    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *_count_spans_by_kind(seed_spans, kinds),
        sha2(_listed(seed_spans, kinds, ("kind", "start")), 256).alias("base_sha256"),
        _listed(col("spans"), kinds, ("kind", "start")).alias("spans"),
        (size("spans") - size(seed_spans)).cast("long").alias("n_learned"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words)
    )


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    train_fn: Callable,
    label_col: str,
    held_out: Column,
    cut: float,
) -> DataFrame:
    """Train without the ``held_out`` labels, then score all documents and threshold at ``cut``."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )
    scored = train_fn(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= cut).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% for evaluation."""
    return _train_and_score(
        spark, data_dir, train_quality_model, "quality", _assign_fold(4) == 2, cut=0.7
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% for evaluation."""
    return _train_and_score(
        spark, data_dir, train_toxicity_model, "toxic", _assign_fold(5) == 0, cut=0.5
    )


def token_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as packed token ids, then read it back and summarize each document."""
    stream_dir = output_dir or new_scratch_path(spark)
    tokenizer = load_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, tokenizer, end_id, stream_dir)
    stored = token_files.read_documents(spark, stream_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token count, digests of its ids and decoded text, and the ``ids``."""
    encoded = bpe.encode(
        docs, load_tokenizer(WORD_TOKENIZER, tokenizer_dir), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document and decode it again."""
    return encode_with_digests(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, flagging those over the context length ``limit``."""
    tokenizer = load_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > limit)
