"""Training data pipeline: clean, deduplicate, decontaminate, redact and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the input tables. Its
output is written as Parquet to the cluster's shared folder and read back by the next stage, so
losing an executor recomputes at most part of one stage. All stages except the last preserve their
input columns. The first stage drops null and empty texts, and the second drops duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from chargeyard.llm.decontamination import decontaminate
from chargeyard.llm.near_duplicates import drop_near_duplicates
from chargeyard.llm.personal_data import redact_personal_data
from chargeyard.llm.quality_rules import clean_documents
from chargeyard.llm.queries import encode_with_digests, read_table
from chargeyard.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with placeholders."""
    return redact_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_contaminated),
    ("personal_data", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the token ids of the remaining documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
