"""Helpers for preserving document columns through an operator and joining its findings back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    octet_length,
    struct,
    to_json,
    when,
    xxhash64,
)

from chargeyard.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
# Per-row overhead in a broadcast hash table, excluding the row's values.
ROW_OVERHEAD_BYTES = 48


def row_key() -> Column:
    """Return a join key that matches findings to their text even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row")


def pack_documents(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the full row in ``document`` to avoid name clashes."""
    return docs_df.select("doc_id", "text", struct("*").alias("document"))


def unpack_documents(rows: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the original columns, optionally replacing ``text`` and updating ``n_chars``."""
    if text is not None:
        rows = rows.withColumn("new_text", text)
        document = col("document").withField("text", col("new_text"))
        doc_schema = rows.schema["document"].dataType
        if "n_chars" in doc_schema.names:
            n_chars = when(
                col("new_text").eqNullSafe(col("text")), col("document.n_chars")
            ).otherwise(length("new_text").cast(doc_schema["n_chars"].dataType))
            document = document.withField("n_chars", n_chars)
        rows = rows.select(document.alias("document"))
    return rows.select("document.*")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize the rows and broadcast them if small enough, to avoid shuffling document text."""
    materialized_df = materialize(rows)
    row_bytes = octet_length(to_json(struct("*"))) + ROW_OVERHEAD_BYTES
    total_bytes = materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        broadcast(materialized_df)
        if total_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def join_findings(docs_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Pack the documents and left join their findings, which must be unique on the ``row`` key."""
    return (
        pack_documents(docs_df)
        .select("*", row_key())
        .join(broadcast_if_small(findings_df), "row", "left")
    )
