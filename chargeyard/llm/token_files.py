"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

Documents are stored in ascending ``doc_id`` order, each followed by an end-of-document token. A
stream directory contains two tables. ``segments`` has one row per run of consecutive documents,
with their packed ids (see ``pfor``), an index of block starts, and each document's length.
``parts`` is written last and records the stream offset of each range partition. Parquet is only
the container: it provides Spark's commit protocol, so a lost executor cannot leave a partially
written segment.

Null or empty text is stored as just the end token. Null ``doc_id`` values sort first. Rows with
duplicate ids are all stored, ordered by a hash of their text.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from chargeyard.llm import pfor
from chargeyard.llm.batches import broadcast_to_workers, slice_batches
from chargeyard.llm.columns import text_or_empty
from chargeyard.llm.pretokens import BYTE_CHARACTERS, TextEncoder
from chargeyard.sources.literals import create_local_df

SEGMENT_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "block_starts array<long>, blocks binary"
)
PART_SCHEMA = "part int, part_start long"
# Encode in large batches: the larger the batch, the lower its proportion of distinct words.
ENCODED_BYTES = 12 * 2**20
# Rows are large and already compressed; small row groups limit writer and reader memory use.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def _build_library_encoder(tokenizer: Tokenizer) -> TextEncoder:
    """Build an encoder that calls the tokenizer's own model once per distinct pre-token."""

    def to_byte_level(word: str) -> str:
        if word.isascii() and word.isalpha():
            return word
        return word.encode().decode("latin-1").translate(BYTE_CHARACTERS)

    def encode_words(words: list[str]) -> Iterator[list[int]]:
        for tokens in map(tokenizer.model.tokenize, map(to_byte_level, words)):
            yield [token.id for token in tokens]

    return TextEncoder(tokenizer, encode_words)


def _encode_segments(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield each segment's documents together with their token ids."""
    for batch in slice_batches(batches, ENCODED_BYTES):
        encoded = iter(encoder.encode_column(batch["text"]))
        for segment_docs in slice_batches([batch]):
            yield segment_docs, list(islice(encoded, len(segment_docs)))


def write_token_files(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, stream_dir: str
) -> None:
    """Encode the documents and write the stream. ``stream_dir`` must not already contain one."""
    spark = docs.sparkSession
    encoder = broadcast_to_workers(spark, _build_library_encoder(tokenizer))
    schema = to_arrow_schema(StructType.fromDDL(SEGMENT_SCHEMA))

    def pack_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for segment_docs, token_ids in _encode_segments(batches, encoder.value):
            encoded = [np.append(ids, end_id) for ids in token_ids]
            lengths = list(map(len, encoded))
            blocks, block_starts = pfor.pack(np.concatenate(encoded))
            part = segment_docs["part"][0].as_py()
            doc_ids = segment_docs["doc_id"].to_pylist()
            segment = part, offset, sum(lengths), doc_ids, lengths, block_starts, blocks
            yield pa.record_batch([[value] for value in segment], schema=schema)
            offset += sum(lengths)

    sort_keys = col("doc_id"), xxhash64("text")
    (
        docs.select("doc_id", text_or_empty().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
        .mapInArrow(pack_segments, SEGMENT_SCHEMA)
        .write.options(**PARQUET_OPTIONS)
        .parquet(f"{stream_dir}/segments")
    )
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{stream_dir}/segments")
    # Safe to collect: one row per shuffle partition, regardless of corpus size.
    totals = sorted(segments.groupBy("part").agg(F.sum("n_tokens")).collect())
    starts = accumulate((total for _, total in totals), initial=0)
    parts = create_local_df(
        spark, zip((part for part, _ in totals), starts), PART_SCHEMA
    )
    parts.coalesce(1).write.parquet(f"{stream_dir}/parts")


def _read_segments(spark: SparkSession, stream_dir: str) -> DataFrame:
    """Read the segments and add each one's global stream offset as ``start``."""
    parts = spark.read.schema(PART_SCHEMA).parquet(f"{stream_dir}/parts")
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{stream_dir}/segments")
    joined = segments.join(broadcast(parts), "part")
    return joined.withColumn("start", col("part_start") + col("offset"))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _unpack_segment(segment: dict, start: int, end: int) -> np.ndarray:
    return pfor.unpack(segment["blocks"], np.array(segment["block_starts"]), start, end)


def read_documents(spark: SparkSession, stream_dir: str) -> DataFrame:
    """Read each document's stream offset (``start``), ``n_tokens``, and ``ids`` as little-endian
    unsigned 32-bit integers."""

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            ends = np.cumsum(segment["lengths"])
            documents = np.split(
                _unpack_segment(segment, 0, segment["n_tokens"]), ends[:-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": segment["start"] + ends - segment["lengths"],
                    "n_tokens": segment["lengths"],
                    "ids": [ids.tobytes() for ids in documents],
                }
            )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_segments(spark, stream_dir).mapInArrow(unpack, schema)


def read_range(spark: SparkSession, stream_dir: str, start: int, end: int) -> DataFrame:
    """Read tokens in ``[start, end)``, as one row of ``start`` and ``ids`` per matching segment."""

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            local_start, local_end = (
                segment[bound] - segment["start"] for bound in ("first", "last")
            )
            ids = _unpack_segment(segment, local_start, local_end).tobytes()
            yield pa.record_batch({"start": [segment["first"]], "ids": [ids]})

    bounds = {
        "first": greatest("start", lit(start)),
        "last": least(col("start") + col("n_tokens"), lit(end)),
    }
    overlapping = (
        _read_segments(spark, stream_dir)
        .withColumns(bounds)
        .where(col("first") < col("last"))
    )
    return overlapping.mapInArrow(unpack, "start long, ids binary")
