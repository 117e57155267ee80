"""Helpers for running NumPy and Arrow code over documents in small batches per partition."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargeyard import llm
from chargeyard.llm.columns import text_or_empty

# Serialize this package's code with each task so executors do not need it installed.
cloudpickle.register_pickle_by_value(llm)

SLICE_BYTES = 2**20
# Fixed per-row overhead, so that slices of empty texts are also bounded.
ROW_BYTES = 256


def broadcast_to_workers(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object and its code once to each Python worker, which caches it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of ``text`` each; a longer text is never split."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        starts = np.flatnonzero(
            np.diff(np.cumsum(row_sizes) // target_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    docs_df: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    output_ddl: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``batch_fn`` to batches of texts, treating null as an empty string.

    Return the ``keep`` columns followed by the computed columns declared in ``output_ddl``.
    """
    input_df = docs_df.select(*keep, text_or_empty().alias("text"))
    schema = StructType(
        input_df.schema.fields[:-1] + StructType.fromDDL(output_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [*batch.columns[:-1], *batch_fn(batch["text"])], schema=arrow_schema
            )

    return input_df.mapInArrow(map_partition, schema)


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts, dictionary-encoded against ``vocabulary``."""

    vocabulary: list[str]
    indexes: np.ndarray
    counts: np.ndarray

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Map words to ``values`` (one per vocabulary entry) and return one array per text."""
        return np.split(values[self.indexes], np.cumsum(self.counts)[:-1])


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indexes = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    counts = np.bincount(text_indexes, minlength=len(texts))
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return WordBatch(vocabulary, encoded.indices.to_numpy(), counts)


def hash_strings(strings: Sequence[str]) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, map(str.encode, strings))
    return np.fromiter(digests, np.uint64, len(strings))
