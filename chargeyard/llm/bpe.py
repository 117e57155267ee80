"""Speculative byte-pair encoding (BPE) with verification, and decoding.

Greedy longest match proposes each word's tokens. One vectorized check then verifies all adjacent
pairs of all new words in a slice, and only words with a failing pair fall back to standard merging.
The ids match the tokenizer's ``encode(text, add_special_tokens=False)``, without truncation or
padding, and decoded text matches ``decode(ids, skip_special_tokens=False)``. No shuffle is needed.

Null or empty text encodes to an empty array, and null or empty ids decode to an empty string.
Out-of-vocabulary ids are skipped. Each input row produces one output row, regardless of ``doc_id``.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from tokenizers import Tokenizer, decoders

from chargeyard.llm.batches import map_texts
from chargeyard.llm.merges import MergeTable
from chargeyard.llm.pretokens import BYTE_CHARACTERS, TextEncoder

# Longer tokens are not proposed; a word that needs one fails the check and falls back to merging.
MAX_PROPOSED_BYTES = 24


def _propose_tokens(symbols: str, whole_tokens: dict[str, int]) -> list[int]:
    tokens, start = [], 0
    while start < len(symbols):
        candidate = symbols[start : start + MAX_PROPOSED_BYTES]
        while candidate not in whole_tokens:
            candidate = candidate[:-1]
        tokens.append(whole_tokens[candidate])
        start += len(candidate)
    return tokens


def speculate_and_verify(merges: MergeTable, words: list[str]) -> list[list[int]]:
    word_symbols = list(map(merges.spell, words))
    proposals = [
        _propose_tokens(symbols, merges.whole_tokens) for symbols in word_symbols
    ]
    tokens = np.fromiter(chain.from_iterable(proposals), np.int64)
    word_indexes = np.repeat(
        np.arange(len(words)), np.fromiter(map(len, proposals), np.int64)
    )
    pair_starts = np.flatnonzero(word_indexes[:-1] == word_indexes[1:])
    is_compatible = merges.compatible(tokens[pair_starts], tokens[pair_starts + 1])
    for word_index in set(word_indexes[pair_starts[~is_compatible]].tolist()):
        proposals[word_index] = merges.merge(word_symbols[word_index])
    return proposals


class _Decoder:
    """Decode token ids to text.

    A byte-level decoder concatenates token bytes; with no decoder, tokens are joined with spaces.
    """

    def __init__(self, tokenizer: Tokenizer):
        if not isinstance(tokenizer.decoder, decoders.ByteLevel | None):
            raise ValueError("the tokenizer must have a byte-level decoder or none")
        self._joins_bytes = tokenizer.decoder is not None
        self._bytes = {
            ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
        }
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._names = np.array(list(tokens), object)

    def __call__(self, ids: np.ndarray) -> str:
        tokens = self._names[ids[(ids >= 0) & (ids < len(self._names))]].tolist()
        if not self._joins_bytes:
            return " ".join(tokens)
        return (
            "".join(tokens)
            .translate(self._bytes)
            .encode("latin-1")
            .decode(errors="replace")
        )


def encode(
    docs_df: DataFrame, tokenizer: Tokenizer, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document and return ``doc_id`` and ``ids``.

    If ``with_decoded`` is set, also return the round-tripped ``decoded`` text in the same pass.
    """
    encoder = TextEncoder(
        tokenizer, partial(speculate_and_verify, MergeTable(tokenizer))
    )
    if not with_decoded:
        return map_texts(
            docs_df, lambda texts: [encoder(texts.to_pylist())], "ids array<int>"
        )
    decoder = _Decoder(tokenizer)

    def encode_and_decode(texts: pa.Array) -> list[list]:
        encoded = encoder(texts.to_pylist())
        return [encoded, list(map(decoder, encoded))]

    return map_texts(docs_df, encode_and_decode, "ids array<int>, decoded string")


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and the ``decoded`` text."""
    decoder = _Decoder(tokenizer)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(
                (decoder(ids.values.to_numpy()) for ids in batch["ids"]), pa.string()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": texts})

    ids = array_compact(coalesce("ids", array())).alias("ids")
    input_df = encoded_df.select(col("doc_id").cast("long"), ids)
    return input_df.mapInArrow(decode_partition, "doc_id long, decoded string")
