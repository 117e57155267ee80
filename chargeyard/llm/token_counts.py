"""Count tokens without materializing token ids.

A string in the vocabulary does not always encode to that token, because an earlier merge may take
precedence. The strings that do are verified once, before the job runs. Pre-tokens in that set count
as 1, and BPE merges run only on the rest. No shuffle is needed.

Counts match the tokenizer's ``encode(text, add_special_tokens=False)``, where a special token's
string counts as one token. Null or empty text has 0 bytes and 0 tokens. Every input row produces
one output row, regardless of its ``doc_id``.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from chargeyard.llm.batches import map_texts
from chargeyard.llm.merges import MergeTable
from chargeyard.llm.pretokens import PretokenSplitter, PretokenCache


def count_word_tokens(merges: MergeTable, word: str) -> int:
    symbols = merges.spell(word)
    return 1 if symbols in merges.whole_tokens else len(merges.merge(symbols))


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document."""
    merges = MergeTable(tokenizer)
    splitter = PretokenSplitter(tokenizer)
    cache = PretokenCache(
        dict.fromkeys(splitter.special.values(), 1),
        lambda words: [count_word_tokens(merges, word) for word in words],
    )

    def count_batch(texts: pa.Array) -> list:
        pre_tokens = list(map(splitter, texts.to_pylist()))
        lookup_count = cache.covering(pre_tokens)
        n_tokens = [sum(map(lookup_count, words)) for words in pre_tokens]
        return [pc.binary_length(texts).cast(pa.int64()), n_tokens]

    return map_texts(docs, count_batch, "n_bytes long, n_tokens long")
