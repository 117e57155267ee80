import hashlib
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from chargeyard.llm import bpe, pfor, queries, token_files
from chargeyard.llm.merges import MergeTable
from chargeyard.llm.pretokens import (
    BYTE_CHARACTERS,
    FAST_PATH_CHARS,
    PretokenSplitter,
    load_tokenizer,
)
from chargeyard.llm.token_counts import count_word_tokens
from chargeyard.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_by_doc_id,
    random_strings,
    random_prose,
)


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[str | None]:
    sample_texts = pq.read_table(sample_dir / "documents.parquet")["text"].to_pylist()[
        :100
    ]
    fragments = [
        *FAST_PATH_CHARS[:128],
        *"  \n éİΣ漢😀́",
        "'s",
        "aaa",
        "the",
        "<|endoftext|>",
    ]
    random_texts = random_strings(fragments, 300, 40) + random_strings(
        [*FAST_PATH_CHARS], 50, 40
    )
    return [*EDGE_CASE_TEXTS, *sample_texts, *random_texts, random_prose(200_000, 1)]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def tokenizer(request) -> Tokenizer:
    return load_tokenizer(request.param)


def reference_token_ids(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def test_encode_and_decode_match_reference_tokenizer(spark, tokenizer, texts):
    expected = reference_token_ids(tokenizer, texts)
    assert (
        collect_by_doc_id(bpe.encode(make_documents(spark, texts), tokenizer), "ids")
        == expected
    )
    sequences = [*expected, [127, 10**6, 5], None]
    encoded_df = create_local_df(
        spark, enumerate(sequences), "doc_id long, ids array<int>"
    )
    decoded_df = bpe.decode(encoded_df, tokenizer)
    assert collect_by_doc_id(decoded_df, "decoded") == [
        tokenizer.decode(ids or [], False) for ids in sequences
    ]


def test_pretokenizer_uses_fast_path_for_plain_text(tokenizer, monkeypatch):
    splitter = PretokenSplitter(tokenizer)
    monkeypatch.setattr(splitter, "_by_library", None)
    assert len(splitter("It's déjà vu — 1")) == 6


def test_whole_tokens_match_tokens_that_encode_to_themselves(tokenizer):
    suffix = tokenizer.model.end_of_word_suffix or ""
    id_to_token = {
        i: text
        for text, i in tokenizer.get_vocab(False).items()
        if text.endswith(suffix)
    }
    expected = {
        i
        for i, text in id_to_token.items()
        if [token.id for token in tokenizer.model.tokenize(text.removesuffix(suffix))]
        == [i]
    }
    assert (
        set(MergeTable(tokenizer).whole_tokens.values()) & id_to_token.keys()
        == expected
    )


def test_falls_back_to_merge_only_when_pair_verification_fails(monkeypatch):
    pairs = [("b", "c"), ("a", "b"), ("ab", "c"), ("a", "a")]
    vocab = [*BYTE_CHARACTERS, *map("".join, pairs)]
    merge_table = MergeTable(
        Tokenizer(models.BPE({token: i for i, token in enumerate(vocab)}, pairs))
    )
    assert "ab" in merge_table.whole_tokens and "abc" not in merge_table.whole_tokens
    assert [count_word_tokens(merge_table, word) for word in ("ab", "abc")] == [1, 2]

    merged_words = []
    original_merge = merge_table.merge
    monkeypatch.setattr(
        merge_table,
        "merge",
        lambda word: merged_words.append(word) or original_merge(word),
    )
    encoded = bpe.speculate_and_verify(merge_table, ["abab", "abc", "aaa", "aab"])
    tokenized_words = [" ".join(vocab[i] for i in ids) for ids in encoded]
    assert tokenized_words == ["ab ab", "a bc", "aa a", "a ab"]
    assert sorted(merged_words) == ["aab", "abc"]


def test_digests_and_counts_match_reference_tokenizer(spark, corpus_dir, texts):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = corpus_dir(texts)
    word_tokenizer = load_tokenizer(queries.WORD_TOKENIZER)
    assert [
        tuple(row.values())[1:]
        for row in collect_by_doc_id(queries.bpe_round_trip(spark, data_dir))
    ] == [
        (
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(word_tokenizer.decode(ids, False)),
        )
        for ids in reference_token_ids(word_tokenizer, texts)
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_by_doc_id(queries.token_counts(spark, data_dir))
    ] == [
        (len((text or "").encode()), len(ids), len(ids) > 512)
        for text, ids in zip(
            texts, reference_token_ids(load_tokenizer(queries.BYTE_TOKENIZER), texts)
        )
    ]


def test_token_stream_preserves_corpus_content_and_order(
    spark, corpus_dir, texts, tmp_path
):
    expected = [
        [*ids, 2]
        for ids in reference_token_ids(load_tokenizer(queries.WORD_TOKENIZER), texts)
    ]
    offsets = np.cumsum([0, *map(len, expected)]).tolist()
    output_dir = str(tmp_path / "tokens")
    rows = collect_by_doc_id(queries.token_stream(spark, corpus_dir(texts), output_dir))
    assert [tuple(row.values())[1:] for row in rows] == [
        (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for start, ids in zip(offsets, expected)
    ]
    stream = np.fromiter(chain(*expected), "<u4")
    for start, end in ((130, 131), (100, 150_000), (len(stream) - 5, len(stream) + 5)):
        chunks = sorted(token_files.read_range(spark, output_dir, start, end).collect())
        assert b"".join(chunk.ids for chunk in chunks) == stream[start:end].tobytes()


@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), min_size=1),
    st.integers(0, 300),
)
def test_pfor_pack_unpack_round_trip(values, prefix_length):
    values = [7] * prefix_length + values
    payload, block_offsets = pfor.pack(np.array(values))
    for start in (0, prefix_length):
        assert (
            pfor.unpack(payload, block_offsets, start, len(values)).tolist()
            == values[start:]
        )


def test_pfor_outliers_do_not_increase_bit_width():
    values = 5000 + np.arange(128) % 8
    values[[3, 77]] = 2**32 - 1
    assert len(pfor.pack(values)[0]) == 7 + 3 * 16 + 2 * (1 + 4)


def test_encode_column_matches_reference_tokenizer(tokenizer, texts):
    encoder = token_files._build_library_encoder(tokenizer)
    for batch in ([text or "" for text in texts], ["", " \n"]):
        encoded = encoder.encode_column(pa.array(batch))
        assert [ids.tolist() for ids in encoded] == reference_token_ids(
            tokenizer, batch
        )


def test_repeated_words_are_pretokenized_once(monkeypatch):
    encoder = token_files._build_library_encoder(load_tokenizer(queries.WORD_TOKENIZER))
    seen, original_split = [], encoder._split.each
    monkeypatch.setattr(
        encoder._split,
        "each",
        lambda words: seen.extend(words) or original_split(words),
    )
    encoder.encode_column(pa.array(["to be, or not to be,", "not\nto be,"]))
    assert seen == ["to", "be,", "or", "not"]
