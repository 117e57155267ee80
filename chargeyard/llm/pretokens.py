"""Pre-tokenization: split texts into the units within which byte-pair encoding applies merges."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import chain
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from chargeyard.llm.batches import split_words

Value = TypeVar("Value")

# The byte-level pre-tokenizer's default regex, used unless the tokenizer file specifies another.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin letters and common punctuation, which behave the same in every Unicode version. The dotted
# capital I is excluded because its lowercase form falls outside this set.
FAST_PATH_CHARS = "".join(
    map(chr, chain(range(0x130), range(0x131, 0x180), range(0x2010, 0x2028)))
)
NON_FAST_PATH_PATTERN = re.compile(f"[^{re.escape(FAST_PATH_CHARS)}]")
ASCII_SPACE_PATTERN = re.compile(r"\s", re.ASCII)
WORD_END = "\n"
# Matches a chunk of a few thousand characters that ends on a pre-token boundary.
CHUNK_PATTERN = re.compile(r".{1,4096}.*?(?:(?<=\S)(?= )|\Z)", re.DOTALL)


def _build_byte_characters() -> str:
    """Build the byte-level alphabet: printable bytes map to themselves, others to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    )


BYTE_CHARACTERS = _build_byte_characters()


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    )


def _compile_fast_path_pattern(pattern: str) -> re.Pattern:
    """Compile for the faster ``re`` engine, expanding each class to its fast-path characters."""

    def expand_char_class(match: re.Match) -> str:
        return "[" + re.escape("".join(regex.findall(match[0], FAST_PATH_CHARS))) + "]"

    return re.compile(
        re.sub(r"\[[^\]]*\]|\\p\{\w+\}|\\[sS]", expand_char_class, pattern)
    )


class PretokenSplitter:
    """Split a text into normalised pre-tokens, replacing special tokens with their ids.

    The tokenizer's own normaliser and pre-tokenizer are slow, and their Unicode tables differ from
    Python's. They handle chunks with characters outside ``FAST_PATH_CHARS``. A single regex handles
    the rest, provided it matches their output on a probe containing every fast-path character.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self.special = {
            t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = map(re.escape, sorted(self.special, key=len, reverse=True))
        self._special = re.compile("(" + ("|".join(longest_first) or "(?!)") + ")")

        config = json.loads(tokenizer.to_str())["pre_tokenizer"]
        config = config.get("pretokenizers", [config])[0]
        self._pattern = _compile_fast_path_pattern(
            config.get("pattern", {}).get("Regex", BYTE_LEVEL_SPLIT_PATTERN)
        )
        self._lowers = self._by_library("A") == ["a"]
        probe = "".join(f"a{c}{c}1{c}.{c} {c}'S  {c}\n" for c in FAST_PATH_CHARS)
        self._pattern_agrees = self._by_pattern(probe) == self._by_library(probe)
        self._unusual = re.compile(
            f"{NON_FAST_PATH_PATTERN.pattern}|{self._special.pattern}"
        )
        self._with_ends = re.compile(f"{WORD_END}|{self._pattern.pattern}")
        per_word_pretokens = [
            token
            for token in self.each(ASCII_SPACE_PATTERN.split(probe))
            if token != WORD_END
        ]
        special_has_whitespace = any(map(ASCII_SPACE_PATTERN.search, self.special))
        # True if whitespace is only a delimiter, so words can be pre-tokenized independently.
        self.drops_spaces = (
            per_word_pretokens == self._by_library(probe) and not special_has_whitespace
        )

    def _by_pattern(self, text: str) -> list[str]:
        return self._pattern.findall(text.lower() if self._lowers else text)

    def _by_library(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [
            text[start:end]
            for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(text)
        ]

    def each(self, words: Sequence[str]) -> list[str | int]:
        """Pre-tokenize whitespace-free words, emitting ``WORD_END`` after each word's pre-tokens."""

        def split_fast_path(chunk: str) -> list[str]:
            return self._with_ends.findall(chunk.lower() if self._lowers else chunk)

        text = WORD_END.join([*words, ""])
        pretokens = []
        offset = 0
        while slow_path_match := self._unusual.search(text, offset):
            start = text.rfind(WORD_END, 0, slow_path_match.start()) + 1
            pretokens += split_fast_path(text[offset:start])
            offset = text.find(WORD_END, start)
            pretokens += self(text[start:offset])
        pretokens += split_fast_path(text[offset:])
        return pretokens

    def __call__(self, text: str) -> list[str | int]:
        pretokens: list[str | int] = []
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                pretokens.append(self.special[part])
                continue
            for chunk in CHUNK_PATTERN.findall(part):
                use_fast_path = (
                    self._pattern_agrees and not NON_FAST_PATH_PATTERN.search(chunk)
                )
                pretokens += (
                    self._by_pattern(chunk)
                    if use_fast_path
                    else self._by_library(chunk)
                )
        return pretokens


class PretokenCache(Generic[Value]):
    """Cache a value per pre-token, starting from initial values and computing misses in batches."""

    CAPACITY = 400_000

    def __init__(
        self,
        initial_values: Mapping[str | int, Value],
        compute: Callable[[list[str]], Sequence[Value]],
    ):
        self._given = initial_values
        self._compute = compute
        self._known: dict[str | int, Value] = {}

    def covering(
        self, pretokenized_texts: Sequence[Sequence[str | int]]
    ) -> Callable[[str | int], Value]:
        """Populate the cache for every pre-token in the texts and return a lookup function."""
        if not 0 < len(self._known) <= self.CAPACITY:
            self._known = dict(self._given)
        misses = list(
            set(chain.from_iterable(pretokenized_texts)).difference(self._known)
        )
        self._known.update(zip(misses, self._compute(misses)))
        return self._known.__getitem__


class TextEncoder:
    """Encode texts as token ids, given a function that encodes a list of distinct pre-tokens."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        encode_pretokens: Callable[[list[str]], Iterable[list[int]]],
    ):
        def pack(ids: Sequence[int]) -> bytes:
            return array("i", ids).tobytes()

        self._split = PretokenSplitter(tokenizer)
        special_tokens = {i: pack([i]) for i in self._split.special.values()}
        if self._split.drops_spaces:
            special_tokens[WORD_END] = pack([-1])
        self._memo = PretokenCache(
            special_tokens,
            lambda pretokens: list(map(pack, encode_pretokens(pretokens))),
        )

    def __call__(self, texts: Sequence[str]) -> list[np.ndarray]:
        pretokenized_texts = list(map(self._split, texts))
        lookup_ids = self._memo.covering(pretokenized_texts)
        return [
            np.frombuffer(b"".join(map(lookup_ids, pretokens)), np.int32)
            for pretokens in pretokenized_texts
        ]

    def encode_column(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode an Arrow array like ``__call__``, deduplicating words if the tokenizer allows it."""
        if not self._split.drops_spaces:
            return self(texts.to_pylist())
        words = split_words(texts)
        pretokens = self._split.each(words.vocabulary)
        delimited_ids = np.frombuffer(
            b"".join(map(self._memo.covering([pretokens]), pretokens)), np.int32
        )
        word_ends = np.flatnonzero(delimited_ids < 0)
        offsets = np.append(0, word_ends - np.arange(len(word_ends)))
        ids_per_word = pa.LargeListArray.from_arrays(
            offsets, delimited_ids[delimited_ids >= 0]
        ).take(words.indexes)
        text_ends = ids_per_word.offsets.to_numpy()[np.cumsum(words.counts)]
        return np.split(ids_per_word.values.to_numpy(), text_ends)[:-1]
