"""Per-task steps of near-duplicate detection: MinHash sketching and clustering within a cell."""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chargeyard.llm.batches import hash_strings, split_words

# A posting key is a signature value with its coordinate in the lowest byte.
COORDINATE_MASK = 255
SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash settings for near-duplicate detection.

    Texts match if the Jaccard similarity of their shingle sets is at least ``min_pct`` percent.
    """

    shingle_words: int = 5
    min_pct: int = 80
    coordinates: int = 128
    # False negative rate: the probability that a pair exactly at the threshold has too few
    # collisions to be compared.
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.coordinates > COORDINATE_MASK + 1 or self.min_collisions < 1:
            raise ValueError(
                "up to 256 coordinates are possible, and must reach the miss rate"
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that keeps false negatives within ``miss_rate``."""
        n, p = self.coordinates, self.min_pct / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))


def _shingle_columns(words: np.ndarray, shingle_size: int) -> list[np.ndarray]:
    """Return all shingles as one array per word position, zero-padding short non-empty texts."""
    if 0 < len(words) < shingle_size:
        words = np.pad(words, (0, shingle_size - len(words)))
    return [words[i : len(words) - shingle_size + 1 + i] for i in range(shingle_size)]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def sketch(texts: pa.Array, similarity: SimilarityConfig) -> list[list]:
    """Return each text's shingle set size, set fingerprint and MinHash posting keys."""
    multipliers = hash_strings(
        [str(i) for i in range(similarity.coordinates)]
    ) | np.uint64(1)
    words = split_words(pc.ascii_lower(texts))
    sizes, fingerprints, signatures = [], [], []
    for word_hashes in words.per_text(hash_strings(words.vocabulary)):
        shingles, *remaining_columns = _shingle_columns(
            word_hashes, similarity.shingle_words
        )
        for column in remaining_columns:
            shingles = (shingles ^ shingles >> np.uint64(29)) * multipliers[0] + column
        shingles = _distinct(shingles)
        min_hashes = np.full_like(multipliers, 2**64 - 1)
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            permuted = shingles[start : start + SHINGLE_BATCH_SIZE, None] * multipliers
            min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
        sizes.append(len(shingles))
        fingerprints.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        signatures.append(
            min_hashes.view(np.int64) & ~COORDINATE_MASK | np.arange(len(min_hashes))
        )
    return [sizes, fingerprints, signatures]


class _ShingleSets:
    """Full shingle sets, dictionary-encoded rather than hashed so that comparisons are exact."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        words = split_words(pc.ascii_lower(texts))
        vocab_size = len(words.vocabulary) + 1
        columns_per_text = [
            _shingle_columns(word_ids, similarity.shingle_words)
            for word_ids in words.per_text(np.arange(1, vocab_size))
        ]
        shingle_ids = 0
        for column in zip(*columns_per_text):
            pair_keys = pa.array(shingle_ids * vocab_size + np.concatenate(column))
            shingle_ids = (
                pair_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        end_offsets = np.cumsum([len(columns[0]) for columns in columns_per_text])
        self._sets = list(map(_distinct, np.split(shingle_ids, end_offsets[:-1])))
        self._sizes = np.array(list(map(len, self._sets)))
        self._marks = np.zeros(len(shingle_ids), bool)
        self._min_pct = similarity.min_pct

    def linked(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to ``row`` meets the threshold."""
        sizes = self._sizes[candidates]
        self._marks[self._sets[row]] = True
        is_shared = self._marks[
            np.concatenate([self._sets[candidate] for candidate in candidates])
        ]
        self._marks[self._sets[row]] = False
        overlap = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[
            100 * overlap >= self._min_pct * (sizes + self._sizes[row] - overlap)
        ]


def cluster_cell(
    cell: pa.Table, sides: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the minimum ``doc_id`` of each row's connected component within the cell.

    Each row has a ``text`` and its shared posting ``keys``, rarest first. Candidates come from
    prefix filtering: a pair with enough collisions must share a key in both rows' prefixes, which
    exclude the ``min_collisions - 1`` most frequent keys. Only the prefix posting lists are merged;
    the long lists are skipped, and collisions are counted by signature coordinate instead. Rows on
    the same join side or already in the same component are not compared.
    """
    min_collisions = similarity.min_collisions
    keys = [row.values.to_numpy() for row in cell["keys"]]
    prefixes = [
        row_keys[: len(row_keys) - min_collisions + 1].tolist() for row_keys in keys
    ]
    signatures = np.zeros((len(cell), similarity.coordinates), np.int64)
    rows_by_key = defaultdict(list)
    for row, row_keys in enumerate(keys):
        signatures[row, row_keys & COORDINATE_MASK] = row_keys
        for key in prefixes[row]:
            rows_by_key[key].append(row)
    posting_lists = {key: np.array(rows) for key, rows in rows_by_key.items()}

    shingle_sets = _ShingleSets(cell["text"].combine_chunks(), similarity)
    roots = cell["doc_id"].to_numpy().copy()
    for row, row_keys in enumerate(keys):
        shares_key = np.zeros(len(cell), bool)
        shares_key[np.concatenate([posting_lists[key] for key in prefixes[row]])] = True
        shares_key[:row] = False
        candidates = np.flatnonzero(
            shares_key & (sides != sides[row]) & (roots != roots[row])
        )
        collisions = (
            signatures[candidates][:, row_keys & COORDINATE_MASK] == row_keys
        ).sum(axis=1)
        matches = candidates[collisions >= min_collisions]
        if len(matches):
            linked_roots = roots[np.append(shingle_sets.linked(row, matches), row)]
            roots[np.isin(roots, linked_roots)] = linked_roots.min()
    return roots
