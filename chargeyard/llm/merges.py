"""Byte-level BPE merge rules, and checks that verify an encoding without applying them.

A token sequence is the BPE encoding of its bytes if and only if every token and every adjacent pair
re-encodes to itself (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

import heapq
import json

import numpy as np
from tokenizers import Tokenizer

from chargeyard.llm.pretokens import BYTE_CHARACTERS

NO_MERGE_RANK = 2**31


class MergeTable:
    """Lookup tables for a tokenizer's BPE merges.

    Words are represented as one symbol per byte; a byte with the end-of-word suffix is offset
    by 256.
    """

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._marks_ends = bool(suffix)
        self._symbol_ids = [
            vocab[byte + end] for end in ("", suffix) for byte in BYTE_CHARACTERS
        ]

        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64
        )
        left, right, merged = merges.reshape(-1, 3).T
        ranks = np.arange(len(merged))
        self._rank, self._left, self._right = np.full((3, max(vocab.values()) + 1), -1)
        self._rank[merged], self._left[merged], self._right[merged] = ranks, left, right
        is_ordered = np.maximum(self._rank[left], self._rank[right]) < ranks
        if (
            model["ignore_merges"]
            or not (is_ordered & (self._rank[merged] == ranks)).all()
        ):
            raise ValueError("every token must come from one merge of earlier tokens")

        keys = left * NO_MERGE_RANK + right
        order = np.argsort(keys)
        self._pair_keys = np.append(keys[order], NO_MERGE_RANK**2)
        self._pair_ranks = np.append(order, NO_MERGE_RANK)
        self._rank_by_key = dict(zip(keys.tolist(), ranks.tolist()))
        self._made = merged.tolist()
        self.whole_tokens = self._prove_whole(left, right, ranks)

    def _prove_whole(
        self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray
    ) -> dict[str, int]:
        """Map each symbol string that encodes to a single token to that token's id.

        By induction: every byte qualifies, and a merged token qualifies if both its parts do and
        no earlier merge crosses the boundary between them.
        """
        symbol_ids = self._symbol_ids if self._marks_ends else self._symbol_ids[:256]
        symbols_by_token = {
            token: chr(symbol) for symbol, token in enumerate(symbol_ids)
        }
        compatible_mask = self.compatible(left, right, ranks).tolist()
        for a, b, token, is_compatible in zip(
            left.tolist(), right.tolist(), self._made, compatible_mask
        ):
            if is_compatible and a in symbols_by_token and b in symbols_by_token:
                symbols_by_token[token] = symbols_by_token[a] + symbols_by_token[b]
        return {symbols: token for token, symbols in symbols_by_token.items()}

    def spell(self, word: str) -> str:
        symbols = word.encode().decode("latin-1")
        return (
            symbols[:-1] + chr(256 + ord(symbols[-1])) if self._marks_ends else symbols
        )

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of token pairs whose boundary no merge ranked below ``rank_limit`` crosses.

        Repeatedly undoing the more recent merge visits every pair that was ever adjacent at the
        boundary. The check fails if any of them would have merged before it was replaced. Ties in
        rank are broken leftmost first.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indexes = np.arange(len(left))
        rank_limit = np.broadcast_to(rank_limit, len(left))
        while len(pair_indexes):
            keys = left * NO_MERGE_RANK + right
            positions = np.searchsorted(self._pair_keys, keys)
            crosses_boundary = (self._pair_keys[positions] == keys) & (
                self._pair_ranks[positions] < rank_limit
            )
            is_compatible[pair_indexes[crosses_boundary]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            undo_left = left_rank > right_rank
            is_active = ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            pair_indexes = pair_indexes[is_active]
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[is_active]
            left = np.where(undo_left, self._right[left], left)[is_active]
            right = np.where(undo_left, right, self._left[right])[is_active]
        return is_compatible

    def merge(self, symbols: str) -> list[int]:
        """Encode by applying merges in rank order, breaking ties leftmost first, in O(n log n)."""
        tombstone, get_rank = -1, self._rank_by_key.get
        tokens = [*(self._symbol_ids[ord(symbol)] for symbol in symbols), tombstone]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 2))
        ranks = (get_rank(a * NO_MERGE_RANK + b) for a, b in zip(tokens, tokens[1:]))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank(tokens[pos] * NO_MERGE_RANK + tokens[right_pos]) != rank:
                continue
            tokens[pos], tokens[right_pos] = self._made[rank], tombstone
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left_pos in (prev_pos[pos], pos) if pos else (pos,):
                rank = get_rank(
                    tokens[left_pos] * NO_MERGE_RANK + tokens[next_pos[left_pos]]
                )
                if rank is not None:
                    heapq.heappush(heap, (rank, left_pos))
        return [token for token in tokens if token != tombstone]
