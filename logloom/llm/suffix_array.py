"""A word-level suffix array for one shard of documents, with batched search for all suffixes of a pattern."""

import numpy as np

from logloom.llm.arrays import (
    batch_bisect_left,
    offsets_to_segment_ids,
    find_run_offsets,
)


class SuffixArray:
    """The lexicographically sorted suffixes of a set of texts, built from word ids and text offsets.

    ``symbols`` holds the concatenated texts, each terminated by a unique sentinel so no match spans two texts.
    ``order`` maps rank to position in ``symbols``, ``rank`` is its inverse, and ``text_starts`` holds the text offsets.
    """

    def __init__(self, word_ids: np.ndarray, offsets: np.ndarray):
        n_texts = len(offsets) - 1
        self.symbols = np.insert(
            word_ids, offsets[1:], word_ids.max(initial=0) + 1 + np.arange(n_texts)
        )
        self.text_starts = offsets + np.arange(n_texts + 1)
        self.text_of = offsets_to_segment_ids(self.text_starts)
        self.order, self.rank = _sort_suffixes(self.symbols)


class SuffixSearch:
    """Binary search for every suffix of ``pattern``. The pattern must end in -1, a sentinel that never matches.

    For each suffix, ``levels[k]`` holds the rank range matching its first ``2 ** k`` words. Each range combines
    two from the previous level, so the number of steps is logarithmic in the match length.
    """

    def __init__(self, shard: SuffixArray, pattern: np.ndarray):
        self.shard = shard
        first_words = shard.symbols[shard.order]
        level = np.array(
            [np.searchsorted(first_words, pattern, side) for side in ("left", "right")],
            np.int32,
        )
        self.levels = []
        while not self.levels or (level[0] < level[1]).any():
            self.levels.append(level)
            level = self._extended(
                level, np.full(len(pattern), 1 << (len(self.levels) - 1)), level
            )

    def longest(
        self, max_length: np.ndarray | float = np.inf
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the length and rank range of each suffix's longest match, capped at ``max_length`` words."""
        ranks = np.zeros_like(self.levels[0])
        length = np.zeros(self.levels[0].shape[1], np.int64)
        ranks[1] = len(self.shard.order)
        for power, level in reversed(list(enumerate(self.levels))):
            extended = self._extended(
                ranks * (length + (1 << power) <= max_length), length, level
            )
            ranks = np.where(extended[0] < extended[1], extended, ranks)
            length += (extended[0] < extended[1]) * (1 << power)
        return length, ranks[0], ranks[1]

    def shared_words(self, suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length, in words, of each suffix and the shard at the given position."""
        length = np.zeros(len(suffixes), np.int64)
        for power, (low, high) in reversed(list(enumerate(self.levels))):
            rank = self.shard.rank[positions + length]
            length += (
                (low[suffixes + length] <= rank) & (rank < high[suffixes + length])
            ) * (1 << power)
        return length

    def _extended(
        self, ranks: np.ndarray, length: np.ndarray, level: np.ndarray
    ) -> np.ndarray:
        """Narrow the rank ranges matching ``length`` words of each suffix to also match the next words in ``level``."""
        next_ranks = level.take(np.arange(len(length)) + length, axis=1, mode="clip")
        can_extend = (ranks[0] < ranks[1]) & (next_ranks[0] < next_ranks[1])
        extended = next_ranks * can_extend
        active = np.flatnonzero(can_extend & (length > 0))
        prefix_lengths = length[active]

        def get_next_rank(candidates: np.ndarray) -> np.ndarray:
            return self.shard.rank[self.shard.order[candidates] + prefix_lengths]

        extended[:, active] = [
            batch_bisect_left(get_next_rank, bound, *ranks[:, active])
            for bound in next_ranks[:, active]
        ]
        return extended


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, "Faster suffix sorting")."""
    n = len(symbols)
    order = np.arange(n)
    tied = np.arange(n)
    rank = np.empty(n, np.int64)
    keys, prefix_length = symbols, 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        run_offsets = find_run_offsets(keys[key_order])
        run_lengths = np.diff(run_offsets)
        rank[suffixes] = np.repeat(tied[run_offsets[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = rank[order[tied]] * n + rank[order[tied] + prefix_length]
        prefix_length *= 2
    return order, rank
