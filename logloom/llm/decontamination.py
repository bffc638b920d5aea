"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a suffix array per shard. It then binary-searches that array
for every suffix of every benchmark item, to find the suffix's longest match and all occurrences of its window.
The corpus is never shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    flatten,
    ifnull,
    lit,
    sort_array,
)

from logloom.llm.arrays import offsets_to_segment_ids, concat_ranges, find_run_offsets
from logloom.llm.documents import DOC_KEY_COLUMNS, filter_by_key, key_columns
from logloom.llm.suffix_array import SuffixArray, SuffixSearch
from logloom.llm.words import CHUNK_BYTES, split_words, make_text_udf
from logloom.sources.scratch import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MAX_OCCURRENCES_IN_MEMORY = 1 << 20
_OVERLAP_SCHEMA = (
    "struct<n_words long, hit_words array<long>, item_ids array<string>, "
    "longest_match struct<length long, item_id string, item_start long, doc_start long>>"
)


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find verbatim overlap between each document (``doc_id``, ``text``) and ``benchmark`` (``item_id``, ``text``).

    A window is an n-gram of ``window`` words from an item, or the whole item if it is shorter. ASCII case and
    punctuation are ignored. Positions are zero-based word indices. The result has ``doc_id``, ``text_hash`` and:

    - ``n_words``; ``hit_words``, the positions covered by any matching window; ``n_hit``, their count.
    - ``item_ids``: the items with a matching window, as sorted strings.
    - ``longest_match``: the ``length``, ``item_id``, ``item_start`` and ``doc_start`` of the longest shared
      passage that contains a window, or null. Ties are broken arbitrarily.
    - ``contaminated``: whether at least one word, and at least ``min_percent`` of all words, matched.

    Null and empty texts have no words and match nothing. Rows are deduplicated by ID and text, and other
    columns are ignored. Items that share an ID count as one, and a null item ID is treated as ''. The benchmark is
    broadcast in blocks of about ``block_bytes``, with one pass over the documents per block.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    block_results = []
    for ids, texts in _iter_benchmark_blocks(benchmark, block_bytes):
        words = split_words(texts, _SEPARATORS)
        items = docs.sparkSession.sparkContext.broadcast(
            (ids, *words.numbered(), words.bounds)
        )
        # Make shards at least as large as the block so that search cost doesn't dominate sort cost.
        search_udf = make_text_udf(
            partial(_search_overlaps, items=items, window=window),
            _OVERLAP_SCHEMA,
            max(CHUNK_BYTES, texts.nbytes),
        )
        overlaps = docs.select(*key_columns(), search_udf("text").alias("found"))
        block_results.append(
            materialize(overlaps.select(*DOC_KEY_COLUMNS, "found.*"), "overlap")
        )
        items.unpersist()

    def union_arrays(col_name: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(col_name)))).alias(
            col_name
        )

    n_hit = F.size("hit_words").cast("long")
    return (
        reduce(DataFrame.union, block_results)
        .groupBy(*DOC_KEY_COLUMNS, "n_words")
        .agg(
            union_arrays("hit_words"),
            union_arrays("item_ids"),
            F.max("longest_match").alias("longest_match"),
        )
        .withColumns(
            {
                "n_hit": n_hit,
                "contaminated": (n_hit > 0)
                & (100 * n_hit >= min_percent * col("n_words")),
            }
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop rows that ``find_overlap`` flags as contaminated. Other rows, including duplicates, are unchanged."""
    return filter_by_key(
        docs,
        find_overlap(docs, benchmark, window, min_percent).filter("contaminated"),
        "anti",
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield benchmark item IDs and texts in blocks. Always yields at least one block, which may be empty."""
    items = benchmark.select(
        ifnull(col("item_id").cast("string"), lit("")), col("text").cast("binary")
    )
    ids, texts, size = [], [], 0
    for item_id, text in items.dropna().distinct().toLocalIterator():
        if texts and size + len(text) > block_bytes:
            yield pa.array(ids, pa.string()), pa.array(texts, pa.binary())
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(item_id) + len(text)
    yield pa.array(ids, pa.string()), pa.array(texts, pa.binary())


def _search_overlaps(texts: pa.Array, items: Broadcast, window: int) -> pa.Array:
    item_ids, item_word_ids, item_vocabulary, item_offsets = items.value
    words = split_words(texts, _SEPARATORS)
    word_ids, vocabulary = words.numbered()
    shard = SuffixArray(word_ids, words.bounds)
    query_word_ids = (
        pc.index_in(item_vocabulary, vocabulary).fill_null(-1).to_numpy()[item_word_ids]
    )
    search = SuffixSearch(
        shard, np.append(np.insert(query_word_ids, item_offsets[1:-1], -1), -1)
    )
    matches = _Matches(search, item_offsets + np.arange(len(item_offsets)))
    if len(query_word_ids):
        match_lengths, low, _ = search.longest()
        window_sizes = np.minimum(np.diff(item_offsets), window)[matches.item_of]
        matches.add_windows(window_sizes * (match_lengths >= window_sizes))
        matches.lengthen(
            np.flatnonzero(match_lengths > window), match_lengths, low, window
        )
    return matches.by_text(item_ids)


class _Matches:
    """Tracks the matching benchmark ``suffix`` and match ``length`` at each shard position where a window occurs."""

    def __init__(self, search: SuffixSearch, item_starts: np.ndarray):
        self.search, self.shard = search, search.shard
        self.item_starts = item_starts
        self.item_of = offsets_to_segment_ids(item_starts)
        self.length, self.suffix = np.zeros((2, len(self.shard.order)), np.int64)
        self.text_items = np.empty(0, np.int64)

    def add_windows(self, lengths: np.ndarray) -> None:
        """Record every occurrence of the first ``lengths[i]`` words of each benchmark suffix ``i``."""
        _, low, high = self.search.longest(lengths)
        for length in np.unique(lengths[lengths > 0]):
            suffixes = np.flatnonzero(lengths == length)
            # Identical windows share a suffix array range, so deduplicate them within each item.
            suffixes = suffixes[
                np.unique(
                    self.item_of[suffixes] << 32 | low[suffixes], return_index=True
                )[1]
            ]
            batch_ids = np.cumsum((high - low)[suffixes]) // _MAX_OCCURRENCES_IN_MEMORY
            for batch in np.split(suffixes, find_run_offsets(batch_ids)[1:-1]):
                counts = high[batch] - low[batch]
                positions = self.shard.order[concat_ranges(low[batch], counts)]
                item_suffixes = np.repeat(batch, counts)
                self.length[positions], self.suffix[positions] = length, item_suffixes
                pairs = (
                    self.shard.text_of[positions] << 32 | self.item_of[item_suffixes]
                )
                self.text_items = np.union1d(self.text_items, pairs)

    def lengthen(
        self,
        suffixes: np.ndarray,
        match_lengths: np.ndarray,
        low: np.ndarray,
        window: int,
    ) -> None:
        """Extend matches beyond ``window``. The best of ``suffixes`` for a position is one of the two nearest in rank."""
        if not len(suffixes):
            return
        suffixes = suffixes[np.lexsort((match_lengths[suffixes], low[suffixes]))]
        positions = np.flatnonzero(self.length == window)
        insertion_idx = np.searchsorted(
            low[suffixes], self.shard.rank[positions], "right"
        )
        for neighbors in suffixes.take([insertion_idx - 1, insertion_idx], mode="clip"):
            n_shared = self.search.shared_words(neighbors, positions)
            is_longer = n_shared > self.length[positions]
            self.length[positions[is_longer]], self.suffix[positions[is_longer]] = (
                n_shared[is_longer],
                neighbors[is_longer],
            )

    def by_text(self, item_ids: pa.Array) -> pa.StructArray:
        starts = self.shard.text_starts
        text_ids = self.shard.text_of
        positions = np.arange(len(self.length))

        def group_by_text(text_idx: np.ndarray, values: pa.Array) -> pa.ListArray:
            return pa.ListArray.from_arrays(
                np.searchsorted(text_idx, np.arange(len(starts))), values
            )

        hit_positions = np.flatnonzero(
            np.maximum.accumulate(positions + self.length) > positions
        )
        max_lengths = np.maximum.reduceat(self.length, starts[:-1])
        best_positions = np.flatnonzero(self.length == max_lengths[text_ids])
        has_match = max_lengths > 0
        match_starts = best_positions[np.searchsorted(best_positions, starts[:-1])][
            has_match
        ]
        item_idx = self.item_of[self.suffix[match_starts]]
        longest_matches = {
            "length": max_lengths[has_match],
            "item_id": item_ids.take(item_idx),
            "item_start": self.suffix[match_starts] - self.item_starts[item_idx],
            "doc_start": match_starts - starts[text_ids[match_starts]],
        }
        match_idx = pa.array(np.cumsum(has_match) - 1, mask=~has_match)
        columns = {
            "n_words": np.diff(starts) - 1,
            "hit_words": group_by_text(
                text_ids[hit_positions],
                pa.array(hit_positions - starts[text_ids[hit_positions]]),
            ),
            "item_ids": group_by_text(
                self.text_items >> 32, item_ids.take(self.text_items & 0xFFFFFFFF)
            ),
            "longest_match": pa.record_batch(longest_matches)
            .to_struct_array()
            .take(match_idx),
        }
        return pa.record_batch(columns).to_struct_array()
