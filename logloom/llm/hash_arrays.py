"""Lookup tables from hashed keys to a few counts, stored as sorted arrays that tasks memory-map.

Each table is range-partitioned by hash into shards, one Arrow file per shard. To save space, a shard indexes the
leading hash bits in a bucket directory, stores only the next bits per entry, and dictionary-encodes the count rows.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from logloom.llm.arrays import batch_bisect_left

HASH_BITS = 63
# With 32 bits per entry and at most 16 entries per bucket on average, the false positive rate is 4 in a billion.
SHORT_TAIL_BITS = 32

Columns = Sequence[np.ndarray]


def hash_rows(columns: Columns) -> np.ndarray:
    """Compute a non-negative hash of each row of integers using the SplitMix64 finalizer."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes ^= hashes >> shift
            hashes *= multiplier
        hashes ^= hashes >> 31
    return hashes >> (64 - HASH_BITS)


def shard_width(n_shards: int) -> int:
    return -(-(1 << HASH_BITS) // n_shards)


def pack_shard(
    hashes: np.ndarray, values: Columns, n_shards: int, tail_bits: int
) -> pa.Buffer:
    """Serialize one shard as an Arrow IPC file. ``hashes`` must be sorted ascending and ``values`` non-negative."""
    hash_bits = (shard_width(n_shards) - 1).bit_length()
    directory_bits = (len(hashes) // 16).bit_length()
    dropped_bits = max(0, hash_bits - directory_bits - tail_bits)
    truncated_hashes = hashes % shard_width(n_shards) >> dropped_bits
    unique_row_hashes, codes = np.unique(hash_rows(values), return_inverse=True)
    unique_row_indices = np.empty(len(unique_row_hashes), np.int64)
    unique_row_indices[codes] = np.arange(len(codes))
    arrays = {
        "layout": np.array([dropped_bits, tail_bits, len(values)]),
        "directory": np.searchsorted(
            truncated_hashes >> tail_bits,
            np.arange((1 << directory_bits) + 1, dtype=np.uint64),
        ),
        "tails": truncated_hashes & ((1 << tail_bits) - 1),
        "codes": codes,
        "rows": np.concatenate([column[unique_row_indices] for column in values]),
    }
    batch = pa.record_batch(
        {name: _to_single_list_array(array) for name, array in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)
    return sink.getvalue()


class Shard:
    """A read-only, memory-mapped shard file. Pages are loaded on demand and shared by all tasks on a host."""

    def __init__(self, path: str):
        with pa.memory_map(path) as file:
            columns = pa.ipc.open_file(file).get_batch(0).columns
        layout, self.directory, self.tails, self.codes, rows = (
            column.values.to_numpy() for column in columns
        )
        self.dropped_bits, self.tail_bits, n_values = layout.tolist()
        self.rows = rows.reshape(n_values, -1)

    def look_up(self, offsets: np.ndarray) -> np.ndarray:
        truncated_hashes = offsets >> self.dropped_bits
        buckets = (truncated_hashes >> self.tail_bits).astype(np.int64)
        tails = truncated_hashes & ((1 << self.tail_bits) - 1)
        bucket_ends = self.directory[buckets + 1]
        indices = batch_bisect_left(
            self.tails.__getitem__, tails, self.directory[buckets], bucket_ends
        )
        is_present = (indices < bucket_ends) & (
            self.tails.take(indices, mode="clip") == tails
        )
        return (
            self.rows.take(self.codes.take(indices, mode="clip"), axis=1) * is_present
        )


class HashTable(NamedTuple):
    """A sharded lookup table with one file per shard (None if the shard is empty) and ``n_values`` values per key."""

    files: Sequence[str | None]
    n_values: int

    def look_up(self, keys: Columns, open_shard: Callable[[str], Shard]) -> np.ndarray:
        """Return one array per value column, with zeros for missing keys."""
        hashes, inverse_indices = np.unique(hash_rows(keys), return_inverse=True)
        shard_ids, offsets = np.divmod(hashes, shard_width(len(self.files)))
        values = np.zeros((self.n_values, len(hashes)), np.int64)
        for shard_id, start, size in zip(
            *np.unique(shard_ids, return_index=True, return_counts=True), strict=True
        ):
            if file := self.files[shard_id]:
                values[:, start : start + size] = open_shard(file).look_up(
                    offsets[start : start + size]
                )
        return values.take(inverse_indices, axis=1)


def _to_single_list_array(array: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(
        [0, len(array)], array.astype(np.min_scalar_type(array.max()))
    )
