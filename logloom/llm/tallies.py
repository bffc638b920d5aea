"""A compact shuffle format for partial counts: one compressed row per key shard.

A corpus has nearly as many distinct trigrams as words, so one Spark row per trigram would take several times
as much space as the text itself.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from logloom.llm.arrays import lengths_to_offsets, find_run_offsets
from logloom.llm.hash_arrays import Columns, hash_rows, shard_width


class Tally(NamedTuple):
    """Key columns and count columns that can be summed by key."""

    keys: Columns
    counts: Columns

    def summed(self) -> "Tally":
        """Sum the counts into one row per key, ordered by key hash."""
        hashes = hash_rows(self.keys)
        order = np.argsort(hashes)
        group_starts = find_run_offsets(hashes[order])[:-1]
        first_rows = order[group_starts]
        return Tally(
            [key[first_rows] for key in self.keys],
            [
                np.add.reduceat(count[order], group_starts, dtype=np.int64)
                for count in self.counts
            ],
        )


def concat_tallies(tallies: Sequence[Tally]) -> Tally:
    keys, counts = zip(*tallies, strict=True)
    return Tally(
        *(
            [np.concatenate(parts) for parts in zip(*columns, strict=True)]
            for columns in (keys, counts)
        )
    )


def to_blocks(tally: Tally, n_shards: int) -> list[dict]:
    """Serialise a tally into rows of ``shard``, ``size``, ``widths`` and ``block``.

    Each block is sorted by its first key, which is delta-encoded. Columns use the minimum byte width and are
    split into byte planes: storing bytes of equal significance together is what makes them compressible.
    """
    shards = (hash_rows(tally.keys) // shard_width(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(tally.keys[0])
    order = order[np.argsort(shards[order], kind="stable")]
    offsets = find_run_offsets(shards[order])
    first_key = tally.keys[0][order]
    deltas = np.diff(first_key, prepend=0)
    deltas[offsets[:-1]] = first_key[offsets[:-1]]
    planes = [
        _to_byte_planes(deltas),
        *(
            _to_byte_planes(column[order])
            for column in [*tally.keys[1:], *tally.counts]
        ),
    ]
    widths, planes, codec = (
        bytes(map(len, planes)),
        np.vstack(planes),
        pa.Codec("zstd", 1),
    )
    return [
        {
            "shard": int(shards[order[start]]),
            "size": end - start,
            "widths": widths,
            "block": codec.compress(planes[:, start:end].tobytes(), asbytes=True),
        }
        for start, end in pairwise(offsets.tolist())
    ]


def from_blocks(blocks: Sequence[dict], n_keys: int) -> Tally:
    """Deserialise blocks into a single tally without aggregating duplicate keys."""
    offsets = lengths_to_offsets(np.array([block["size"] for block in blocks]))
    codec = pa.Codec("zstd")
    max_widths = map(max, zip(*(block["widths"] for block in blocks), strict=True))
    columns = [
        np.zeros(offsets[-1], "<i2" if width < 2 else "<i4" if width < 4 else "<i8")
        for width in max_widths
    ]
    for block, (start, end) in zip(blocks, pairwise(offsets), strict=True):
        raw = codec.decompress(block["block"], sum(block["widths"]) * block["size"])
        planes = iter(np.frombuffer(raw, np.uint8).reshape(-1, block["size"]))
        for column, width in zip(columns, block["widths"], strict=True):
            for byte_index in range(width):
                column[start:end].view(np.uint8)[byte_index :: column.itemsize] = next(
                    planes
                )
    columns[0] = np.concatenate(
        [
            np.cumsum(columns[0][start:end], dtype=np.int64)
            for start, end in pairwise(offsets)
        ]
    )
    return Tally(columns[:n_keys], columns[n_keys:])


def _to_byte_planes(column: np.ndarray) -> np.ndarray:
    width = (int(column.max()).bit_length() + 7) // 8
    return np.ascontiguousarray(
        column.view(np.uint8).reshape(len(column), -1)[:, :width].T
    )
