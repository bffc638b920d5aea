"""Pack pieces into as few fixed-length sequences as possible, using best-fit bin packing in a tree of bounded nodes.

Pieces are hash-partitioned across the leaves, and each leaf packs its partition by best-fit decreasing. Nearly full
bins are final. Underfull bins are passed to the parent node, where each is one item in another best-fit round.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from logloom.sources.scratch import materialize

_PLACEMENT_SCHEMA = "item long, bin long, offset long, node long, open_fill long"


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    node_size: int = 32768,
    fan_in: int = 16,
    full_ratio: float = 0.995,
) -> DataFrame:
    """Pack rows into sequences by ``length``, adding or replacing ``sequence_id`` and ``offset``.

    Pieces within a sequence are contiguous from offset 0. Every row is placed once, duplicates included, and keeps
    its other columns. A length that is null or outside 1 to ``capacity`` gives nulls. No node packs much more than
    ``node_size`` items, and a bin counts as nearly full once it reaches ``full_ratio`` of the capacity.
    """
    if capacity < 1 or not 2 <= fan_in <= node_size:
        raise ValueError(
            "packing needs a positive capacity and a fan-in from 2 to the node size"
        )
    row = struct(pieces.drop("sequence_id", "offset")["*"])
    # Materialize so that the generated ids stay stable if a task is rerun later.
    indexed = materialize(
        pieces.select(monotonically_increasing_id().alias("item"), row.alias("row")),
        "pieces",
    )
    size = col("row.length").cast("long")
    is_partial = size.between(1, capacity - 1).eqNullSafe(True)
    items = indexed.filter(is_partial).select("item", size.alias("size"))
    n_nodes = max(1, -(-items.count() // node_size))
    items = items.withColumn("node", pmod(xxhash64("item"), lit(n_nodes)))

    pack = partial(
        _pack_node,
        capacity=capacity,
        full=full_ratio * capacity,
        max_open=node_size // fan_in,
    )
    levels = []
    while True:
        levels.append(
            materialize(
                items.groupBy("node").applyInArrow(
                    lambda node: pack(node), _PLACEMENT_SCHEMA
                ),
                "bins",
            )
        )
        if n_nodes == 1:
            break
        n_nodes = -(-n_nodes // fan_in)
        items = levels[-1].filter(col("open_fill") > 0)
        items = items.select(
            "item",
            col("open_fill").alias("size"),
            (col("node") % n_nodes).alias("node"),
        )

    placements = levels.pop().select("item", "bin", "offset")
    for level in reversed(levels):
        joined = level.join(placements.toDF("bin", "outer_bin", "shift"), "bin", "left")
        offset = col("offset") + zeroifnull("shift")
        placements = joined.select(
            "item", coalesce("outer_bin", "bin").alias("bin"), offset.alias("offset")
        )
    packed = indexed.filter(is_partial).join(
        placements.toDF("item", "sequence_id", "offset"), "item"
    )
    is_full_length = size == capacity
    passthrough = indexed.filter(~is_partial).select(
        "row.*", when(is_full_length, col("item")), when(is_full_length, 0)
    )
    return packed.select("row.*", "sequence_id", "offset").union(passthrough)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed token pieces into one row per sequence: ``sequence_id``, ``ids``, ``doc_ids``, ``offsets``.

    The offsets mark the start of each piece, where attention masks and position counters should restart.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item in the fullest bin that fits it. Return bin ids (each bin's first item index) and offsets."""
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = 0  # Bit r is set while some bin has exactly r units free.
    bins, offsets = [], []
    for item, size in enumerate(sizes):
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets


def _pack_node(items: pa.Table, capacity: int, full: float, max_open: int) -> pa.Table:
    """Pack one node's items. ``open_fill`` is set on the first item of each bin that is passed to the parent.

    No two bins from one node fit together and only one can be half empty, so the parent can eliminate at most one
    bin per child. It only needs the ``max_open`` emptiest bins; the others are final.
    """
    items = items.sort_by([("size", "descending"), ("item", "ascending")])
    item_ids = items["item"].to_numpy()
    sizes = items["size"].to_numpy()
    bins, offsets = pack_best_fit(sizes.tolist(), capacity)
    fills = np.bincount(bins, sizes, len(sizes)).astype(np.int64)
    underfull = np.flatnonzero((fills > 0) & (fills < full))
    open_bins = underfull[np.argsort(fills[underfull], kind="stable")[:max_open]]
    open_fill = np.zeros_like(fills)
    open_fill[open_bins] = fills[open_bins]
    placements = {
        "item": item_ids,
        "bin": item_ids[bins],
        "offset": offsets,
        "node": items["node"],
        "open_fill": open_fill,
    }
    return pa.table(placements)
