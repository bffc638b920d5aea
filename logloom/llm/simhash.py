"""Near-duplicate detection with 64-bit SimHash fingerprints and an inverted index on their bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte positions. Bucketing
on a single byte would put 1/256 of the corpus in each bucket, so the index is keyed on bands (sets of byte
positions), with enough bands that every close pair shares a bucket. Pairs within a bucket are filtered to those
with at least ``8 - d`` matching bytes, then verified by exact Hamming distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from logloom.llm.arrays import concat_ranges, find_run_offsets
from logloom.llm.documents import DOC_KEY_COLUMNS, filter_by_key, key_columns
from logloom.llm.words import split_words, make_text_udf, utf8_bytes
from logloom.operators.graphs import connected_components
from logloom.operators.skew import join_lookup
from logloom.sources.scratch import materialize

_SEED = 42
_FINGERPRINT_BYTES = 8
_BYTES_PER_BAND = 4
_MAX_PAIRS_IN_MEMORY = 1_000_000


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed long: a bit is 1 if it is set in the XXH64 of over half the shingles.

    Only ASCII letters are lower-cased. A text with fewer than ``shingle_words`` words is treated as one shingle.
    Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return make_text_udf(
        partial(_compute_simhashes, shingle_words=shingle_words), "long"
    )(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    slice_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``group`` and ``component_id`` for each input row.

    A group is a connected component of the graph linking fingerprints within ``max_distance`` bits. ``group`` is
    its smallest fingerprint and ``component_id`` its smallest ``doc_id``, or null if all its ids are null. Texts with
    no words are grouped like any other. Duplicate rows are preserved, and other columns are ignored.
    """
    fingerprints = docs.select(
        *key_columns(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "classes",
    )
    components = connected_components(
        find_spanning_edges(nodes, max_distance, slice_size)
    )
    nodes = join_lookup(
        nodes,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        how="left",
    )
    nodes = nodes.select(
        "fingerprint", "first_id", coalesce("component", "fingerprint").alias("group")
    )
    groups = nodes.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return join_lookup(
        fingerprints,
        join_lookup(nodes.drop("first_id"), groups, "group"),
        "fingerprint",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id (nulls last). Columns are unchanged."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    members = materialize(groups.groupBy("group", *DOC_KEY_COLUMNS).count(), "members")
    sort_key = struct(col("doc_id").isNull(), *DOC_KEY_COLUMNS)
    members = join_lookup(
        members, members.groupBy("group").agg(F.min(sort_key).alias("best")), "group"
    )
    is_canonical = sort_key.eqNullSafe(col("best"))
    has_duplicates = col("count") > 1
    # Only exact duplicates (same id and text) of a canonical row need a shuffle to deduplicate.
    deduped = filter_by_key(
        docs, members.filter(is_canonical & has_duplicates), "semi"
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_key(
        docs, members.filter(~is_canonical | has_duplicates), "anti"
    ).union(deduped)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, slice_size: int
) -> DataFrame:
    """Return ``source``/``target`` edges that give the same connected components as the set of all close pairs.

    Input ``fingerprint`` values must be distinct. To mitigate skew from many similar texts, posting lists longer
    than ``slice_size`` are split into slices, and each pair of slices is compared in its own tile, which spreads
    the work across tasks. Tasks emit spanning forests instead of all pairs.
    """
    masks = [
        sum(0xFF << 8 * position for position in band)
        for band in choose_band_positions(max_distance)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    postings = fingerprints.select(
        "fingerprint", explode(array(*map(lit, signed_masks))).alias("mask")
    ).select(
        "fingerprint",
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("list"),
    )
    candidate_buckets = postings.groupBy("list").count().filter(col("count") > 1)
    n_slices = ceil(col("count") / slice_size)
    own_slice = pmod(xxhash64("fingerprint"), n_slices)
    other_slice = col("other")
    return (
        join_lookup(postings, candidate_buckets, "list")
        .withColumn("other", explode(sequence(lit(0), n_slices - 1)))
        .select(
            xxhash64(
                "list", least(own_slice, other_slice), greatest(own_slice, other_slice)
            ).alias("tile"),
            "fingerprint",
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_link_tiles, max_distance=max_distance), "source long, target long"
        )
    )


def choose_band_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Choose bands of byte positions such that any ``max_distance`` bit flips leave at least one band unchanged."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("only distances from 0 to 7 guarantee a shared byte")
    min_shared_bytes = _FINGERPRINT_BYTES - max_distance
    candidate_bands = list(
        combinations(range(_FINGERPRINT_BYTES), min(min_shared_bytes, _BYTES_PER_BAND))
    )
    uncovered = [
        set(positions)
        for positions in combinations(range(_FINGERPRINT_BYTES), min_shared_bytes)
    ]
    bands = []
    while uncovered:
        bands.append(
            max(
                candidate_bands,
                key=lambda band: sum(
                    positions.issuperset(band) for positions in uncovered
                ),
            )
        )
        uncovered = [
            positions for positions in uncovered if not positions.issuperset(bands[-1])
        ]
    return bands


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts)
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    joined, word_starts = utf8_bytes(
        pc.binary_join_element_wise(words.values, empty, space)
    )
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    ends = starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    shingles = map(
        joined.__getitem__,
        map(slice, word_starts[starts].tolist(), (word_starts[ends] - 1).tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view("<i8")
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forests from rows sorted by tile. A batch's last tile is buffered, as it may span batches."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.concatenate([tiles, batch["tile"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield _build_spanning_forest(
            tiles[:last_tile_start], fingerprints[:last_tile_start], max_distance
        )
        tiles = tiles[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield _build_spanning_forest(tiles, fingerprints, max_distance)


def _build_spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for pairs in _find_close_pairs(tiles, fingerprints.view(np.uint64), max_distance):
        roots = _union_pairs(roots, node_indices[pairs])
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        {"source": nodes[has_parent], "target": nodes[roots[has_parent]]}
    )


def _find_close_pairs(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield batches of row indices for close pairs within a tile, comparing each row to the one ``gap`` rows later."""
    offsets = find_run_offsets(tiles)
    tile_end = np.repeat(offsets[1:], np.diff(offsets))
    rows = np.arange(len(tiles))
    pair_buffer = []
    n_buffered = 0
    for gap in range(1, np.diff(offsets).max(initial=0)):
        rows = rows[rows + gap < tile_end[rows]]
        diff_bits = fingerprints[rows] ^ fingerprints[rows + gap]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= _FINGERPRINT_BYTES - max_distance)
        matched_rows = rows[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        pair_buffer.append(np.stack([matched_rows, matched_rows + gap]))
        n_buffered += len(matched_rows)
        if n_buffered > _MAX_PAIRS_IN_MEMORY:
            yield np.hstack(pair_buffer)
            pair_buffer, n_buffered = [], 0
    if n_buffered:
        yield np.hstack(pair_buffer)


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: attach each pair's larger root to the smaller one, then compress paths."""
    while True:
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
        if not pairs.size:
            return roots
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
