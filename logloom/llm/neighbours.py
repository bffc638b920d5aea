"""Approximate nearest neighbours by cosine similarity: multiprobe cross-polytope LSH, then exact reranking.

Vectors and queries are partitioned into cells, which are bucket ranges of one hash table. A vector goes to one cell
per table and a query to every cell it probes. Oversized cells are sliced on both sides to bound the size of a task.

Vectors are shuffled as quantized codes of one byte per component. The quantization error is bounded, so pruning never
drops a top-k candidate. The rest are scored on the original vectors, giving the same result as scoring all exactly.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    exists,
    explode,
    forall,
    greatest,
    lit,
    nth_value,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from logloom.functions.columns import integer_divide
from logloom.llm import cosines
from logloom.llm.arrays import find_run_offsets
from logloom.llm.cosines import (
    CODE,
    CONTENDER,
    MATCH,
    NUMBERS_IN_MEMORY,
    ComparisonBlock,
    to_unit_vectors,
    to_scaled_matrix,
)
from logloom.llm.cross_polytope import CrossPolytopeHash
from logloom.llm.documents import broadcast_if_small
from logloom.operators.skew import join_lookup
from logloom.sources.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for an index of ``tables`` hash tables with about ``bucket_size`` vectors per bucket.

    The probe count is the smallest that reaches the target ``recall`` on a sample of at most ``sample_size`` queries,
    measured against a brute-force search. A task holds up to about ``slice_size`` vectors and as many queries.
    If quantized scoring leaves a query more than ``crowd_factor`` candidates per requested neighbour in one bucket,
    that bucket is searched again on the original vectors; this affects only the cost.
    """

    tables: int = 8
    bucket_size: int = 32
    recall: float = 0.96
    sample_size: int = 200
    slice_size: int = 16384
    seed: int = 0
    crowd_factor: int = 6


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id. Queries
    with too few matches are retried with more probes until they have ``k`` or all buckets are searched. ``score`` is
    the cosine similarity in double precision, and ties go to the smaller id. Rows with a null id are skipped, as are
    vectors that are null, empty, zero or contain a null or non-finite value. Short vectors are zero-padded, and
    duplicate ids keep the smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (vectors, n_vectors, dimension), (queries, n_queries, query_dimension) = (
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
    )
    if not n_vectors or not n_queries:
        return _select_top_k(vectors.sparkSession.createDataFrame([], MATCH), k)
    # Among identical vectors only the smallest ids can reach the top k. Keep one extra, as one may be the query's own.
    vectors = materialize(_limit_duplicate_vectors(vectors, k + 1), "vectors")
    queries = materialize(queries, "queries")

    bits = max(1, (vectors.count() // config.bucket_size).bit_length())
    hasher = CrossPolytopeHash(
        max(dimension, query_dimension), config.tables, bits, config.seed
    )
    sample = queries.orderBy(xxhash64("id")).limit(config.sample_size).toArrow()
    n_probes = _estimate_probe_count(
        hasher,
        sample,
        _brute_force_neighbours(vectors, sample, k, hasher.dimension),
        config.recall,
    )
    index = materialize(
        vectors.mapInArrow(
            partial(_hash_vectors, hasher=hasher), f"{CODE}, homes array<long>"
        ),
        "index",
    )
    matches = _search_index(index, vectors, queries, k, hasher, n_probes, config)
    while True:
        top_k = materialize(_select_top_k(matches.distinct(), k), "neighbours")
        queries = queries.join(
            top_k.filter(col("rank") == k).select(col("query_id").alias("id")),
            "id",
            "anti",
        )
        if n_probes >= 1 << bits or queries.isEmpty():
            return top_k
        n_probes *= 8
        matches = top_k.drop("rank").union(
            _search_index(index, vectors, queries, k, hasher, n_probes, config)
        )


def _filter_valid_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid ``id`` and ``vector`` rows deduplicated by id, their count and the maximum dimension."""
    vector = col("vector")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    valid = df.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    valid = valid.filter(
        col("id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    n_rows, n_ids, dimension = valid.agg(
        count("*"), count_distinct("id"), F.max(F.size(vector))
    ).first()
    return (
        (
            valid
            if n_rows == n_ids
            else valid.groupBy("id").agg(F.min(vector).alias("vector"))
        ),
        n_ids,
        dimension,
    )


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per vector. Only rows whose hash count exceeds that limit are sorted."""
    vectors = vectors.withColumn("hash", xxhash64("vector"))
    frequent_hashes = _materialize_lookup(
        vectors.groupBy("hash").count().filter(col("count") > max_copies), "copies"
    )
    copy_number = row_number().over(Window.partitionBy("hash", "vector").orderBy("id"))
    capped = (
        vectors.join(frequent_hashes, "hash", "semi")
        .withColumn("copy", copy_number)
        .filter(col("copy") <= max_copies)
    )
    return (
        vectors.join(frequent_hashes, "hash", "anti")
        .unionByName(capped.drop("copy"))
        .drop("hash")
    )


def _materialize_lookup(df: DataFrame, label: str) -> DataFrame:
    materialized = materialize(df, label)
    return broadcast_if_small(materialized, materialized.count())


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), *matches.columns[1:]).filter(
        col("rank") <= k
    )


def _brute_force_neighbours(
    vectors: DataFrame, sample: pa.Table, k: int, dimension: int
) -> pa.Table:
    """Return the exact neighbours of a small query sample, each with its ``vector``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = cosines.best_matches(
                sample, batch, [(np.arange(len(sample)), 0, len(batch))], k, dimension
            )
            row_indices = pc.index_in(matches["vec_id"], batch["id"])
            yield matches.append_column(
                "vector", batch["vector"].take(row_indices).cast(pa.list_(pa.float64()))
            )

    return _select_top_k(
        vectors.mapInArrow(score_batches, f"{MATCH}, vector array<double>"), k
    ).toArrow()


def _estimate_probe_count(
    hasher: CrossPolytopeHash, sample: pa.Table, ground_truth: pa.Table, recall: float
) -> int:
    """Return the fewest probes per table that reach the target ``recall``, counting a hit in any table."""
    if not len(ground_truth):
        return 1
    query_rows = sample.take(pc.index_in(ground_truth["query_id"], sample["id"]))
    queries, neighbours = (
        to_unit_vectors(rows, hasher.dimension) for rows in (query_rows, ground_truth)
    )
    probes_to_hit = np.full(len(ground_truth), np.inf)
    n_probes = 1
    while np.isinf(
        required_probes := np.quantile(probes_to_hit, recall, method="higher")
    ):
        n_probes *= 4
        missed = np.flatnonzero(np.isinf(probes_to_hit))
        batch_size = _rows_per_batch(hasher.dimension, n_probes)
        for pairs, table in product(
            np.split(missed, range(batch_size, len(missed), batch_size)),
            range(hasher.tables),
        ):
            is_hit = (
                hasher.probes(queries[pairs], table, n_probes)
                == hasher.buckets(neighbours[pairs], table)[:, None]
            )
            row, probe = np.nonzero(is_hit)
            probes_to_hit[pairs[row]] = np.minimum(probes_to_hit[pairs[row]], probe + 1)
    logger.info(
        "%d probes of %d buckets give a recall of %.3f",
        required_probes,
        1 << hasher.bits,
        np.mean(probes_to_hit <= required_probes),
    )
    return int(required_probes)


def _search_index(
    index: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    hasher: CrossPolytopeHash,
    n_probes: int,
    config: SearchConfig,
) -> DataFrame:
    """Return exactly scored pairs that include each query's top ``k`` across all the buckets it probes."""
    cell_buckets = max(1, config.slice_size // config.bucket_size // 2)
    bucket = col("home")
    cell = (
        integer_divide(bucket, cell_buckets * hasher.tables) * hasher.tables
        + bucket % hasher.tables
    )
    entries = index.withColumn("home", explode("homes")).withColumns(
        {"cell": cell, "buckets": array(bucket)}
    )

    def build_probes(df: DataFrame, as_codes: bool) -> DataFrame:
        probe = partial(
            _generate_probes,
            hasher=hasher,
            n_probes=n_probes,
            cell_buckets=cell_buckets,
            as_codes=as_codes,
        )
        return df.mapInArrow(
            probe,
            f"{CODE if as_codes else df.schema.toDDL()}, cell long, buckets array<long>",
        )

    find_candidates = partial(
        cosines.contenders,
        k=k,
        dimension=hasher.dimension,
        crowd_size=config.crowd_factor * k,
    )
    codes = entries.drop("home", "homes"), build_probes(queries, as_codes=True)
    candidates = materialize(
        _prune_candidates(
            _compare_in_tiles(*codes, find_candidates, CONTENDER, config.slice_size), k
        ),
        "finalists",
    )
    matches = _score_pairs(
        candidates.filter(col("crowd").isNull()).drop("crowd"),
        vectors,
        queries,
        hasher.dimension,
    )

    dense_buckets = candidates.select(
        col("query_id").alias("id"), col("crowd").alias("home")
    ).dropna()
    if dense_buckets.isEmpty():
        return matches
    rerank_vectors = entries.join(
        _materialize_lookup(dense_buckets.select(bucket).distinct(), "crowds"),
        "home",
        "semi",
    )
    rerank_vectors = rerank_vectors.select("id", "cell", "buckets").join(vectors, "id")
    rerank_queries = build_probes(
        queries.join(dense_buckets, "id", "semi"), as_codes=False
    )
    rerank = partial(cosines.best_matches, k=k, dimension=hasher.dimension)
    return matches.union(
        _compare_in_tiles(
            rerank_vectors, rerank_queries, rerank, MATCH, config.slice_size
        )
    )


def _compare_in_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    compare: Callable[..., pa.RecordBatch],
    schema: str,
    slice_size: int,
) -> DataFrame:
    """Apply ``compare`` to every combination of query slice and vector slice within each cell."""
    entries = vectors.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True))
    )
    is_query = col("is_query")
    slice_counts = [ceil(count_if(side) / slice_size) for side in (~is_query, is_query)]
    large_cells = entries.groupBy("cell").agg(
        slice_counts[0].alias("vector_slices"), slice_counts[1].alias("query_slices")
    )
    large_cells = _materialize_lookup(
        large_cells.filter(greatest("vector_slices", "query_slices") > 1), "cells"
    )
    entries = entries.join(large_cells, "cell", "left")
    for side, is_on_side in (("vector", ~is_query), ("query", is_query)):
        n_slices = greatest(f"{side}_slices", lit(1))
        slice_ids = when(is_on_side, array(pmod(xxhash64("id"), n_slices))).otherwise(
            sequence(lit(0), n_slices - 1)
        )
        entries = entries.withColumn(f"{side}_slice", explode(slice_ids)).drop(
            f"{side}_slices"
        )
    tiles = entries.groupBy("cell", "vector_slice", "query_slice")
    return tiles.applyInArrow(
        lambda tile: pa.table(compare(*_build_comparison_blocks(tile))), schema
    )


def _prune_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate pairs and dense buckets (``crowd``), dropping any that ``k`` distinct pairs provably outscore."""
    # A pair can represent a dense bucket in one table and appear individually in another; it must not count twice.
    bounds = [
        F.min(when(col("crowd").isNull(), col("low"))).alias("low"),
        F.max("high").alias("high"),
    ]
    pairs = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id", "crowd")
        .agg(*bounds)
    )
    threshold = nth_value("low", k).over(
        Window.partitionBy("query_id").orderBy(desc_nulls_last("low"))
    )
    can_reach_top_k = col("bar").isNull() | (col("high") >= col("bar"))
    return (
        pairs.withColumn("bar", threshold)
        .filter(can_reach_top_k)
        .select("query_id", "vec_id", "crowd")
    )


def _score_pairs(
    pairs: DataFrame, vectors: DataFrame, queries: DataFrame, dimension: int
) -> DataFrame:
    """Compute the exact cosine similarity of each pair. ``pairs`` should already be materialized."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, _rows_per_batch(dimension)):
            scores = cosines.rowwise_cosine_similarity(
                to_scaled_matrix(batch["asked"], dimension),
                to_scaled_matrix(batch["stored"], dimension),
            )
            yield pa.record_batch(
                {
                    "query_id": batch["query_id"],
                    "vec_id": batch["vec_id"],
                    "score": scores,
                }
            )

    pairs = join_lookup(
        broadcast_if_small(pairs, pairs.count()),
        vectors.toDF("vec_id", "stored"),
        "vec_id",
    )
    return join_lookup(pairs, queries.toDF("query_id", "asked"), "query_id").mapInArrow(
        score_batches, MATCH
    )


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], hasher: CrossPolytopeHash
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's quantized code and ``homes``: one bucket id per hash table, unique across tables."""
    for batch in _slice_batches(batches, _rows_per_batch(hasher.dimension)):
        unit_vectors = to_unit_vectors(batch, hasher.dimension)
        buckets = [
            hasher.buckets(unit_vectors, table) * hasher.tables + table
            for table in range(hasher.tables)
        ]
        bucket_lists = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * hasher.tables, np.column_stack(buckets).ravel()
        )
        yield cosines.quantize_vectors(batch["id"], unit_vectors).append_column(
            "homes", bucket_lists
        )


def _generate_probes(
    batches: Iterator[pa.RecordBatch],
    hasher: CrossPolytopeHash,
    n_probes: int,
    cell_buckets: int,
    as_codes: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed cell, with the probed ``buckets`` numbered as in ``homes``."""
    for batch in _slice_batches(batches, _rows_per_batch(hasher.dimension, n_probes)):
        unit_vectors = to_unit_vectors(batch, hasher.dimension)
        payload = (
            cosines.quantize_vectors(batch["id"], unit_vectors) if as_codes else batch
        )
        for table in range(hasher.tables):
            buckets = np.sort(hasher.probes(unit_vectors, table, n_probes)).ravel()
            row_indices = np.arange(len(buckets)) // (len(buckets) // len(batch))
            cells = buckets // cell_buckets * hasher.tables + table
            offsets = find_run_offsets(row_indices, cells)
            entries = payload.take(row_indices[offsets[:-1]]).append_column(
                "cell", cells[offsets[:-1]]
            )
            yield entries.append_column(
                "buckets",
                pa.ListArray.from_arrays(offsets, buckets * hasher.tables + table),
            )


def _build_comparison_blocks(
    tile: pa.Table,
) -> tuple[pa.Table, pa.Table, Iterator[ComparisonBlock]]:
    """Return a tile's queries, its vectors sorted by bucket, and one comparison block per probed bucket."""
    queries, vectors = tile.filter(tile["is_query"]), tile.filter(
        pc.invert(tile["is_query"])
    )
    vectors = vectors.take(np.argsort(pc.list_flatten(vectors["buckets"]).to_numpy()))
    vector_buckets, probes = (
        pc.list_flatten(side["buckets"]).to_numpy() for side in (vectors, queries)
    )
    order = np.argsort(probes)
    probes, query_indices = (
        probes[order],
        pc.list_parent_indices(queries["buckets"].combine_chunks()).to_numpy()[order],
    )
    blocks = (
        (
            query_indices[start:end],
            *np.searchsorted(vector_buckets, [probes[start], probes[start] + 1]),
        )
        for start, end in pairwise(find_run_offsets(probes))
    )
    return queries, vectors, blocks


def _rows_per_batch(dimension: int, n_probes: int = 1) -> int:
    return max(1, NUMBERS_IN_MEMORY // (8 * max(dimension, n_probes)))


def _slice_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )
