import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from logloom.llm import cosines
from logloom.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from logloom.llm.neighbours import SearchConfig, nearest_neighbours
from logloom.llm.queries import embedding_neighbours
from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, rows


def make_vectors_df(spark, pairs):
    ids, vectors = zip(*pairs, strict=True) if pairs else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def cosine_similarity(a, b):
    return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        ranked = sorted(
            (-cosine_similarity(vectors[query_id], vector), i)
            for i, vector in vectors.items()
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(ranked[:k], start=1)
        )


def recall(actual, expected):
    true_pairs = {(row[0], row[2]) for row in expected}
    return len(true_pairs & {(row.query_id, row.vec_id) for row in actual}) / len(
        true_pairs
    )


def test_recall_and_scores_against_brute_force(spark, large_data):
    vectors = {
        i: np.array(vector)
        for i, vector in read_table_rows(
            large_data, "embeddings", "vec_id", "embedding"
        )
    }
    actual = sorted(embedding_neighbours(spark, large_data).collect())
    expected = list(
        brute_force_neighbours(vectors, sorted(i for i in vectors if i % 50 == 0), 5)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row.query_id, -row.score))
    assert all(
        row.score
        == pytest.approx(
            cosine_similarity(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
        for row in actual
    )
    assert recall(actual, expected) >= 0.9


def test_recall_holds_out_of_sample_and_in_dense_cluster(spark):
    rng = np.random.default_rng(0)
    background = rng.normal(size=(1000, 24))
    cluster = 1 + 0.02 * rng.normal(size=(500, 24))
    vectors = dict(enumerate(np.vstack([background, cluster])))
    df = make_vectors_df(spark, list(vectors.items()))
    config = SearchConfig(bucket_size=8, sample_size=50, slice_size=100)
    actual = nearest_neighbours(df, df.filter("vec_id % 4 = 0"), 5, config).collect()
    assert len(actual) == 375 * 5
    assert recall(actual, brute_force_neighbours(vectors, range(0, 1000, 8), 5)) >= 0.9
    assert recall(actual, brute_force_neighbours(vectors, range(1000, 1500, 8), 5)) == 1


def test_quantized_search_matches_full_precision_search(spark):
    """Use clusters of 3 to 80 near-duplicates, most of which quantize identically. crowd_factor=0 forces full precision."""
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.normal(size=(24, 12)), [3, 10, 25, 80] * 6, axis=0)
    vectors = dict(enumerate(centres + 1e-3 * rng.normal(size=centres.shape)))
    df = make_vectors_df(spark, list(vectors.items()))
    configs = (SearchConfig(), SearchConfig(crowd_factor=0))
    quantized, full_precision = (
        nearest_neighbours(df, df.filter("vec_id % 5 = 0"), 5, config).collect()
        for config in configs
    )
    assert sorted(quantized) == sorted(full_precision)
    assert (
        recall(quantized, brute_force_neighbours(vectors, range(0, len(vectors), 5), 5))
        >= 0.9
    )


@pytest.mark.parametrize("dimension", [1, 2, 64, 1000])
def test_quantized_cosine_is_within_error_bound(dimension):
    heavy_tailed = np.random.default_rng(dimension).standard_cauchy((200, dimension))
    exact = heavy_tailed / np.linalg.norm(heavy_tailed, axis=1, keepdims=True)
    quantized = cosines.quantize_vectors(pa.array(range(200)), exact)
    approx = cosines.to_unit_vectors(quantized, dimension)
    error_bounds = quantized["slack"].to_numpy()
    assert (
        np.abs(approx @ approx.T - exact @ exact.T)
        < error_bounds[:, None] + error_bounds
    ).all()


def test_near_identical_vectors_are_ranked_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(cosines, "NUMBERS_IN_MEMORY", 10_000)
    vectors = 1 + 1e-8 * np.random.default_rng(0).normal(size=(1000, 4))
    cluster = pa.table({"id": range(1000), "vector": vectors.tolist()})
    tracemalloc.start()
    matches = cosines.best_matches(cluster, cluster, [(np.arange(1000), 0, 1000)], 3, 4)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(matches) == 3000 and peak < 8_000_000


def test_ties_among_duplicates_are_broken_by_smallest_id(spark):
    df = make_vectors_df(
        spark, [(n, [0.1, 0.7, 0.3] if n % 3 else [0.2, 1.4, 0.6]) for n in range(300)]
    )
    actual = nearest_neighbours(df, df.filter("vec_id in (1, 250)"), 3)
    assert rows(actual.drop("score")) == [
        (1, 1, 0),
        (1, 2, 2),
        (1, 3, 3),
        (250, 1, 0),
        (250, 2, 1),
        (250, 3, 2),
    ]


def test_ignores_invalid_rows_and_probes_further_when_too_few_candidates(spark):
    valid_vectors = {0: [1, 0, 0], 1: [1, 1, 0], 2: [-1, 0.1, 0], 3: [0.5, 1, 2]}
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0, -0.0]),
        (7, [1, None]),
        (8, [1, np.nan]),
        (9, [np.inf, 1]),
        (None, [1, 0, 0]),
    ]
    input_rows = [
        (0, [1e-200]),
        (1, [1e200, 1e200]),
        (2, valid_vectors[2]),
        (2, valid_vectors[2]),
        (3, valid_vectors[3]),
        (3, [9, 0, 0]),
    ]
    df = with_conflicting_columns(make_vectors_df(spark, input_rows + invalid_rows))
    actual = nearest_neighbours(
        df, df, 5, SearchConfig(tables=1, bucket_size=1, recall=0)
    )
    assert_same_rows(
        actual.collect(), brute_force_neighbours(valid_vectors, valid_vectors, 5)
    )


def test_empty_and_single_row_tables(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    for vectors, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        actual = nearest_neighbours(vectors, queries, 5)
        assert (actual.columns, actual.collect()) == (
            ["query_id", "rank", "vec_id", "score"],
            [],
        )


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() / 4 for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == expected


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    hasher = CrossPolytopeHash(10, tables=2, bits=8)
    directions = np.random.default_rng(0).normal(size=(20, 10))
    all_probes = hasher.probes(directions, 1, 1000)
    assert all_probes[:, 0].tolist() == hasher.buckets(directions, 1).tolist()
    assert np.sort(all_probes).tolist() == [list(range(256))] * 20
    assert hasher.probes(directions, 1, 9).tolist() == all_probes[:, :9].tolist()
