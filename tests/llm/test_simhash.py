import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from logloom.llm.queries import simhash_groups
from logloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    choose_band_positions,
    find_spanning_edges,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def pairs_within_hamming_distance(fingerprints, distance=3):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def brute_force_near_duplicates(documents):
    fingerprints = [reference_fingerprint(text) for _, text in documents]
    components = reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints)
    )
    min_doc_ids = {}
    for doc_id, value in sorted(
        (i, value)
        for (i, _), value in zip(documents, fingerprints, strict=True)
        if i is not None
    ):
        min_doc_ids.setdefault(components[value], doc_id)
    return [
        (i, value, min_doc_ids.get(components[value]))
        for (i, _), value in zip(documents, fingerprints, strict=True)
    ]


def test_groups_match_brute_force(spark, sample_data):
    expected = brute_force_near_duplicates(
        read_table_rows(sample_data, "documents", "doc_id", "text")
    )
    assert rows(simhash_groups(spark, sample_data)) == sort_rows(
        (i, f"{value:016x}", group) for i, value, group in expected
    )


def test_edge_case_rows_and_transitive_near_duplicates_match_brute_force(spark):
    documents = [
        *EDGE_CASE_ROWS,
        (1, "Two WORDS"),
        (2, "two\vwords "),
        (3, "a b c d"),
        (4, generate_text(4, 400_000)),
    ]
    documents += [(100 - n, generate_text(5, 500 + 3 * n)) for n in range(60)]
    actual = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, documents))
    ).collect()
    expected = brute_force_near_duplicates(documents)
    assert sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == sort_rows(expected)
    assert (
        len({value for _, value, _ in expected})
        > len({group for _, _, group in expected}) + 10
    )


@pytest.mark.parametrize("distance", range(8))
def test_at_least_one_band_excludes_all_changed_bytes(distance):
    bands = choose_band_positions(distance)
    assert all(
        any(set(changed).isdisjoint(band) for band in bands)
        for changed in combinations(range(8), distance)
    )


@pytest.mark.parametrize("distance, slice_size", [(3, 2048), (3, 16), (5, 64)])
def test_dense_cluster_components_match_all_pairs_comparison(
    spark, distance, slice_size
):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 8)))
        for _ in range(900)
    }
    fingerprints = np.array(list(cluster), np.uint64).view(np.int64).tolist()
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        distance,
        slice_size,
    ).collect()
    expected = reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, distance)
    )
    assert reference_connected_components(fingerprints, edges) == expected
    assert 1 < len(set(expected.values())) < len(fingerprints) - 100


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    duplicates = [
        (None, long_text),
        (7, long_text.upper()),
        (5, f"{long_text} more"),
        (5, f"{long_text} more"),
        (6, long_text),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *duplicates, (8, generate_text(2))])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [i for (i,) in rows(deduplicated.select("doc_id"))] == [
        None,
        5,
        8,
        900,
        903,
        904,
        905,
        906,
        906,
    ]


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
