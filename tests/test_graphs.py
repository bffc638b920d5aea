"""Test the graph algorithms against in-memory reference implementations."""

import random
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest

from logloom import operators as ops
from logloom.operators import graphs
from logloom.plans import navigation
from logloom.schemas import schema_of
from logloom.session import temporary_settings
from tests.support import connect_duckdb, rows, measure_shuffle_bytes, table

NODE_SCHEMA = schema_of(node="string")
EDGE_SCHEMA = schema_of(source="string", target="string", weight="long")


def make_edges_df(spark, pairs):
    return table(spark, [(source, target, 1) for source, target in pairs], EDGE_SCHEMA)


def solve_pagerank(nodes, edges):
    index = {node: i for i, node in enumerate(nodes)}
    n = len(nodes)
    adjacency = np.zeros((n, n))
    for source, target, weight in edges:
        adjacency[index[target], index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(n, 0.15) / n
    )
    return dict(zip(nodes, scores, strict=True))


def test_page_importance_matches_exact_pagerank(spark, any_data):
    connection = connect_duckdb(any_data)
    cte_sql = navigation.VIEWS_AND_MOVES_SQL
    views = dict(
        connection.sql(
            f"{cte_sql} SELECT page, count(*) FROM views GROUP BY ALL"
        ).fetchall()
    )
    transitions = connection.sql(
        f"{cte_sql} SELECT from_page, to_page, count(*) FROM steps GROUP BY ALL"
    ).fetchall()
    actual = navigation.page_importance(spark, any_data).collect()
    assert {row.page: row.views for row in actual} == views
    assert {row.page: row.score for row in actual} == pytest.approx(
        solve_pagerank(list(views), transitions), rel=1e-3
    )


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [("a", "b", 1), ("b", "a", 1), ("c", "a", 5), ("c", "d", 1)],
        [(node, "a", 1) for node in "bcde"],
    ],
    ids=["no edges", "closed loop", "one dead end"],
)
def test_pagerank_converges_with_cycles_and_dangling_nodes(spark, edges):
    nodes_df = table(spark, [(node,) for node in "abcde"], NODE_SCHEMA)
    scores = dict(ops.pagerank(nodes_df, table(spark, edges, EDGE_SCHEMA)).collect())
    assert scores == pytest.approx(solve_pagerank("abcde", edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def test_pagerank_with_salted_hub_node(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_LINKS_PER_LANE", 3)
    nodes = [f"p{n}" for n in range(30)]
    edges = [("p0", node, weight) for weight, node in enumerate(nodes[1:], start=1)] + [
        ("p1", "p0", 1)
    ]
    scores_df = ops.pagerank(
        table(spark, [(node,) for node in nodes], NODE_SCHEMA),
        table(spark, edges, EDGE_SCHEMA),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        solve_pagerank(nodes, edges), rel=1e-3
    )


def test_additional_pagerank_iterations_do_not_reshuffle_edges(spark):
    nodes_df = spark.range(400).selectExpr("md5(string(id)) AS node")
    edges_df = spark.range(400 * 400).selectExpr(
        "md5(string(id % 400)) AS source",
        "md5(string(id div 400)) AS target",
        "1 AS weight",
    )

    def measure_pagerank_shuffle(steps):
        return measure_shuffle_bytes(
            spark,
            lambda: ops.pagerank(nodes_df, edges_df, steps_per_job=steps).collect(),
        )

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_pagerank_shuffle(3) - measure_pagerank_shuffle(1)
        ) / 2 < edges_df.count()


@pytest.mark.parametrize("length", [0, 4, 41])
def test_shortest_paths_traverse_entire_chain(spark, length):
    chain = [(f"p{n}", f"p{n + 1}") for n in range(length)]
    edges_df = make_edges_df(
        spark,
        [*chain, *[(target, source) for source, target in chain], ("apart", "p0")],
    )
    paths_df = ops.shortest_paths(table(spark, [("p0",)], NODE_SCHEMA), edges_df)
    expected = [
        (target, depth, source)
        for depth, (source, target) in enumerate([(None, "p0"), *chain])
    ]
    assert rows(paths_df) == sorted(expected)


def breadth_first_search(start, pairs):
    adjacency, visited, frontier = defaultdict(list), {start: (0, None)}, [start]
    for source, target in pairs:
        adjacency[source].append(target)
    while frontier:
        parents = {
            target: node
            for node in sorted(frontier)[::-1]
            for target in adjacency[node]
            if target not in visited
        }
        visited |= {
            target: (visited[node][0] + 1, node) for target, node in parents.items()
        }
        frontier = list(parents)
    return sorted(
        (node, *depth_and_parent) for node, depth_and_parent in visited.items()
    )


def test_shortest_paths_limit_materializations_on_large_graph_with_long_chain(spark):
    rng = random.Random(3)
    pairs = [
        (f"g{rng.randrange(5000)}", f"g{rng.randrange(5000)}") for _ in range(40_000)
    ] + [("g0", "p0")]
    pairs += [
        pair
        for n in range(1000)
        for pair in [(f"p{n}", f"p{n + 1}"), (f"p{n + 1}", f"p{n}"), (f"p{n}", "g0")]
    ]
    with patch.object(
        graphs, "materialize", wraps=graphs.materialize
    ) as materialize_spy:
        paths_df = ops.shortest_paths(
            table(spark, [("g0",)], NODE_SCHEMA), make_edges_df(spark, pairs)
        )
    assert rows(paths_df) == breadth_first_search("g0", pairs)
    assert [call.args[1] for call in materialize_spy.call_args_list].count("links") == 1
    assert materialize_spy.call_count < 30


def test_shorter_paths_found_later_replace_multi_hop_jump_results(spark):
    cycle = [(f"r{n}", f"r{(n + 1) % 30}") for n in range(30)]
    branches = [
        (f"f{n}", target) for n in range(4) for target in (f"f{n + 1}", f"dead{n}")
    ]
    pairs = [
        ("home", "r0"),
        ("home", "f0"),
        *cycle,
        *branches,
        ("f4", "r20"),
        ("f4", "r5"),
        ("r3", "r3"),
    ]
    paths_df = ops.shortest_paths(
        table(spark, [("home",)], NODE_SCHEMA),
        make_edges_df(spark, pairs),
        leap_every=2,
    )
    assert rows(paths_df) == breadth_first_search("home", pairs)


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1500), 1500)
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *[(2000, leaf) for leaf in range(2001, 3000)],
        (9999, 9999),
    ]
    pairs += [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(550)
    ]
    pairs = [(str(a), str(b)) for a, b in pairs]

    component_by_node = {}
    for a, b in pairs:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )
    assert rows(ops.connected_components(make_edges_df(spark, pairs))) == expected
