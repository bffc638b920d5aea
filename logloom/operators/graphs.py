"""Graph algorithms over edge tables (``source``, ``target``).

Each algorithm runs to convergence with no iteration limit. Intermediate results are checkpointed to
a scratch table every iteration or every few, which truncates lineage and limits recomputation after
executor loss to one job. Skew from high-degree nodes is handled by partial aggregation and ``join_lookup``.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from logloom.functions.requests import sum_columns
from logloom.operators.skew import join_lookup
from logloom.sources.scratch import (
    cached,
    materialize,
    materialize_with_totals,
    scratch_folder,
)

_LINKS_PER_TASK = 1_000_000
_LINKS_PER_LANE = 1000


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    steps_per_job: int = 3,
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from edges with a ``weight``, accurate to within ``tolerance``.

    Up to scaling, the scores solve ``x = restart + damping * inflow(x)`` for any positive ``restart``. For fastest
    convergence, each job picks the value that preserves their sum, accounting for dangling nodes. Convergence
    criterion: if no score changes by more than ``e * restart`` in an iteration, the relative error is at most ``e``.

    Edges are partitioned once and cached. Each iteration shuffles only the scores, keyed by numeric node ID.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "the scores settle only for a damping from 0 to below 1 and a positive tolerance"
        )
    node_index = materialize(_index_nodes(nodes, edges), "nodes")
    transitions = _build_transition_edges(node_index, edges, damping)
    transitions, (n_edges, n_nodes, leaked_mass) = materialize_with_totals(
        transitions, "links", F.count("*"), F.count("leak"), F.sum("leak")
    )
    if n_nodes == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    score = col("score")
    scores = node_index.select("number", lit(1.0).alias("score"), "lanes")
    metrics = [
        F.sum(score),
        F.sum(score * col("leak")),
        F.max(F.abs(score - col("before"))),
    ]
    n_partitions = max(
        nodes.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_edges / _LINKS_PER_TASK),
    )
    with cached(transitions.repartition(n_partitions, "source", "lane")) as transitions:
        # Materialize the cache so that the planner knows its partitioning.
        transitions.count()
        while True:
            restart = leaked_mass / n_nodes
            for _ in range(steps_per_job):
                scores = _pagerank_step(scores, transitions, restart, n_partitions)
            scores, (total, leaked_mass, max_delta) = materialize_with_totals(
                scores, "ranks", *metrics
            )
            # Normalizing the scores to sum to 1 can double their error.
            if max_delta <= tolerance / (2 + tolerance) * restart:
                return node_index.join(scores, "number").select(
                    "node", (score / total).alias("score")
                )


def _index_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node with an ID (``number``), its ``total`` outgoing weight and its salt bucket count (``lanes``)."""
    n_salts = ceil(F.count("*") / _LINKS_PER_LANE).alias("lanes")
    out_edge_stats = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("total"), n_salts
    )
    all_nodes = nodes.select("node").union(edges.select("target")).distinct()
    node_stats = join_lookup(all_nodes, out_edge_stats, "node", how="left").fillna(
        {"lanes": 1}
    )
    return node_stats.withColumn("number", monotonically_increasing_id())


def _build_transition_edges(
    node_index: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return edges with a damped transition probability (``chance``), plus one self-loop per node.

    A self-loop holds the node's teleport probability (``leak``). Sources and targets are numeric node IDs.
    Edges out of high-degree nodes are salted by ``lane`` to spread them across tasks.
    """
    source, target = (
        col("number").alias(col_name) for col_name in ("source", "target")
    )
    transitions = edges.select("source", "target", "weight").toDF(
        "from", "to", "weight"
    )
    transitions = join_lookup(
        transitions, node_index.select(col("node").alias("to"), target), "to"
    )
    transitions = join_lookup(
        transitions,
        node_index.select(col("node").alias("from"), source, "total", "lanes"),
        "from",
    ).select(
        "source",
        pmod(xxhash64("target"), "lanes").alias("lane"),
        "target",
        zeroifnull(damping * col("weight") / col("total")).alias("chance"),
        lit(None).alias("leak"),
        lit(None).alias("lanes"),
    )
    teleport_prob = when(col("total").isNull(), 1.0).otherwise(1 - damping)
    return transitions.union(
        node_index.select(source, lit(0), target, lit(0.0), teleport_prob, "lanes")
    )


def _pagerank_step(
    scores: DataFrame, transitions: DataFrame, restart: float, n_partitions: int
) -> DataFrame:
    """Return each node's new ``score`` and previous one (``before``), co-partitioning scores with ``transitions``."""
    salt = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    score = col("score")
    salted_scores = scores.select(
        col("number").alias("source"), salt, score
    ).repartition(n_partitions, "source", "lane")
    return (
        transitions.join(salted_scores.hint("shuffle_hash"), ["source", "lane"])
        .groupBy(col("target").alias("number"))
        .agg(
            (restart + F.sum(score * col("chance"))).alias("score"),
            F.sum(when(col("leak").isNotNull(), score)).alias("before"),
            *sum_columns("leak", "lanes"),
        )
    )


def shortest_paths(
    start_nodes: DataFrame, edges: DataFrame, leap_every: int = 8
) -> DataFrame:
    """Return each reachable ``node`` with its ``depth`` and its smallest predecessor on a shortest path (``via``).

    Runs a breadth-first search from ``start_nodes``, expanding only nodes discovered or improved in the previous
    iteration. Every ``leap_every`` iterations it also traverses unbranched chains, such as pagination, by pointer
    doubling; later iterations correct any node that has a shorter path. At the same interval, edges into settled
    nodes are pruned if this is the first pruning or it at least halves the edge count.
    """
    null_node = lit(None).cast(start_nodes.schema["node"].dataType)
    frontier = start_nodes.select("node", lit(0).alias("depth"), null_node.alias("via"))
    active_edges = edges.select("source", "target")
    n_edges = math.inf

    scratch_dir = scratch_folder(start_nodes.sparkSession, "depths")
    reader = start_nodes.sparkSession.read.schema(frontier.schema).option(
        "recursiveFileLookup", True
    )
    for step in count(1):
        observation = Observation()
        frontier.observe(observation, F.min("depth").alias("depth")).write.parquet(
            f"{scratch_dir}/step-{step}"
        )
        frontier = reader.parquet(f"{scratch_dir}/step-{step}")
        visited = reader.parquet(scratch_dir)
        if observation.get["depth"] is None:
            return _select_shortest_paths(visited)
        if step % leap_every:
            traversed = _expand_frontier(frontier, active_edges)
        else:
            settled = visited.filter(col("depth") <= observation.get["depth"]).select(
                col("node").alias("target")
            )
            remaining = join_lookup(active_edges, settled, "target", how="anti")
            if (n_remaining := remaining.count()) <= n_edges / 2:
                active_edges = remaining = materialize(remaining, "links")
                n_edges = n_remaining
            traversed = _traverse_chains(
                _expand_frontier(frontier, remaining), remaining
            )
        candidates = _select_shortest_paths(
            traversed.select(
                col("target").alias("node"), "depth", col("source").alias("via")
            )
        )
        is_dominated = struct(visited.depth, visited.via) <= struct(
            candidates.depth, candidates.via
        )
        frontier = candidates.join(
            visited, (visited.node == candidates.node) & is_dominated, "anti"
        )


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the frontier's outgoing edges, each with the ``depth`` at which it reaches its target."""
    sources = frontier.select(
        col("node").alias("source"), (col("depth") + 1).alias("depth")
    )
    return join_lookup(edges, sources, "source")


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    return (
        paths.groupBy("node")
        .agg(F.min(struct("depth", "via")).alias("best"))
        .select("node", "best.*")
    )


def _traverse_chains(traversed: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend the ``traversed`` edges along chains where each edge has exactly one non-backtracking successor.

    Uses pointer doubling: ``jumps`` maps each edge to the one ``jump_length`` hops ahead, and every
    iteration doubles that distance.
    """
    successors = array_distinct(array(F.min("target"), F.max("target"))).alias("exits")
    low_degree_nodes = (
        edges.groupBy("source")
        .agg(successors, F.count("*").alias("n"))
        .filter(col("n") <= 2)
    )
    next_hops = array_except("exits", array("source"))
    jumps = (
        join_lookup(
            edges, low_degree_nodes.withColumnRenamed("source", "target"), "target"
        )
        .filter(size(next_hops) == 1)
        .select(
            "source",
            "target",
            struct(col("target").alias("source"), next_hops[0].alias("target")).alias(
                "to"
            ),
        )
    )
    jump_length, prev_totals = 1, None
    while True:
        jumps = materialize(jumps, "jumps")
        extended = traversed.join(jumps, ["source", "target"]).select(
            "to.*", col("depth") + jump_length
        )
        traversed = (
            traversed.union(extended)
            .groupBy("source", "target")
            .agg(F.min("depth").alias("depth"))
        )
        traversed, totals = materialize_with_totals(
            traversed, "walks", F.count("*"), F.sum("depth")
        )
        if totals == prev_totals:
            return traversed
        midpoints = jumps.select(struct("source", "target").alias("start"), "to.*")
        jumps = join_lookup(midpoints, jumps, "source", "target").select(
            "start.*", "to"
        )
        jump_length, prev_totals = 2 * jump_length, totals


def connected_components(edges: DataFrame, steps_per_job: int = 3) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` ID (the smallest member) and the component ``size``.

    Each round assigns every node the lowest-hash label within a few hops, merges nodes that share a label,
    and repeats on the contracted graph with a new hash seed. The graph shrinks by a constant factor
    per round, so even a long chain needs only a logarithmic number of jobs. This is the randomised
    contraction of Boegeholz, Brand and Todor, "In-database connected component analysis" (2020).
    """
    is_not_self_loop = col("source") != col("target")
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    both_directions = array(struct("source", "target"), reversed_edge)
    active_edges = materialize(
        edges.filter(is_not_self_loop).select(inline(both_directions)).distinct(),
        "links",
    )
    levels = []
    while not levels or not active_edges.isEmpty():
        labels = materialize(
            _propagate_min_label(active_edges, seed=len(levels), steps=steps_per_job),
            "labels",
        )
        levels.append(labels)
        for col_name in ("source", "target"):
            active_edges = join_lookup(
                active_edges, labels.withColumnRenamed("node", col_name), col_name
            )
            active_edges = active_edges.withColumn(col_name, col("label")).drop("label")
        active_edges = materialize(
            active_edges.filter(is_not_self_loop).distinct(), "links"
        )

    labels = levels.pop()
    for level_labels in reversed(levels):
        merged = join_lookup(
            level_labels, labels.toDF("label", "merged_into"), "label", how="left"
        )
        labels = merged.select("node", coalesce("merged_into", "label").alias("label"))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(labels, components, "label").drop("label")


def _propagate_min_label(edges: DataFrame, seed: int, steps: int) -> DataFrame:
    def hash_label(col_name: str) -> Column:
        return struct(
            xxhash64(lit(seed), col_name).alias("hash"), col(col_name).alias("label")
        )

    def select_min_label(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("source").agg(F.min("ticket").alias("ticket"))

    labels = select_min_label(
        edges.withColumn("ticket", least(hash_label("source"), hash_label("target")))
    )
    for _ in range(steps - 1):
        messages = join_lookup(edges, labels, "source")
        labels = select_min_label(
            messages.select(
                explode(array("source", "target")).alias("source"), "ticket"
            )
        )
    return labels.select(col("source").alias("node"), "ticket.label")
