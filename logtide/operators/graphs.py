"""Iterative graph algorithms on a table of edges from ``source`` to ``target``.

Every pass is materialized to the shared folder to truncate lineage, so a lost executor costs at most one pass.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.folders import materialize
from logtide.relational import cached, join_summary, union_all
from logtide.session import SHUFFLE_PARTITIONS, session_options

# A node's outgoing edges are split into shards of roughly this size.
EDGES_PER_SHARD = 1_000_000

_LEAST_EDGES_PER_TASK = 50_000
_STEPS_PER_PASS = 12
_PASSES_PER_UNION = 32
_PLAIN_LEVELS = 5


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over edges with a positive ``weight``, to a relative ``tolerance``.

    The scores solve x = 1 + damping * P'x and are normalized to sum to 1, which accounts for dangling nodes.
    Convergence criterion: if one iteration changes every x by between a and b, every normalized score is within
    (b - a) / (1 - b) of its limit.
    """
    endpoints = union_all(
        [
            edges.select(F.col("source").alias("node"), "weight"),
            edges.select("target").toDF("node"),
        ]
    )
    nodes = materialize(
        endpoints.groupBy("node")
        .agg(F.sum("weight").alias("leaving"), F.count("weight").alias("edges"))
        .withColumns(
            {
                "id": F.monotonically_increasing_id(),
                "shards": F.floor(F.col("edges") / edges_per_shard) + 1,
            }
        )
    )
    max_shards, edge_count = nodes.agg(F.max("shards"), F.sum("edges")).first()
    if max_shards is None:
        return nodes.select("node", F.lit(0.0).alias("score"))
    join_keys = ["id", "shard"] if max_shards > 1 else ["id"]
    # Scores must stay co-partitioned with the cached edges, so Spark cannot size these shuffles adaptively.
    num_partitions = min(
        int(edges.sparkSession.conf.get(SHUFFLE_PARTITIONS)),
        2 + edge_count // _LEAST_EDGES_PER_TASK,
    )
    scores = nodes.select("id", "shards", F.lit(1 / (1 - damping)).alias("score"))
    error = math.inf
    transitions = materialize(_build_transition_table(edges, nodes)).repartition(
        num_partitions, *join_keys
    )
    with session_options(
        edges.sparkSession, {SHUFFLE_PARTITIONS: str(num_partitions)}
    ), cached(transitions):
        while error > tolerance:
            scores = materialize(
                _propagate_scores(transitions, scores, join_keys, damping)
            )
            min_delta, max_delta, score_sum = scores.agg(
                F.min("change"), F.max("change"), F.sum("score")
            ).first()
            error = (
                (max_delta - min_delta) / (1 - max_delta) if max_delta < 1 else math.inf
            )
    return nodes.join(scores, "id").select(
        "node", (F.col("score") / score_sum).alias("score")
    )


def _build_transition_table(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute transition probabilities between node ids. Zero-probability self-loops keep joins from dropping nodes."""
    sources = nodes.select(F.col("node").alias("source"), "id", "leaving", "shards")
    targets = nodes.select("node", "id", "shards").toDF(
        "target", "target_id", "target_shards"
    )
    transitions = (
        edges.join(sources, "source")
        .join(targets, "target")
        .select(
            "id",
            F.pmod(F.xxhash64("target_id"), F.col("shards")).alias("shard"),
            "target_id",
            "target_shards",
            (F.col("weight") / F.col("leaving")).alias("probability"),
        )
    )
    return transitions.union(nodes.select("id", F.lit(0), "id", "shards", F.lit(0.0)))


def _propagate_scores(
    transitions: DataFrame, scores: DataFrame, join_keys: list[str], damping: float
) -> DataFrame:
    """Run several PageRank iterations, shuffling only the scores and not the cached edges."""
    score = 1 + damping * F.sum(F.col("score") * F.col("probability"))
    prev_score = F.max(F.when(F.col("probability") == 0, F.col("score")))
    aggregations = [
        F.max("target_shards").alias("shards"),
        (score - prev_score).alias("change"),
        score.alias("score"),
    ]
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    target = F.col("target_id").alias("id")
    for _ in range(_STEPS_PER_PASS):
        source_scores = (
            scores.withColumn("shard", shard_ids) if "shard" in join_keys else scores
        )
        scores = (
            transitions.join(source_scores.hint("shuffle_hash"), join_keys)
            .groupBy(target)
            .agg(*aggregations)
        )
    return scores


def shortest_depths(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``roots`` with its minimum ``depth`` and ``parent`` (smallest on ties).

    This is a breadth-first search over fixed edges. Each pass writes only its frontier: the nodes that are newly
    visited or reached by a better path. Most of a site lies within a few levels. Beyond those, shortcut edges are
    added along chains, so a crawler's trail or thousands of pages linked by "next" and "previous" take a
    logarithmic number of passes.
    """
    paths = materialize(
        edges.select(
            "source",
            "target",
            F.lit(1).alias("length"),
            F.col("source").alias("parent"),
        )
    )
    null_parent = F.lit(None).cast(roots.schema["node"].dataType)
    frontier = materialize(
        roots.select(
            "node", _depth_parent_struct(F.lit(0), null_parent).alias("arrival")
        )
    )
    frontiers = [frontier]
    for level in itertools.count():
        if frontier.isEmpty():
            break
        visited = union_all(frontiers).toDF("known", "best")
        if level == _PLAIN_LEVELS:
            paths = _with_shortcuts(
                materialize(
                    paths.join(visited, F.col("target") == F.col("known"), "left_anti")
                )
            )
        candidates = (
            paths.join(frontier, F.col("source") == F.col("node"))
            .groupBy(F.col("target").alias("node"))
            .agg(
                F.min(
                    _depth_parent_struct(
                        F.col("arrival.depth") + F.col("length"), F.col("parent")
                    )
                ).alias("arrival")
            )
        )
        not_improved = (F.col("node") == F.col("known")) & (
            F.col("best") <= F.col("arrival")
        )
        frontier = materialize(candidates.join(visited, not_improved, "left_anti"))
        frontiers.append(frontier)
        if len(frontiers) == _PASSES_PER_UNION:
            frontiers = [materialize(union_all(frontiers).hint("rebalance"))]
    shortest = union_all(frontiers).groupBy("node").agg(F.min("arrival").alias("best"))
    return shortest.select(
        "node", F.col("best.depth").cast("int").alias("depth"), "best.parent"
    )


def _depth_parent_struct(depth: Column, parent: Column) -> Column:
    return F.struct(depth.cast("long").alias("depth"), parent.alias("parent"))


def _with_shortcuts(edges: DataFrame) -> DataFrame:
    """Add shortcut edges along one-way and two-way chains by path doubling.

    A shortest path never backtracks, so an edge has a unique predecessor if only one edge other than its reverse
    enters its source. Two chains of such edges are joined where the last edge of one is the first of the other.
    """
    incoming = edges.groupBy(F.col("target").alias("parent")).agg(
        F.count("*").alias("ways"),
        F.array_distinct(F.array(F.min("source"), F.max("source"))).alias("origins"),
    )
    predecessors = F.array_except("origins", F.array("target"))
    chain_edges = join_summary(
        edges, incoming.filter(F.col("ways") <= 2), ["parent"]
    ).filter(F.size(predecessors) == 1)
    chains = chain_edges.select(
        F.get(predecessors, 0).alias("source"),
        F.col("parent").alias("second"),
        "parent",
        "target",
    )
    paths, length = [edges], 2
    # A path longer than the edge count must contain a cycle.
    edge_count = edges.count()
    while length <= edge_count and not (chains := materialize(chains)).isEmpty():
        paths.append(chains.drop("second").withColumn("length", F.lit(length)))
        prefixes = chains.toDF("source", "second", "joint", "after_joint")
        suffixes = chains.toDF("joint", "after_joint", "parent", "target")
        chains = prefixes.join(suffixes, ["joint", "after_joint"]).select(
            chains.columns
        )
        length = 2 * length - 1
    return union_all(paths)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with a representative node of its weakly connected ``component``.

    Uses randomized contraction: each pass merges every node into its minimum-hash neighbour, under a new seed. That
    removes a constant fraction of the nodes, so even a long chain takes a logarithmic number of passes. See Bögeholz,
    Brand and Todor, "In-database connected component analysis" (2020). ``edges`` should be materialized.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = _min_hash_neighbours(edges, seed=len(mappings))
        mappings.append(mapping)
        mapped_sources = join_summary(edges, mapping.toDF("source", "a"), ["source"])
        edges = materialize(
            join_summary(mapped_sources, mapping.toDF("target", "b"), ["target"])
            .filter(F.col("a") != F.col("b"))
            .select(
                F.least("a", "b").alias("source"), F.greatest("a", "b").alias("target")
            )
            .distinct()
        )
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = join_summary(
            mapping, components.toDF("component", "merged"), ["component"], "left"
        ).select("node", F.coalesce("merged", "component").alias("component"))
    return components


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoint_cols = ["source", "target"]
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), name), F.col(name).alias("node"))
            for name in endpoint_cols
        )
    )
    candidates = edges.select(
        F.explode(F.array(*endpoint_cols)).alias("node"), min_endpoint.alias("first")
    )
    return candidates.groupBy("node").agg(F.min("first")["node"].alias("component"))
