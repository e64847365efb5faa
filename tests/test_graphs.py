from random import Random

import numpy as np
import pytest

from logtide.operators import graphs
from logtide.plans import reports, reports_sql
from tests.support import make_df, query_archive, rows


def exact_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


def breadth_first_search(edges, root):
    visited, frontier = {root: (0, None)}, {root}
    while frontier:
        discovered = {}
        for source, target in sorted(edges):
            if source in frontier and target not in visited:
                discovered.setdefault(target, (visited[source][0] + 1, source))
        visited |= discovered
        frontier = set(discovered)
    return visited


def generate_random_edges(seed, node_count, edge_count):
    rng = Random(seed)
    return sorted(
        {tuple(map(str, rng.sample(range(node_count), 2))) for _ in range(edge_count)}
    )


@pytest.fixture
def passes(monkeypatch):
    """Record every DataFrame that the graph algorithms materialize."""
    materialized, materialize = [], graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda df: materialized.append(df) or materialize(df)
    )
    return materialized


def compute_depths(spark, edges):
    roots = make_df(spark, "node string", [("0",)])
    depths = graphs.shortest_depths(
        make_df(spark, "source string, target string", edges), roots
    )
    return {node: (depth, parent) for node, depth, parent in rows(depths)}


def find_connected_components(spark, edges):
    members = {}
    for node, component in rows(
        graphs.connected_components(
            make_df(spark, "source string, target string", edges)
        )
    ):
        members.setdefault(component, []).append(node)
    return sorted(map(sorted, members.values()))


def test_path_importance_matches_stationary_distribution(spark, small_archive):
    scores = dict(rows(reports.path_importance(spark, small_archive)))
    edges = [
        row[:3] for row in query_archive(small_archive, reports_sql.PATH_TRANSITIONS)
    ]
    assert scores == pytest.approx(exact_page_rank(edges), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_handles_sharded_hub_dangling_nodes_and_rank_sink(spark):
    edges = [("hub", str(n), n + 1) for n in range(30)] + [
        (str(n), "hub", 1) for n in range(20)
    ]
    edges += [("0", "x", 5), ("x", "y", 1), ("y", "x", 1), ("unlinked", "hub", 1)]
    scores = graphs.page_rank(
        make_df(spark, "source string, target string, weight bigint", edges),
        edges_per_shard=4,
    )
    assert dict(rows(scores)) == pytest.approx(exact_page_rank(edges), rel=0.001)


@pytest.mark.parametrize("seed, edge_count", [(1, 420), (2, 520), (3, 900)])
def test_depths_match_breadth_first_search(spark, seed, edge_count):
    edges = sorted(
        {
            *generate_random_edges(seed, 300, edge_count),
            ("0", "1"),
            ("0", "2"),
            ("0", "3"),
        }
    )
    assert compute_depths(spark, edges) == breadth_first_search(edges, "0")


def test_long_chain_with_unreachable_cycle_converges_in_few_passes(spark, passes):
    edges = [(str(n), str(n + 1)) for n in range(1000)] + [
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("c", "1000"),
    ]
    assert compute_depths(spark, edges) == breadth_first_search(edges, "0")
    assert len(passes) < 30


def test_long_bidirectional_chain_converges_in_few_passes_and_materializes_edges_twice(
    spark, passes
):
    forward = [(str(n), str(n + 1)) for n in range(1000)] + [("1000", "500")]
    edges = (
        forward
        + [(target, source) for source, target in forward]
        + [(str(n), f"leaf {n}") for n in range(1000)]
    )
    assert compute_depths(spark, edges) == breadth_first_search(edges, "0")
    assert len(passes) < 36
    assert sum("length" in df.columns for df in passes) == 2


def test_connected_components_of_long_chain_star_and_isolated_node(spark, passes):
    chain = [(f"c{n:04d}", f"c{n + 1:04d}") for n in range(1000)]
    star = [(f"s{n}", "s") for n in range(50)]
    expected = [
        sorted({node for edge in subgraph for node in edge})
        for subgraph in (chain, [("l", "l")], star)
    ]
    assert find_connected_components(spark, [*chain, *star, ("l", "l")]) == expected
    assert len(passes) < 20
