"""Graph analytics on requests: navigation between paths, and links between clients that probe the same paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.folders import materialize
from logtide.functions.events import is_not_found, is_success, all_not_null
from logtide.operators.graphs import connected_components, page_rank, shortest_depths
from logtide.operators.visits import build_navigation_graph, select_page_views
from logtide.relational import join_summary

HOME_PAGE = "/"


def compute_path_pagerank(events: DataFrame) -> DataFrame:
    """Compute each path's PageRank in the navigation graph: the share of time a typical visitor spends on it."""
    return page_rank(materialize(_build_navigation_edges(events))).withColumnRenamed(
        "node", "path"
    )


def compute_click_depths(events: DataFrame, home_path: str = HOME_PAGE) -> DataFrame:
    """Compute each path's minimum observed click depth from ``home_path`` and its predecessor; null if unreachable."""
    paths = select_page_views(events).select("path").distinct()
    roots = paths.filter(F.col("path") == home_path).toDF("node")
    reachable_nodes = shortest_depths(_build_navigation_edges(events), roots)
    depths = reachable_nodes.select(
        F.col("node").alias("path"), "depth", F.col("parent").alias("via_path")
    )
    return paths.join(depths, "path", "left")


def detect_probe_campaigns(events: DataFrame) -> DataFrame:
    """Group clients linked, directly or transitively, by 404s on the same paths that never returned a success.

    Each client is linked to one representative per probed path, which yields the same connected components as
    linking all pairs.
    """
    responses = (
        events.filter(
            all_not_null("path")
            & (is_success() | (is_not_found() & all_not_null("client_ip")))
        )
        .select("path", F.when(is_not_found(), F.col("client_ip")).alias("client_ip"))
        .distinct()
    )
    nonexistent_paths = (
        responses.groupBy("path")
        .agg(
            F.min("client_ip").alias("first_client"),
            F.bool_or(~all_not_null("client_ip")).alias("worked"),
        )
        .filter(~F.col("worked"))
    )
    edges = materialize(
        join_summary(responses, nonexistent_paths, ["path"])
        .groupBy("client_ip", "first_client")
        .count()
    )
    components = connected_components(
        edges.toDF("source", "target", "count")
    ).withColumnRenamed("node", "client_ip")
    probe_counts = edges.groupBy("client_ip").agg(F.sum("count").alias("probed_paths"))
    clients = materialize(probe_counts.join(components, "client_ip"))
    campaigns = clients.groupBy("component").agg(
        F.min("client_ip").alias("campaign"), F.count("*").alias("campaign_clients")
    )
    members = join_summary(clients, campaigns, ["component"])
    return members.select("client_ip", "campaign", "campaign_clients", "probed_paths")


def _build_navigation_edges(events: DataFrame) -> DataFrame:
    return (
        build_navigation_graph(events)
        .drop("clients")
        .toDF("source", "target", "weight")
    )
