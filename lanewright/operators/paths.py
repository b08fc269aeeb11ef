"""Multi-source shortest paths over many directed graphs at once."""

import heapq
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, some, struct

from lanewright.operators.groups import Arrays, solve_each, split_by_size
from lanewright.operators.joins import (
    with_match_flag,
    lookup_join,
    semi_join,
    hint_sort_merge,
    union_all,
)
from lanewright.sources.scratch import IterationState, materialize

# Sentinel length that marks a row as an origin rather than an edge.
_VIRTUAL_ORIGIN = -1
_INITIAL_PATH_SQL = "struct(0L AS length, 0 AS legs, source AS origin) AS path"


def shortest_paths(edges: DataFrame, origins: DataFrame, graph_col: str) -> DataFrame:
    """Return the shortest path from any origin to each edge endpoint.

    ``edges`` has ``graph_col``, ``source``, ``dest`` and a non-negative ``length``; ``origins`` has
    ``graph_col`` and ``node``. Ties on ``length`` are broken by fewest ``legs`` (hops), then lowest
    ``origin``. These three columns are null for an unreachable ``node``.

    Only nodes with outgoing edges are searched. Sink nodes, such as customers, are added
    afterwards with a single join.
    """
    edges = edges.selectExpr(graph_col, "source", "dest", "bigint(length) AS length")
    origin_nodes = origins.selectExpr(graph_col, "node AS source").dropna()
    origin_markers = origin_nodes.selectExpr(
        "*", "source AS dest", f"{_VIRTUAL_ORIGIN}L AS length"
    )
    non_sink_nodes = hint_sort_merge(edges.selectExpr(graph_col, "source AS dest"))
    core_edges = semi_join(
        edges.unionByName(origin_markers), non_sink_nodes, [graph_col, "dest"], hot=True
    )
    shortest_edges = core_edges.groupBy(graph_col, "source", "dest").agg(
        F.min("length").alias("length")
    )

    small_graphs, large_graphs = split_by_size(shortest_edges, graph_col)
    paths = solve_each(
        small_graphs,
        graph_col,
        _dijkstra,
        "source string, length long, legs int, origin string",
    )
    paths = paths.selectExpr(
        graph_col, "source", "struct(length, legs, origin) AS path"
    )
    if large_graphs is not None:
        paths = paths.unionByName(
            _shortest_paths_by_contraction(large_graphs, graph_col)
        )

    endpoints = edges.selectExpr(
        graph_col, "explode(array(source, dest)) AS source", "true AS is_end"
    )
    extended_paths = _extend_paths(
        hint_sort_merge(paths), edges.withColumn("legs", lit(1)), graph_col
    )
    return (
        union_all(
            [endpoints, origin_nodes.selectExpr("*", _INITIAL_PATH_SQL), extended_paths]
        )
        .groupBy(graph_col, "source")
        .agg(F.min("path").alias("path"), some("is_end").alias("is_end"))
        .where("is_end")
        .selectExpr(graph_col, "source AS node", "path.*")
    )


def _dijkstra(
    group: np.ndarray, source: np.ndarray, dest: np.ndarray, length: np.ndarray
) -> Arrays:
    """Run multi-source Dijkstra. One search covers all graphs because they share no nodes."""
    frontier = [
        (0, 0, node, node)
        for node in np.sort(source[length == _VIRTUAL_ORIGIN]).tolist()
    ]
    order = np.flatnonzero(length != _VIRTUAL_ORIGIN)
    order = order[np.argsort(source[order])]
    edge_offsets = (
        source[order]
        .searchsorted(np.arange(max(source.max(), dest.max()) + 2))
        .tolist()
    )
    dests = dest[order].tolist()
    lengths = length[order].tolist()
    best_paths = {}
    while frontier:
        path = distance, hops, origin, node = heapq.heappop(frontier)
        if node not in best_paths:
            best_paths[node] = path
            for edge in range(edge_offsets[node], edge_offsets[node + 1]):
                heapq.heappush(
                    frontier, (distance + lengths[edge], hops + 1, origin, dests[edge])
                )
    paths = np.array(list(best_paths.values()), np.int64).reshape(-1, 4)
    return dict(zip(("length", "legs", "origin", "source"), paths.T))


def _extend_paths(paths: DataFrame, edges: DataFrame, graph_col: str) -> DataFrame:
    """Extend each ``path`` ending at ``source`` along every outgoing edge of that node."""
    return lookup_join(edges, paths, [graph_col, "source"]).selectExpr(
        graph_col,
        "dest AS source",
        "struct(path.length + length AS length, path.legs + legs AS legs, path.origin) AS path",
    )


def _shortest_paths_by_contraction(rows: DataFrame, graph_col: str) -> DataFrame:
    """Compute shortest paths for graphs of any size, in few iterations even with long chains.

    Each iteration contracts a subset of the low-degree nodes into shortcut edges. The remaining
    graph is solved by edge relaxation, then paths to contracted nodes are filled in reverse order.
    """
    origins = rows.where(f"length = {_VIRTUAL_ORIGIN}").selectExpr(
        graph_col, "source", _INITIAL_PATH_SQL
    )
    edges = IterationState(rows.where("source <> dest").withColumn("legs", lit(1)))
    removed_edges = []
    for seed in count():
        previous_edge_count = edges.pending
        incoming_edges, remaining_edges = _contract_nodes(
            edges.rows, origins, graph_col, seed
        )
        removed_edges.append(incoming_edges)
        edges.advance(remaining_edges)
        if edges.pending >= 0.95 * previous_edge_count:
            break

    def relax_paths(paths: DataFrame, candidates: DataFrame) -> DataFrame:
        all_paths = union_all(
            [
                candidates,
                paths.selectExpr(graph_col, "source", "path", "path AS before"),
            ]
        )
        return all_paths.groupBy(graph_col, "source").agg(
            F.min("path").alias("path"),
            expr("min(path) IS DISTINCT FROM min(before) AS is_new"),
        )

    paths = IterationState(origins.withColumn("is_new", lit(True)), col("is_new"))
    while paths.pending:
        paths.advance(
            relax_paths(
                paths.rows,
                _extend_paths(paths.rows.where("is_new"), edges.rows, graph_col),
            )
        )
    for incoming_edges in reversed(removed_edges):
        paths.advance(
            relax_paths(
                paths.rows, _extend_paths(paths.rows, incoming_edges, graph_col)
            )
        )
    return paths.rows.drop("is_new")


def _contract_nodes(
    edges: DataFrame, origins: DataFrame, graph_col: str, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Contract an independent set of nodes and return their incoming edges and the new graph."""
    node_key = [graph_col, "node"]
    adjacency = edges.selectExpr(
        graph_col, "stack(2, source, dest, 1, dest, source, 0) AS (node, other, out)"
    )
    # Contracting a node must not add more edges than it removes.
    candidates = materialize(
        adjacency.groupBy(*node_key)
        .agg(expr("sum(out) * sum(1 - out) <= count(*) AND count(*) <= 16 AS is_plain"))
        .where("is_plain")
        .join(origins.selectExpr(graph_col, "source AS node"), node_key, "left_anti")
    )
    higher_priority_neighbours = adjacency.where(
        f"struct(xxhash64({seed}, other), other) < struct(xxhash64({seed}, node), node)"
    )
    deferred_nodes = higher_priority_neighbours.join(
        candidates.withColumnRenamed("node", "other"), [graph_col, "other"], "left_semi"
    )
    selected_nodes = candidates.join(deferred_nodes, node_key, "left_anti")
    for endpoint in ("source", "dest"):
        selected_endpoints = selected_nodes.withColumnRenamed("node", endpoint)
        edges = with_match_flag(
            edges,
            selected_endpoints,
            [graph_col, endpoint],
            f"{endpoint}_goes",
            hot=True,
        )
    edges = materialize(edges)

    def filter_edges(condition: str) -> DataFrame:
        return edges.where(condition).select(
            graph_col, "source", "dest", "length", "legs"
        )

    outgoing_edges = filter_edges("source_goes").toDF(
        graph_col, "dest", "next", "more_length", "more_legs"
    )
    shortcuts = (
        filter_edges("dest_goes")
        .join(outgoing_edges, [graph_col, "dest"])
        .selectExpr(
            graph_col, "source", "next", "length + more_length", "legs + more_legs"
        )
    )
    remaining_edges = (
        filter_edges("NOT (source_goes OR dest_goes)")
        .union(shortcuts)
        .where("source <> dest")
        .groupBy(graph_col, "source", "dest")
        .agg(F.min(struct("length", "legs")).alias("best"))
        .select(graph_col, "source", "dest", "best.*")
    )
    return filter_edges("dest_goes"), remaining_edges
