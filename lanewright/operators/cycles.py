"""Strongly connected components (SCCs) of many directed graphs at once."""

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct, xxhash64

from lanewright.operators.groups import Arrays, solve_each, split_by_size
from lanewright.operators.joins import (
    lookup_join,
    semi_join,
    hint_sort_merge,
    union_all,
)
from lanewright.sources.scratch import IterationState, materialize


def find_cyclic_components(edges: DataFrame, graph_col: str) -> DataFrame:
    """Return the nodes that lie on a cycle, grouped by strongly connected component.

    ``edges`` has ``graph_col``, ``source`` and ``dest``. The result has ``graph_col``, ``node``,
    the component's ``lowest`` node and its ``size``, which is at least two.
    """
    distinct_edges = (
        edges.where("source <> dest").select(graph_col, "source", "dest").distinct()
    )
    small, large = split_by_size(_trim_dead_ends(distinct_edges, graph_col), graph_col)
    components = solve_each(
        small, graph_col, _find_scc_local, "node string, lowest string, size bigint"
    )
    return (
        components
        if large is None
        else components.unionByName(_find_scc_distributed(large, graph_col))
    )


def _find_scc_local(group: np.ndarray, source: np.ndarray, dest: np.ndarray) -> Arrays:
    """Run Kosaraju's algorithm on all graphs at once, using iterative depth-first search."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in zip(source.tolist(), dest.tolist()):
        successors[src].append(dst)
        predecessors[dst].append(src)

    unassigned, postorder = set(), []
    for start in list(successors):
        path = [] if start in unassigned else [start]
        unassigned.add(start)
        while path:
            if not successors[path[-1]]:
                postorder.append(path.pop())
            elif (node := successors[path[-1]].pop()) not in unassigned:
                unassigned.add(node)
                path.append(node)

    roots = np.zeros(len(postorder), np.int64)
    for start in reversed(postorder):
        stack = [start]
        while stack:
            if (node := stack.pop()) in unassigned:
                unassigned.remove(node)
                roots[node] = start
                stack.extend(predecessors[node])
    unique = np.unique_all(roots)
    lowest = unique.indices[unique.inverse_indices]
    sizes = unique.counts[unique.inverse_indices]
    nodes = np.flatnonzero(sizes > 1)
    return {"node": nodes, "lowest": lowest[nodes], "size": sizes[nodes]}


def _find_scc_distributed(edges: DataFrame, graph_col: str) -> DataFrame:
    """Find SCCs in graphs of any size using forward-backward label propagation.

    A node whose minimum ancestor is also its minimum descendant belongs to that node's SCC. No SCC
    spans two label pairs, so edges between different pairs are dropped before the next iteration.
    """
    resolved = []
    remaining = IterationState(edges)
    for seed in count():
        if not remaining.pending:
            break
        labels = materialize(_propagate_min_labels(remaining.rows, graph_col, seed))
        resolved.append(
            labels.where("ancestor = descendant").select(graph_col, "node", "ancestor")
        )
        labelled = remaining.rows
        for end in ("source", "dest"):
            label_pairs = labels.where("ancestor <> descendant").selectExpr(
                graph_col,
                f"node AS {end}",
                f"struct(ancestor, descendant) AS {end}_labels",
            )
            labelled = labelled.join(label_pairs, [graph_col, end])
        remaining.advance(
            labelled.where("source_labels = dest_labels").select(*edges.columns)
        )

    empty_df = edges.selectExpr(
        graph_col, "source AS node", "source AS ancestor"
    ).limit(0)
    members = union_all([empty_df, *resolved])
    components = members.groupBy(graph_col, "ancestor").agg(
        F.min("node").alias("lowest"), F.count(lit(1)).alias("size")
    )
    return lookup_join(
        members, components.where("size > 1"), [graph_col, "ancestor"]
    ).drop("ancestor")


def _trim_dead_ends(edges: DataFrame, graph_col: str) -> DataFrame:
    """Drop edges whose source has no incoming edges or whose dest has no outgoing edges."""
    reversed_edges = hint_sort_merge(
        edges.selectExpr(graph_col, "dest AS source", "source AS dest")
    )
    with_incoming = semi_join(edges, reversed_edges, [graph_col, "source"], hot=True)
    return semi_join(with_incoming, reversed_edges, [graph_col, "dest"], hot=True)


def _propagate_min_labels(edges: DataFrame, graph_col: str, seed: int) -> DataFrame:
    """Return each node's minimum ``ancestor`` and ``descendant`` by hash, including itself.

    Labels propagate along edges, and each node also adopts its label's label (pointer jumping),
    so a label traverses a chain in O(log n) iterations.
    """
    node_key = [graph_col, "forward", "node"]
    adjacency = edges.selectExpr(
        graph_col,
        "stack(2, true, source, dest, false, dest, source) AS (forward, node, next)",
    )
    nodes = adjacency.select(
        graph_col, "forward", explode(array("node", "next")).alias("node")
    )
    initial_label = struct(xxhash64(lit(seed), "node").alias("hash"), "node")
    state = IterationState(
        nodes.distinct().withColumns({"label": initial_label, "changed": lit(True)}),
        col("changed"),
    )
    while state.pending:
        propagated = state.rows.where("changed").join(adjacency, node_key)
        pointers = state.rows.selectExpr(
            graph_col, "forward", "label.node AS node", "node AS next"
        )
        messages = union_all(
            [propagated, pointers.join(state.rows, node_key)]
        ).selectExpr(graph_col, "forward", "next AS node", "label")
        state.advance(
            union_all(
                [messages, state.rows.selectExpr(*node_key, "label", "label AS before")]
            )
            .groupBy(*node_key)
            .agg(
                F.min("label").alias("label"),
                expr("min(label) < min(before) AS changed"),
            )
        )
    return state.rows.groupBy(graph_col, "node").agg(
        expr("min(label.node) FILTER (WHERE forward) AS ancestor"),
        expr("min(label.node) FILTER (WHERE NOT forward) AS descendant"),
    )
