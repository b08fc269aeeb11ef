"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from lanewright.operators.joins import lookup_join, union_all
from lanewright.sources.scratch import materialize

# The empty string is a safe sentinel because it is never a real node ID.
_VIRTUAL_NODE = ""

_CHECKPOINT_INTERVAL = 5


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the ``score`` of each ``node`` after a fixed number of PageRank iterations.

    ``edges`` has one row per ``node`` and ``target``, with a positive ``weight``. Scores start
    uniform. A dangling node (no outgoing edges) distributes its score evenly over all nodes.

    A virtual node tracks the total score of the dangling nodes by receiving a copy of their
    incoming contributions. Each iteration is then one join and one sum, with no global aggregate.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, node, weight, target, NULL) AS (node, weight)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    num_nodes, num_dangling = nodes.selectExpr(
        "count(*)", "count_if(outgoing IS NULL)"
    ).first()
    if not num_nodes:
        return nodes.select("node", lit(0.0).alias("score"))

    transitions = union_all(
        [
            edges.join(nodes, "node").selectExpr(
                "node", "target", "weight / outgoing AS share"
            ),
            nodes.selectExpr(
                f"'{_VIRTUAL_NODE}' AS node",
                "node AS target",
                f"1D / {num_nodes} AS share",
            ),
        ]
    )
    virtual_transitions = (
        transitions.join(nodes.selectExpr("node AS target", "outgoing"), "target")
        .where(f"outgoing IS NULL OR node = '{_VIRTUAL_NODE}'")
        .groupBy("node")
        .agg(expr("sum(if(outgoing IS NULL, share, 0)) AS share"))
        .withColumn("target", lit(_VIRTUAL_NODE))
    )
    transitions = materialize(transitions.unionByName(virtual_transitions))

    uniform_score = when(
        col("node") == _VIRTUAL_NODE, num_dangling / num_nodes
    ).otherwise(1 / num_nodes)
    scores = transitions.where(col("node") == _VIRTUAL_NODE).selectExpr(
        "target AS node"
    )
    scores = scores.withColumn("score", uniform_score)
    for iteration in range(1, iterations + 1):
        scores = (
            lookup_join(transitions, scores, ["node"])
            .groupBy(col("target").alias("node"))
            .agg(expr("sum(score * share) AS received"))
            .select(
                "node",
                ((1 - damping) * uniform_score + damping * col("received")).alias(
                    "score"
                ),
            )
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores.where(col("node") != _VIRTUAL_NODE)
