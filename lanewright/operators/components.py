"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from lanewright.operators.joins import lookup_join
from lanewright.sources.scratch import IterationState


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a ``label`` that identifies its connected component.

    ``edges`` has ``source`` and ``dest`` and is treated as undirected. Each iteration merges every
    node into a neighbour chosen by hash. The graph shrinks by a constant factor regardless of its
    shape, so even a chain takes only O(log n) iterations.
    """
    mappings = []
    for seed in count():
        state = IterationState(_symmetrize_edges(edges))
        if not state.pending:
            break
        neighbour = explode(array("source", "dest"))
        mapping = (
            state.rows.select(col("source").alias("node"), neighbour.alias("label"))
            .groupBy("node")
            .agg(
                F.min(struct(xxhash64(lit(seed), "label"), "label")).label.alias(
                    "label"
                )
            )
        )
        mappings.append(mapping)
        edges = _relabel(_relabel(state.rows, "source", mapping), "dest", mapping)

    # Compose the mappings in reverse order to join the smallest tables first.
    labels = None
    for mapping in [*reversed(mappings), nodes.selectExpr("node", "node AS label")]:
        labels = mapping if labels is None else _relabel(mapping, "label", labels)
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.where("source <> dest")
    return non_loops.selectExpr(
        "stack(2, source, dest, dest, source) AS (source, dest)"
    ).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, labels.selectExpr(f"node AS {column}", "label AS _new"), [column], "left"
    )
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")
