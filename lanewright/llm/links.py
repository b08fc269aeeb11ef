"""Build near-duplicate clusters from links verified in tiles, without materializing the pairs.

Exact duplicates are collapsed first, so one ``leader`` represents all its ``copies``. Each tile
then emits one row per linked leader, regardless of how many links that leader has.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanewright.llm.frames import checkpoint_to_storage
from lanewright.operators.components import connected_components
from lanewright.operators.joins import lookup_join

LINK_SUMMARY_SCHEMA = "leader bigint, root bigint, links bigint"


def summarize_links(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Summarize the links between tile rows ``left[i]`` and ``right[i]``, each listed once.

    Returns one row per linked leader with its link count, including links to exact duplicates,
    and the union-find root of its connected component within the tile.
    """
    leaders = tile["leader"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])

    roots = np.arange(len(tile))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]

    is_linked = link_counts > 0
    return pa.record_batch(
        {
            "leader": leaders[is_linked],
            "root": leaders[roots[is_linked]],
            "links": link_counts[is_linked],
        }
    )


def with_components(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to rows with ``leader`` and ``copies`` columns.

    A leader must be the smallest id among its exact duplicates. ``summaries`` is read twice, so
    checkpoint it first.
    """
    nodes = summaries.groupBy(col("leader").alias("node")).agg(
        F.sum("links").alias("links")
    )
    edges = summaries.selectExpr("leader AS source", "root AS dest")
    labelled_nodes = checkpoint_to_storage(
        connected_components(nodes, edges).join(nodes, "node")
    )
    component_ids = labelled_nodes.groupBy("label").agg(F.min("node").alias("smallest"))
    linked_leaders = lookup_join(labelled_nodes, component_ids, ["label"]).selectExpr(
        "node AS leader", "links", "smallest"
    )
    return lookup_join(members, linked_leaders, ["leader"], "left").selectExpr(
        *members.drop("leader", "copies").columns,
        "nvl(links, 0) + copies - 1 AS n_links",
        "nvl(smallest, leader) AS component_id",
    )
