"""Greedy set cover for many independent problems at once."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from lanewright.operators.groups import Arrays, solve_each, split_by_size
from lanewright.operators.joins import lookup_join, union_all
from lanewright.operators.ranking import first_row_per_group, with_row_number
from lanewright.sources.scratch import IterationState, materialize


def greedy_cover(coverage: DataFrame, group_col: str) -> DataFrame:
    """Repeatedly pick the source covering the most uncovered weight; the lowest source wins ties.

    ``coverage`` has one row per ``source`` and covered ``dest``, with that dest's ``weight``.
    The result has ``group_col``, ``pick`` (1-based), ``source`` and ``newly_covered``.
    """
    small, large = split_by_size(
        coverage.select(group_col, "source", "dest", "weight"), group_col
    )
    picks = solve_each(
        small,
        group_col,
        _greedy_cover_local,
        "source string, pick int, newly_covered bigint",
    )
    picks = picks.select(group_col, "pick", "source", "newly_covered")
    return (
        picks
        if large is None
        else picks.unionByName(_greedy_cover_distributed(large, group_col))
    )


def _greedy_cover_local(
    group: np.ndarray, source: np.ndarray, dest: np.ndarray, weight: np.ndarray
) -> Arrays:
    """Solve in memory, picking one source per iteration for every group not yet fully covered."""
    picks = []
    while len(group):
        gain = np.bincount(source, weight).astype(np.int64)[source]
        order = np.lexsort((source, -gain, group))
        best_idx = order[np.unique(group[order], return_index=True)[1]]
        picks.append(
            (source[best_idx], np.full(len(best_idx), len(picks) + 1), gain[best_idx])
        )
        uncovered = ~np.isin(dest, dest[np.isin(source, source[best_idx])])
        group = group[uncovered]
        source = source[uncovered]
        dest = dest[uncovered]
        weight = weight[uncovered]
    return dict(zip(("source", "pick", "newly_covered"), np.hstack(picks)))


def _greedy_cover_distributed(coverage: DataFrame, group_col: str) -> DataFrame:
    """Compute the same picks as the local solver, for groups of any size.

    A source that ranks first for every dest it covers keeps its full gain until it is picked, so
    each iteration selects all such sources. Sorting by gain then restores the sequential order.
    """
    dest_key = [group_col, "dest"]
    source_key = [group_col, "source"]
    order_by = [desc("newly_covered"), "source"]
    picks, uncovered = [], IterationState(coverage)
    while uncovered.pending:
        gains = uncovered.rows.groupBy(*source_key).agg(
            F.sum("weight").alias("newly_covered")
        )
        best_per_dest = first_row_per_group(
            lookup_join(uncovered.rows, gains, source_key), dest_key, order_by
        )
        votes = best_per_dest.groupBy(*source_key, "newly_covered").agg(
            F.sum("weight").alias("votes")
        )
        picks.append(materialize(votes.where("votes = newly_covered").drop("votes")))
        covered = uncovered.rows.join(picks[-1], source_key, "left_semi")
        uncovered.advance(uncovered.rows.join(covered, dest_key, "left_anti"))
    return with_row_number(union_all(picks), [group_col], order_by, "pick", wide=True)
