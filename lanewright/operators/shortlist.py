"""Candidate source selection for each destination, without evaluating every pair.

The sourcing rules keep only the cheapest sources of each destination. When an item has thousands
of sources and thousands of destinations, almost all pairs can be pruned: either no lane links
them, or a lower source code in the same postal code has identical lanes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit

from lanewright.operators.joins import (
    lookup_join,
    triangle_join,
    union_all,
    find_hot_keys,
)
from lanewright.operators.ranking import top_n_per_group, with_row_number
from lanewright.sources.scratch import materialize, materialize_all

_NO_DISTANCE_LIMIT = 2**31


def shortlist_sources(
    dests: DataFrame,
    sources: DataFrame,
    lanes: DataFrame,
    *,
    key: Sequence[str],
    wanted: Column,
    max_distance: Column | None = None,
    with_unquoted: bool = False,
    wide: bool,
) -> DataFrame:
    """Pair each destination with a bounded set of sources that includes its cheapest ones.

    Args:
        dests: ``key``, ``dest_pc`` and any other columns, which are passed through.
        sources: distinct ``key``, ``source`` and ``source_pc``.
        lanes: ``source_pc``, ``dest_pc``, ``cost``, and ``distance`` if ``max_distance`` is set.
        wanted: number of sources a destination needs, by ascending cost (nulls last), then code.
        max_distance: exclusive upper bound on lane distance for each destination.
        with_unquoted: also include the lowest source code that has no lane to the destination.
        wide: whether ``sources`` has a hot key. All other keys are joined without pruning.

    Returns:
        The rows of ``dests`` with ``source`` and ``source_pc``, one row per pair.
    """
    if not wide:
        return lookup_join(dests, sources, key)
    key = list(key)
    if max_distance is None:
        max_distance = lit(_NO_DISTANCE_LIMIT)
        lanes = lanes.withColumn("distance", lit(0))
    # An empty string matches no lane but, unlike null, can be joined back to its destinations.
    dests = dests.fillna({"dest_pc": ""}).withColumns(
        {"_wanted": wanted, "_limit": max_distance}
    )
    dests, sources = materialize_all(dests, sources)
    hot_keys = materialize(find_hot_keys(sources, key))

    # Destinations with the same postal code and limit get the same offers, so deduplicate searches.
    search_key = [*key, "dest_pc", "_limit"]
    grouped_dests = dests.join(hot_keys, key, "left_semi").groupBy(*search_key)
    searches = materialize(grouped_dests.agg(F.max("_wanted").alias("_wanted")))
    max_sources = max(searches.agg(F.max("_wanted")).first()[0] or 0, 1)
    candidates = sources.join(hot_keys, key, "left_semi")
    candidates = top_n_per_group(
        candidates, [*key, "source_pc"], ["source"], max_sources
    ).drop("_number")
    if with_unquoted:
        candidates = materialize(
            with_row_number(candidates, key, ["source"], "_place", wide=True)
        )

    lane_matches = triangle_join(
        searches,
        candidates,
        lanes.select("source_pc", "dest_pc", "distance", "cost"),
        key=key,
        left_end=["dest_pc"],
        right_end=["source_pc"],
        wide=True,
    ).where("distance < _limit")
    if with_unquoted:
        lane_matches = materialize(lane_matches)
    offers = lane_matches.groupBy(*search_key, "_wanted", "source", "source_pc").agg(
        F.min("cost").alias("cost")
    )
    cheapest_offers = top_n_per_group(
        offers, search_key, [asc_nulls_last("cost"), "source"], max_sources
    )
    shortlist_parts = [cheapest_offers.where("_number <= _wanted")]
    if with_unquoted:
        shortlist_parts.append(
            _first_unlinked_rank(searches, lane_matches, search_key).join(
                candidates, [*key, "_place"]
            )
        )

    shortlist = union_all(shortlist_parts).select(*search_key, "source", "source_pc")
    unpruned_pairs = lookup_join(dests, sources.join(hot_keys, key, "left_anti"), key)
    return unpruned_pairs.unionByName(lookup_join(dests, shortlist, search_key)).drop(
        "_wanted", "_limit"
    )


def _first_unlinked_rank(
    searches: DataFrame, lane_matches: DataFrame, search_key: list[str]
) -> DataFrame:
    """Return each search's lowest rank (``_place``) with no lane: either 1 or a linked rank + 1."""
    linked_ranks = lane_matches.select(*search_key, "_place")
    candidate_ranks = searches.select(*search_key, lit(1).alias("_place")).unionByName(
        linked_ranks.withColumn("_place", col("_place") + 1)
    )
    unlinked_ranks = candidate_ranks.join(
        linked_ranks, [*search_key, "_place"], "left_anti"
    )
    return unlinked_ranks.groupBy(*search_key).agg(F.min("_place").alias("_place"))
