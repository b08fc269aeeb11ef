"""Offers: priced plant-to-customer candidate routes, used by the cost-based rules."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from lanewright.functions.codes import padded
from lanewright.functions.measures import price_or_default
from lanewright.operators.joins import (
    has_hot_key,
    lookup_join,
    salted_join,
    triangle_join,
)
from lanewright.operators.ranking import first_row_per_group
from lanewright.operators.shortlist import shortlist_sources
from lanewright.rates.lanes import get_min_lane_costs, issue_lanes
from lanewright.rules.masters import items, get_locations
from lanewright.settings import Settings
from lanewright.sources.tables import Tables
from lanewright.vocabulary import NEED_KEY, PLANT, POSTAL_LANE_KEY, READY, ROUTE_KEY


def get_producing_plants(tables: Tables) -> DataFrame:
    """Return the distinct plants (``source``) producing each ``item``, with padded ``source_pc``."""
    plants = get_locations(tables, PLANT).select(
        col("loc").alias("source"), padded("postalcode").alias("source_pc")
    )
    return (
        _get_production_pairs(tables)
        .join(plants, "source")
        .select("item", "source", "source_pc")
    )


def producers(tables: Tables) -> DataFrame:
    """Return the producing plants for items that are ready to issue."""
    return get_producing_plants(tables).join(items(tables, READY), "item", "left_semi")


def has_widely_made_item(tables: Tables) -> bool:
    """Check whether any item has too many producing locations to join directly to its customers."""
    return has_hot_key(_get_production_pairs(tables), ["item"])


def get_priced_lanes(tables: Tables, settings: Settings) -> DataFrame:
    """Return issue lanes with ``distance`` and ``cost``, using the default cost if unpriced."""
    cost = price_or_default("cost_pallet", settings.stand_in_cost)
    return tables.view(issue_lanes).select(
        *POSTAL_LANE_KEY, "distance", cost.alias("cost")
    )


def build_candidate_routes(tables: Tables, needs: DataFrame) -> DataFrame:
    """Join each need to every plant that produces its item."""
    has_high_fan_out = tables.view(has_widely_made_item)
    return salted_join(needs, tables.view(producers), ["item"], wide=has_high_fan_out)


def build_offers(tables: Tables, needs: DataFrame, settings: Settings) -> DataFrame:
    """Build one row per candidate route and lane. Routes without a lane get the default cost."""
    lanes = get_priced_lanes(tables, settings)
    return lookup_join(
        build_candidate_routes(tables, needs), lanes, POSTAL_LANE_KEY, "left"
    ).withColumns(
        {
            "has_lane": isnotnull("cost"),
            "cost": price_or_default("cost", settings.stand_in_cost),
        }
    )


def aggregate_origins(tables: Tables) -> DataFrame:
    """Aggregate producers by item and postal code into a ``plants`` count and minimum ``source``.

    Plants in the same postal code share lanes, so coverage reports only need one row per code.
    """
    by_postal_code = tables.view(producers).groupBy("item", "source_pc")
    return by_postal_code.agg(
        count(lit(1)).alias("plants"), F.min("source").alias("source")
    )


def join_reachable_origins(
    tables: Tables, needs: DataFrame, lanes: DataFrame
) -> DataFrame:
    """Join each need to its item's origins (see ``aggregate_origins``) that have a lane to it."""
    return triangle_join(
        needs,
        aggregate_origins(tables),
        lanes,
        key=["item"],
        left_end=["dest_pc"],
        right_end=["source_pc"],
        wide=tables.view(has_widely_made_item),
    )


def select_cheapest_source(
    dests: DataFrame,
    sources: DataFrame,
    lanes: DataFrame,
    default_cost: Decimal,
    *,
    wide: bool
) -> DataFrame:
    """Select the cheapest route per item and destination, breaking ties by lowest source code.

    A source without a lane gets ``default_cost``, so it ranks ahead of sources with higher quotes.
    """
    min_lane_costs = get_min_lane_costs(lanes, default_cost)
    candidates = shortlist_sources(
        dests,
        sources,
        min_lane_costs,
        key=["item"],
        wanted=lit(1),
        with_unquoted=True,
        wide=wide,
    )
    offers = lookup_join(
        candidates,
        lanes.select(*POSTAL_LANE_KEY, "cost_pallet"),
        POSTAL_LANE_KEY,
        "left",
    )
    sort_order = [price_or_default("cost_pallet", default_cost), "source"]
    return first_row_per_group(offers, NEED_KEY, sort_order).select(*ROUTE_KEY)


def _get_production_pairs(tables: Tables) -> DataFrame:
    return tables.production_yield.selectExpr(
        "outputitem AS item", "loc AS source"
    ).distinct()
