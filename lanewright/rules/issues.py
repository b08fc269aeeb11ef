"""The three issue rules that assign supplying sites to customers, highest priority first."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanewright.operators.joins import lookup_join, anti_join, hint_sort_merge
from lanewright.operators.ranking import top_n_per_group
from lanewright.operators.shortlist import shortlist_sources
from lanewright.rates.lanes import issue_lanes
from lanewright.rules import limits
from lanewright.rules.demand import forecast_needs
from lanewright.rules.masters import most_sources
from lanewright.rules.offers import (
    select_cheapest_source,
    has_widely_made_item,
    get_priced_lanes,
    producers,
)
from lanewright.settings import Settings
from lanewright.sources.tables import Tables
from lanewright.vocabulary import NEED_KEY, POSTAL_LANE_KEY, ROUTE_KEY


def exclusive_routes(tables: Tables, settings: Settings) -> DataFrame:
    """Build routes from planner-required sources for needs with no existing route."""
    required_routes = tables.view(limits.usable_required)
    return anti_join(
        required_routes, hint_sort_merge(tables.sourcing), NEED_KEY, hot=True
    )


def max_distance_routes(tables: Tables, settings: Settings) -> DataFrame:
    """Select the cheapest plants within a customer's limits for needs with no mandatory source.

    Ranking is by offer rather than plant, and ranks strictly below ``u_max_src`` are kept. A plant
    with lanes under several countries therefore occupies several ranks, and a forbidden or already
    routed plant is dropped after ranking without being replaced.
    """
    needs = tables.view(forecast_needs).where(
        "u_max_src > 1 AND u_max_dist IS NOT NULL"
    )
    lanes = get_priced_lanes(tables, settings)
    candidates = shortlist_sources(
        anti_join(needs, limits.mandatory(tables), NEED_KEY),
        tables.view(producers),
        lanes,
        key=["item"],
        wanted=col("u_max_src") - 1,
        max_distance=col("u_max_dist"),
        wide=tables.view(has_widely_made_item),
    )
    return select_routes_within_distance(
        tables, lookup_join(candidates, lanes, POSTAL_LANE_KEY)
    )


def select_routes_within_distance(tables: Tables, offers: DataFrame) -> DataFrame:
    """Apply the distance rule to offers with ``distance`` and ``cost``, returning new routes."""
    offers_in_range = offers.where("distance < u_max_dist")
    ranked_offers = top_n_per_group(
        offers_in_range,
        NEED_KEY,
        ["cost", "source"],
        tables.view(most_sources),
        "place",
    )
    selected_routes = (
        ranked_offers.where("place < u_max_src").select(*ROUTE_KEY).distinct()
    )
    excluded_routes = limits.forbidden(tables).unionByName(
        tables.sourcing.select(*ROUTE_KEY)
    )
    return anti_join(selected_routes, hint_sort_merge(excluded_routes), ROUTE_KEY)


def fallback_routes(tables: Tables, settings: Settings) -> DataFrame:
    """Select the cheapest plant for each unrouted need, ignoring distance and all other limits."""
    return select_cheapest_source(
        anti_join(
            tables.view(forecast_needs), hint_sort_merge(tables.sourcing), NEED_KEY
        ),
        tables.view(producers),
        tables.view(issue_lanes),
        settings.stand_in_cost,
        wide=tables.view(has_widely_made_item),
    )
