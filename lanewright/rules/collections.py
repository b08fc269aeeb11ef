"""Collection rules that route used items back to plants. The customer is the ``source``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lanewright.functions.codes import padded
from lanewright.operators.joins import (
    has_hot_key,
    anti_join,
    semi_join,
    hint_sort_merge,
    triangle_join,
)
from lanewright.rates.lanes import aggregate_country_lanes
from lanewright.rules.demand import collection_needs
from lanewright.rules.masters import (
    items,
    get_locations,
    get_stock_rows,
    get_distinct_stock_pairs,
)
from lanewright.rules.offers import select_cheapest_source
from lanewright.settings import Settings
from lanewright.sources.tables import Tables
from lanewright.vocabulary import NEED_KEY, PLANT, ROUTE_KEY, TO_COLLECT

PICKUP_KEY = ["item", "source"]


def plant_stock(tables: Tables) -> DataFrame:
    """Return stock rows for the plants (``dest``) referenced by a fixed or postal-code rule."""
    rule_plants = tables.site_rules.where("kind IN ('FIXED', 'ZIP')").selectExpr(
        "plant AS dest"
    )
    return semi_join(get_stock_rows(tables, "dest"), rule_plants, ["dest"], hot=True)


def fixed_routes(tables: Tables, settings: Settings) -> DataFrame:
    """Build routes to the fixed plants that planners assigned to each customer.

    A single positive demand row qualifies. Plants that already receive the item from any source
    get no additional routes for it.
    """
    fixed_lanes = tables.site_rules.where("kind = 'FIXED'").selectExpr(
        "loc AS source", "plant AS dest"
    )
    known_locations = tables.loc_master.selectExpr("loc AS dest")
    routes = triangle_join(
        tables.view(collection_needs).where("ordered").select(*PICKUP_KEY),
        fixed_lanes.distinct().join(known_locations, "dest", "left_semi"),
        tables.view(plant_stock),
        key=["source"],
        left_end=["item"],
        right_end=["dest"],
        wide=has_hot_key(fixed_lanes, ["source"]),
        once=True,
    )
    return anti_join(routes, hint_sort_merge(tables.sourcing), NEED_KEY, hot=True)


def unmatched_routes(tables: Tables, settings: Settings) -> DataFrame:
    """Select the cheapest unrouted customer for each plant and item that it stocks.

    Selection is per plant, so a customer may get several plants or none. Postal codes are matched
    as stored, without padding.
    """
    postal_codes = tables.loc_master.selectExpr(
        "loc AS source", "postalcode AS source_pc"
    )
    pickups = tables.view(collection_needs).where("ordered").select(*PICKUP_KEY)
    customers = anti_join(pickups, hint_sort_merge(tables.sourcing), PICKUP_KEY).join(
        postal_codes, "source"
    )
    plants = (
        get_distinct_stock_pairs(tables, "dest")
        .join(items(tables, TO_COLLECT), "item", "left_semi")
        .join(
            get_locations(tables, PLANT).selectExpr(
                "loc AS dest", "postalcode AS dest_pc"
            ),
            "dest",
        )
    )
    # Any number of customers is fine as long as each one joins to only a few plants.
    has_high_fan_out = has_hot_key(plants, ["item"])
    lanes = aggregate_country_lanes(tables.lane_rates)
    return select_cheapest_source(
        plants, customers, lanes, settings.stand_in_cost, wide=has_high_fan_out
    )


def zip_routes(tables: Tables, settings: Settings) -> DataFrame:
    """Build routes to the postal code's default plants for unrouted, positive net demand."""
    pickups = tables.view(collection_needs).where("net > 0")
    unrouted_pickups = anti_join(pickups, hint_sort_merge(tables.sourcing), PICKUP_KEY)
    return join_default_plants(
        tables, unrouted_pickups.select(*PICKUP_KEY, "source_pc")
    ).select(*ROUTE_KEY)


def get_default_plants(tables: Tables) -> DataFrame:
    """Return the distinct default plants (``dest``) per padded postal code (``source_pc``)."""
    zip_rules = tables.site_rules.where("kind = 'ZIP'")
    return zip_rules.select(
        padded("postalcode").alias("source_pc"), col("plant").alias("dest")
    ).distinct()


def has_crowded_postal_code(tables: Tables) -> bool:
    """Check whether any postal code has too many default plants to join directly to its pickups."""
    return has_hot_key(get_default_plants(tables), ["source_pc"])


def join_default_plants(tables: Tables, pickups: DataFrame) -> DataFrame:
    """Join each pickup to every default plant for its postal code that stocks the item."""
    return triangle_join(
        pickups,
        get_default_plants(tables),
        tables.view(plant_stock),
        key=["source_pc"],
        left_end=["item"],
        right_end=["dest"],
        wide=tables.view(has_crowded_postal_code),
        once=True,
    )
