"""Records that routes and their lanes require in the seven dependent tables.

Each rule returns the keys and computed values of the missing records. The tables have about one
record per route, so deduplicating them before a join would only add a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, lit

from lanewright.functions.codes import cost_key, lane_name_to_cost_key, lane_name
from lanewright.functions.measures import TIER_VALUE_TYPE, unit_price
from lanewright.operators.joins import (
    lookup_join,
    anti_join,
    semi_join,
    hint_sort_merge,
    union_all,
)
from lanewright.rules.masters import with_postal_codes
from lanewright.settings import Settings
from lanewright.sources.tables import Tables
from lanewright.vocabulary import LABELLED_ROUTE_KEY, LANE_KEY, POSTAL_LANE_KEY

# Dependent tables by grain: one record per sourcing row, or one per lane.
ROUTE_TARGETS = ("sourcingdraw", "sourcingyield", "sourcingrequirement")
LANE_TARGETS = ("res", "cost", "costtier", "rescost")


def missing_draws(tables: Tables, settings: Settings) -> DataFrame:
    """Return a draw for each sourcing row whose labelled route has none, keeping duplicates."""
    return _find_routes_missing_from(tables, "sourcingdraw")


def missing_yields(tables: Tables, settings: Settings) -> DataFrame:
    """Return a yield for each sourcing row whose labelled route has none, keeping duplicates."""
    return _find_routes_missing_from(tables, "sourcingyield")


def missing_requirements(tables: Tables, settings: Settings) -> DataFrame:
    """Return a lane resource requirement for each sourcing row whose labelled route has none."""
    return _find_routes_missing_from(tables, "sourcingrequirement").withColumn(
        "res", lane_name()
    )


def missing_resources(tables: Tables, settings: Settings) -> DataFrame:
    """Return a transport resource at the destination of each lane whose name is not in ``res``."""
    lanes = _with_join_key(tables.view(lanes_in_use), "res", lane_name())
    return anti_join(
        lanes.withColumnRenamed("dest", "loc"), hint_sort_merge(tables.res), ["res"]
    )


def missing_costs(tables: Tables, settings: Settings) -> DataFrame:
    """Return a cost record for each lane that has none."""
    cost_keys = tables.view(lanes_in_use).select(cost_key().alias("cost")).distinct()
    return anti_join(cost_keys, hint_sort_merge(tables.cost), ["cost"])


def missing_tiers(tables: Tables, settings: Settings) -> DataFrame:
    """Return a priced tier per lane with a cost record but no tier. Tiers are never repriced."""
    lanes = _with_join_key(tables.view(lanes_in_use), "cost", cost_key())
    lanes_with_cost = semi_join(lanes, hint_sort_merge(tables.cost), ["cost"])
    return compute_tier_values(
        tables,
        anti_join(lanes_with_cost, hint_sort_merge(tables.costtier), ["cost"]),
        settings,
    )


def missing_resource_costs(tables: Tables, settings: Settings) -> DataFrame:
    """Return a resource-to-cost link for each lane that has a tier but no link."""
    resource_names = (
        tables.view(lanes_in_use).select(lane_name().alias("res")).distinct()
    )
    links = _with_join_key(resource_names, "localcost", lane_name_to_cost_key("res"))
    tiers = tables.costtier.withColumnRenamed("cost", "localcost")
    join_key = ["localcost"]
    links_with_tier = semi_join(links, hint_sort_merge(tiers), join_key)
    return anti_join(links_with_tier, hint_sort_merge(tables.rescost), join_key)


def record_gaps(tables: Tables) -> DataFrame:
    """Return the labelled route of each sourcing row that is missing a dependent record.

    Each table in ``ROUTE_TARGETS`` gets a boolean column that is true if its record is missing.
    The routes are shuffled only once.
    """
    target_records = [
        tables[name].selectExpr(*LABELLED_ROUTE_KEY, f"'{name}' AS t")
        for name in ROUTE_TARGETS
    ]
    missing_flags = [every(col("t") != name).alias(name) for name in ROUTE_TARGETS]
    flags_by_route = (
        union_all(target_records).groupBy(*LABELLED_ROUTE_KEY).agg(*missing_flags)
    )
    return (
        lookup_join(
            tables.sourcing.select(*LABELLED_ROUTE_KEY),
            hint_sort_merge(flags_by_route),
            LABELLED_ROUTE_KEY,
            "left",
        )
        .fillna(True, ROUTE_TARGETS)
        .where(" OR ".join(ROUTE_TARGETS))
    )


def lanes_in_use(tables: Tables) -> DataFrame:
    """Return the distinct ``source`` and ``dest`` pairs used by at least one route."""
    return tables.sourcing.select(*LANE_KEY).distinct()


def compute_tier_values(
    tables: Tables, lanes: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the per-unit ``value`` by ``cost`` key for lanes whose endpoints are both known.

    Uses the highest quote between the unpadded postal codes. Lanes without quotes get the default
    value. So do quotes with a null price, which can therefore override lower actual prices.
    """
    default_value = lit(settings.default_tier_value).cast(TIER_VALUE_TYPE)
    unit_value = coalesce(
        unit_price(col("cost_pallet"), settings.units_per_load), default_value
    )
    max_quotes = tables.lane_rates.groupBy(*POSTAL_LANE_KEY).agg(
        F.max(unit_value).alias("value")
    )
    postal_lanes = with_postal_codes(
        tables, lanes.select(*LANE_KEY), pad=False, how="inner"
    )
    return (
        lookup_join(postal_lanes, max_quotes, POSTAL_LANE_KEY, "left")
        .groupBy(cost_key().alias("cost"))
        .agg(F.max(coalesce("value", default_value)).alias("value"))
    )


def _with_join_key(lanes: DataFrame, key_name: str, key_expr: Column) -> DataFrame:
    """Repartition distinct lanes by a long join key, adding its column only after the shuffle."""
    return lanes.repartition(key_expr).withColumn(key_name, key_expr)


def _find_routes_missing_from(tables: Tables, target_table: str) -> DataFrame:
    if tables.shares(record_gaps):
        return (
            tables.view(record_gaps)
            .where(col(target_table))
            .select(*LABELLED_ROUTE_KEY)
        )
    routes = tables.sourcing.select(*LABELLED_ROUTE_KEY)
    return routes.join(
        hint_sort_merge(tables[target_table]), LABELLED_ROUTE_KEY, "left_anti"
    )
