"""Mapping of routes to demand. Issues match a route's ``dest``, collections its ``source``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from lanewright.operators.ranking import first_row_per_group
from lanewright.vocabulary import COLLECTION, ISSUE

DEMAND_KEY = ["item", "loc", "category"]


def key_routes_by_demand(routes: DataFrame) -> DataFrame:
    """Unpivot each route into its two ``DEMAND_KEY`` rows, with the other endpoint as ``site``."""
    stack_expr = f"stack(2, {ISSUE}, dest, source, {COLLECTION}, source, dest) AS (category, loc, site)"
    return routes.selectExpr("*", stack_expr)


def select_preferred_sites(sourcing: DataFrame) -> DataFrame:
    """Select one ``site`` per ``DEMAND_KEY``, by lowest priority value, then lowest site code."""
    routes = key_routes_by_demand(sourcing.select("item", "dest", "source", "priority"))
    sort_order = [asc_nulls_last("priority"), "site"]
    return first_row_per_group(routes, DEMAND_KEY, sort_order).select(
        *DEMAND_KEY, "site"
    )
