"""Planner-defined limits on a customer's sources, each kind as ``item``, ``dest``, ``source``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, some

from lanewright.operators.joins import lookup_join, union_all
from lanewright.rules.masters import get_locations, get_stock_rows
from lanewright.sources.tables import Tables
from lanewright.vocabulary import BINDING, NEED_KEY, PLANT, ROUTE_KEY, SERVICE_SITE


def mandatory(tables: Tables) -> DataFrame:
    """Return sources that must supply the item to the customer."""
    return _select_limit_routes(tables.source_limits, "mandatory_loc")


def exclusive(tables: Tables) -> DataFrame:
    """Return sources with a binding, exclusive right to supply the item to the customer."""
    return _select_limit_routes(
        tables.source_limits.where(col("de") == BINDING), "exclusive_loc"
    )


def forbidden(tables: Tables) -> DataFrame:
    """Return sources that must not supply the item to the customer."""
    return _select_limit_routes(tables.source_limits, "forbidden_loc")


def usable_required(tables: Tables) -> DataFrame:
    """Return the distinct usable routes from mandatory plants and exclusive service sites.

    The item must be stocked at both the source and the customer.
    """
    required_routes = (
        mandatory(tables)
        .withColumn("loc_type", lit(PLANT))
        .unionByName(exclusive(tables).withColumn("loc_type", lit(SERVICE_SITE)))
    )
    sites = get_locations(tables, PLANT, SERVICE_SITE).selectExpr(
        "loc AS source", "loc_type"
    )
    routes = (
        required_routes.join(sites, ["source", "loc_type"])
        .select(*ROUTE_KEY)
        .distinct()
    )
    routes = routes.join(
        get_stock_rows(tables, "source"), ["item", "source"], "left_semi"
    )
    return routes.join(get_stock_rows(tables, "dest"), NEED_KEY, "left_semi")


def get_limit_routes(tables: Tables) -> DataFrame:
    """Return one row per route referenced by a limit, with a flag for each kind of limit."""
    getters = {"mandatory": mandatory, "exclusive": exclusive, "forbidden": forbidden}
    limit_routes = union_all(
        [
            getter(tables).withColumn("kind", lit(kind))
            for kind, getter in getters.items()
        ]
    )
    return limit_routes.groupBy(*ROUTE_KEY).agg(
        *(some(col("kind") == kind).alias(kind) for kind in getters)
    )


def with_violations(tables: Tables, routes: DataFrame) -> DataFrame:
    """Keep routes whose item and customer have limits, and add a ``violations`` array."""
    limit_routes = get_limit_routes(tables)
    flags_by_need = limit_routes.groupBy(*NEED_KEY).agg(
        some("mandatory").alias("has_mandatory"),
        some("exclusive").alias("has_exclusive"),
    )
    violations_expr = """
        array_compact(array(
            if(forbidden, 'forbidden', NULL),
            if(has_mandatory AND mandatory IS NOT TRUE, 'not_mandatory', NULL),
            if(has_exclusive AND exclusive IS NOT TRUE, 'not_exclusive', NULL)
        )) AS violations
    """
    constrained_routes = lookup_join(
        routes.join(limit_routes, ROUTE_KEY, "left"), flags_by_need, NEED_KEY
    )
    return constrained_routes.selectExpr(*routes.columns, violations_expr)


def _select_limit_routes(limits: DataFrame, source_col: str) -> DataFrame:
    return limits.selectExpr("item", "loc AS dest", f"{source_col} AS source").dropna()
