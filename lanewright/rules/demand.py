"""Aggregation of dated demand rows into the item-location pairs used by the sourcing rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, some

from lanewright.functions.codes import padded
from lanewright.rules.masters import items, get_locations
from lanewright.sources.tables import Tables
from lanewright.vocabulary import (
    COLLECTION,
    CUSTOMER,
    ISSUE,
    ISSUE_FORECAST_GROUPS,
    NEED_KEY,
    READY,
    TO_COLLECT,
)


def demand_pairs(tables: Tables) -> DataFrame:
    """Compute all demand measures that the rules need in a single scan of the demand table.

    Returns one row per ``item``, ``loc`` and ``category``. ``ordered`` is true if any quantity is
    positive. ``net`` is set only for collections and sums all rows, including corrections and
    duplicates.
    """
    return _aggregate_by_pair(_select_demand_measures(tables.sku_demand))


def update_demand_pairs(pairs: DataFrame, new_demand: DataFrame) -> DataFrame:
    """Incrementally update a ``demand_pairs`` result with new demand rows."""
    return _aggregate_by_pair(pairs.unionByName(_select_demand_measures(new_demand)))


def get_issue_needs(tables: Tables, *, with_qty: bool = False) -> DataFrame:
    """Return customers (``dest``) that order a ready item, with their postal code and limits.

    The total ``qty`` is optional because deduplicating the orders requires a full shuffle.
    """
    if with_qty:
        issue_demand = aggregate_issue_volumes(tables)
    else:
        pairs = tables.view(demand_pairs).where(f"category = {ISSUE} AND ordered")
        issue_demand = pairs.selectExpr("item", "loc AS dest")
    ready_items = items(tables, READY).selectExpr("item", "u_materialcode AS matcode")
    customers = get_locations(tables, CUSTOMER).select(
        col("loc").alias("dest"),
        "u_max_dist",
        "u_max_src",
        padded("postalcode").alias("dest_pc"),
    )
    needs = issue_demand.join(ready_items, "item").join(customers, "dest")
    return needs.select(
        *issue_demand.columns, "matcode", "u_max_dist", "u_max_src", "dest_pc"
    )


def get_issue_forecasts(tables: Tables) -> DataFrame:
    """Return the forecast units for issues as ``item``, ``dest`` and ``u_dfu_grp``."""
    issue_units = tables.forecast_units.where(
        col("dmdgroup").isin(*ISSUE_FORECAST_GROUPS)
    )
    return issue_units.selectExpr("dmdunit AS item", "loc AS dest", "u_dfu_grp")


def forecast_needs(tables: Tables, *, with_qty: bool = False) -> DataFrame:
    """Return issue needs that have a forecast. Only these are assigned a plant by freight cost."""
    forecast_keys = get_issue_forecasts(tables).select(*NEED_KEY).distinct()
    # Spark pushes the semi join down, so it runs before master data columns widen the rows.
    return get_issue_needs(tables, with_qty=with_qty).join(
        forecast_keys, NEED_KEY, "left_semi"
    )


def filter_collectable(tables: Tables, pairs: DataFrame) -> DataFrame:
    """Keep rows whose ``item`` is collectable and whose ``loc`` is a customer.

    Renames ``loc`` to ``source`` and adds its padded postal code as ``source_pc``.
    """
    customers = get_locations(tables, CUSTOMER).select(
        "loc", padded("postalcode").alias("source_pc")
    )
    return (
        pairs.join(items(tables, TO_COLLECT), "item", "left_semi")
        .join(customers, "loc")
        .withColumnRenamed("loc", "source")
    )


def collection_needs(tables: Tables) -> DataFrame:
    """Return collectable demand pairs with their ``ordered`` flag and ``net`` quantity."""
    pairs = tables.view(demand_pairs).where(f"category = {COLLECTION}")
    return filter_collectable(tables, pairs.drop("category"))


def get_orders(tables: Tables, *categories: int) -> DataFrame:
    """Return deduplicated demand rows with a positive quantity in the given categories."""
    is_order = col("category").isin(*categories) & (col("qty") > 0)
    return tables.sku_demand.where(is_order).drop("loaded_at").distinct()


def aggregate_issue_volumes(tables: Tables) -> DataFrame:
    """Sum the ``qty`` of issue orders by ``item`` and ``dest``."""
    by_need = get_orders(tables, ISSUE).groupBy("item", col("loc").alias("dest"))
    return by_need.agg(F.sum("qty").alias("qty"))


def _select_demand_measures(demand: DataFrame) -> DataFrame:
    net_expr = f"if(category = {COLLECTION}, qty, NULL) AS net"
    filtered_demand = demand.where(col("category").isin(ISSUE, COLLECTION))
    return filtered_demand.selectExpr(
        "item", "loc", "category", "qty > 0 AS ordered", net_expr
    )


def _aggregate_by_pair(measures: DataFrame) -> DataFrame:
    by_pair = measures.groupBy("item", "loc", "category")
    return by_pair.agg(some("ordered").alias("ordered"), F.sum("net").alias("net"))
