"""Volume reports: sourcing network size and volumes by site and lane."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    desc,
    expr,
    grouping_id,
    isnotnull,
    least,
    lit,
    when,
)

from lanewright.functions.codes import padded
from lanewright.functions.measures import TOTAL_TYPE, total, week_of
from lanewright.operators.joins import lookup_join, hint_sort_merge, union_all
from lanewright.operators.ranking import running_totals
from lanewright.rules.demand import get_orders
from lanewright.rules.masters import get_locations, get_item_materials
from lanewright.rules.routing import (
    DEMAND_KEY,
    select_preferred_sites,
    key_routes_by_demand,
)
from lanewright.session import apply_compression_factor
from lanewright.sources.scratch import materialize
from lanewright.sources.tables import Inputs, Tables
from lanewright.vocabulary import (
    COLLECTION,
    CUSTOMER,
    ISSUE,
    LABELLED_ROUTE_KEY,
    LANE_KEY,
    UNKNOWN,
)

# A lane gets the first class whose threshold exceeds the percentage of total volume that
# higher-ranked lanes carry.
VOLUME_CLASSES = {"A": 80, "B": 95, "C": 100}


def sourcing_network_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count routes, lanes and items by rule label, area and material, with subtotals."""
    tables = Tables.open(spark, inputs)
    dimensions = ["sourcing", "area", "material"]
    routes = materialize(
        tables.sourcing.groupBy(*LABELLED_ROUTE_KEY)
        .count()
        .join(
            tables.loc_master.selectExpr("loc AS dest", "u_area AS area"),
            "dest",
            "left",
        )
        .join(get_item_materials(tables), "item", "left")
        .fillna(UNKNOWN, ["area", "material"])
    )
    level = (len(dimensions) - bit_count(grouping_id())).alias("level")

    # Aggregate separately: combining distinct counts would expand the rows once per count.
    def build_rollup(*agg_exprs: str) -> DataFrame:
        return routes.rollup(*dimensions).agg(level, *map(expr, agg_exprs))

    partial_aggs = [
        build_rollup(
            "sum(count) AS sourcing_rows",
            "count(*) * (1 - grouping(sourcing)) AS routes",
        ),
        # Only the grand total could double-count a route that has multiple labels.
        routes.selectExpr("0 AS level", "count(DISTINCT item, dest, source) AS routes"),
        build_rollup("count(DISTINCT source, dest) AS lanes"),
        build_rollup("count(DISTINCT item) AS item_count"),
    ]
    measures = ["sourcing_rows", "routes", "lanes", "item_count"]
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in measures]
    return union_all(partial_aggs).groupBy("level", *dimensions).agg(*sum_exprs)


def plant_weekly_load(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute weekly issues and collections per site, splitting demand evenly across its routes."""
    tables = Tables.open(spark, inputs)
    sites = materialize(
        key_routes_by_demand(tables.sourcing).select(*DEMAND_KEY, "site").distinct()
    )
    site_counts = sites.groupBy(*DEMAND_KEY).agg(count(lit(1)).alias("ways"))
    site_demand = lookup_join(
        lookup_join(sites, site_counts, DEMAND_KEY),
        _aggregate_weekly_orders(tables),
        DEMAND_KEY,
    )
    allocated_qty = col("qty").cast("double") / col("ways")
    return site_demand.groupBy("site", "week").agg(
        F.sum(when(_is_issue(), allocated_qty).otherwise(0.0)).alias("issued"),
        F.sum(when(~_is_issue(), allocated_qty).otherwise(0.0)).alias("collected"),
    )


def customer_pool_balance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the weekly running balance of units per customer and material."""
    tables = Tables.open(spark, inputs)
    movements = (
        tables.sku_demand.where(
            col("category").isin(ISSUE, COLLECTION) & isnotnull("qty")
        )
        .drop("loaded_at")
        .distinct()
        .join(get_locations(tables, CUSTOMER), "loc", "left_semi")
        .join(get_item_materials(tables), "item")
    )
    cumulative_window = Window.partitionBy("loc", "material").orderBy("week")
    return (
        movements.groupBy("loc", "material", week_of("eff").alias("week"))
        .agg(
            total("qty", _is_issue()).alias("issued"),
            total("qty", ~_is_issue()).alias("collected"),
        )
        .withColumn(
            "balance",
            F.sum(expr("issued - collected")).over(cumulative_window).cast(TOTAL_TYPE),
        )
    )


def lane_volume_classes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank lanes by volume and assign ABC classes for freight tenders."""
    tables = Tables.open(spark, inputs)
    demand = (
        get_orders(tables, ISSUE, COLLECTION)
        .groupBy(*DEMAND_KEY)
        .agg(F.sum("qty").alias("qty"))
    )
    loc, site = col("loc"), col("site")
    lane_volumes = materialize(
        demand.join(select_preferred_sites(tables.sourcing), DEMAND_KEY)
        .groupBy(
            when(_is_issue(), site).otherwise(loc).alias("source"),
            when(_is_issue(), loc).otherwise(site).alias("dest"),
        )
        .agg(total("qty").alias("qty"))
    )
    ranked_lanes = running_totals(
        lane_volumes,
        [],
        [desc("qty"), *LANE_KEY],
        position=lit(1),
        cumulative_qty=col("qty"),
    )
    scaled_preceding_qty = 100 * (col("cumulative_qty") - col("qty"))
    class_exprs = [
        when(scaled_preceding_qty < threshold_pct * col("overall"), name)
        for name, threshold_pct in VOLUME_CLASSES.items()
    ]
    return ranked_lanes.withColumn(
        "overall", lane_volumes.agg(total("qty")).scalar()
    ).select(
        *LANE_KEY,
        "qty",
        "position",
        col("cumulative_qty").cast(TOTAL_TYPE),
        coalesce(*class_exprs).alias("volume_class"),
    )


def backhaul_lanes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find weeks in which a site both delivers to and collects from the same postal code.

    ``matched_qty`` is the volume that could be backhauled on trucks otherwise returning empty.
    """
    apply_compression_factor(spark)
    tables = Tables.open(spark, inputs)
    postal_codes = tables.loc_master.select(
        "loc", padded("postalcode").alias("postalcode")
    ).dropna()
    sites = select_preferred_sites(tables.sourcing).join(
        hint_sort_merge(postal_codes), "loc"
    )
    return (
        lookup_join(
            get_orders(tables, ISSUE, COLLECTION), hint_sort_merge(sites), DEMAND_KEY
        )
        .groupBy("site", "postalcode", week_of("eff").alias("week"))
        .agg(
            total("qty", _is_issue()).alias("outbound_qty"),
            total("qty", ~_is_issue()).alias("return_qty"),
        )
        .withColumn("matched_qty", least("outbound_qty", "return_qty"))
        .where("matched_qty > 0")
    )


def _aggregate_weekly_orders(tables: Tables) -> DataFrame:
    by_week = get_orders(tables, ISSUE, COLLECTION).groupBy(
        *DEMAND_KEY, week_of("eff").alias("week")
    )
    return by_week.agg(F.sum("qty").alias("qty"))


def _is_issue() -> Column:
    return col("category") == ISSUE
