"""Freight spend on issues, and what-if analyses for alternative plants and limits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    trunc,
)

from lanewright.functions.measures import price_or_default, total
from lanewright.operators.joins import lookup_join, semi_join, union_all
from lanewright.operators.ranking import first_row_per_group, top_n_per_group
from lanewright.operators.shortlist import shortlist_sources
from lanewright.rates.lanes import get_max_quoted_costs, with_padded_codes
from lanewright.rules import limits
from lanewright.rules.demand import forecast_needs, aggregate_issue_volumes, get_orders
from lanewright.rules.masters import with_postal_codes
from lanewright.rules.offers import (
    has_widely_made_item,
    join_reachable_origins,
    get_producing_plants,
    get_priced_lanes,
    producers,
)
from lanewright.rules.routing import select_preferred_sites
from lanewright.settings import DEFAULT_SETTINGS, Settings
from lanewright.sources.scratch import materialize
from lanewright.sources.tables import Inputs, Tables
from lanewright.vocabulary import ISSUE, NEED_KEY, POSTAL_LANE_KEY, ROUTE_KEY, UNKNOWN

COMMON_DISTANCE_LIMITS = (100, 200, 400, 800, 1600)


def freight_spend_as_of(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Price each issue at the rate in effect on its due date, and sum spend by site and month."""
    tables = Tables.open(spark, inputs)
    routes = select_preferred_sites(tables.sourcing).where(col("category") == ISSUE)
    routes = routes.selectExpr("item", "loc AS dest", "site AS source")
    shipments = (
        get_orders(tables, ISSUE)
        .withColumnRenamed("loc", "dest")
        .join(with_postal_codes(tables, routes, pad=True, how="left"), NEED_KEY)
        .groupBy("source", *POSTAL_LANE_KEY, "eff")
        .agg(F.sum("qty").alias("qty"))
    )
    quotes = with_padded_codes(
        tables.lane_rates.where("cost_pallet > 0").dropna(subset=POSTAL_LANE_KEY)
    )
    prices = quotes.groupBy(*POSTAL_LANE_KEY, "eff").agg(
        max_by("cost_pallet", "rate_id").alias("quote")
    )
    # For each day, a lane's window partition has at most one row per site plus one price row.
    as_of_window = Window.partitionBy(*POSTAL_LANE_KEY).orderBy("eff")
    return (
        union_all([shipments, prices])
        .withColumn("cost_pallet", last("quote", ignorenulls=True).over(as_of_window))
        .where("qty IS NOT NULL")
        .groupBy("source", trunc("eff", "month").alias("month"))
        .agg(
            total("qty").alias("qty"),
            total("qty", isnull("cost_pallet")).alias("unpriced_qty"),
            _freight_cost(F.sum(expr("qty * cost_pallet")), settings).alias("spend"),
        )
    )


def plant_outage_impact(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each site, report the unsourced demand and extra freight cost its closure would cause."""
    tables = Tables.open(spark, inputs)
    routes = with_postal_codes(
        tables, tables.sourcing.select(*ROUTE_KEY).distinct(), pad=True, how="left"
    )
    priced_routes = lookup_join(
        routes, get_max_quoted_costs(tables.lane_rates), POSTAL_LANE_KEY, "left"
    ).select(*ROUTE_KEY, price_or_default("cost", settings.stand_in_cost).alias("cost"))
    impact_by_need = (
        top_n_per_group(priced_routes, NEED_KEY, ["cost", "source"], 2, "choice")
        .groupBy(*NEED_KEY)
        .agg(
            min_by("source", "choice").alias("source"),
            (F.max("choice") == 1).alias("stranded"),
            (F.max("cost") - F.min("cost")).alias("surcharge"),
        )
    )
    return (
        impact_by_need.join(aggregate_issue_volumes(tables), NEED_KEY)
        .groupBy("source")
        .agg(
            count(lit(1)).alias("pairs"),
            total("qty").alias("qty"),
            count_if("stranded").alias("stranded_pairs"),
            total("qty", col("stranded")).alias("stranded_qty"),
            _freight_cost(F.sum(expr("qty * surcharge")), settings).alias("extra_cost"),
        )
    )


def resourcing_savings(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find demand that a permitted plant could serve more cheaply than any existing source."""
    tables = Tables.open(spark, inputs)
    costs = get_max_quoted_costs(tables.lane_rates.where("cost_pallet > 0"))
    required_sources = tables.source_limits.where(
        "mandatory_loc IS NOT NULL OR exclusive_loc IS NOT NULL"
    )
    forbidden = limits.forbidden(tables).distinct()

    routes = with_postal_codes(
        tables, tables.sourcing.select(*ROUTE_KEY), pad=True, how="inner"
    )
    current_routes = (
        first_row_per_group(
            lookup_join(routes, costs, POSTAL_LANE_KEY), NEED_KEY, ["cost", "source"]
        )
        .selectExpr(
            *NEED_KEY, "dest_pc", "source AS current_source", "cost AS current_cost"
        )
        .join(
            required_sources.selectExpr("item", "loc AS dest").distinct(),
            NEED_KEY,
            "left_anti",
        )
        .join(aggregate_issue_volumes(tables), NEED_KEY)
        .join(
            forbidden.groupBy(*NEED_KEY).agg(count(lit(1)).alias("barred")),
            NEED_KEY,
            "left",
        )
    )
    candidates = shortlist_sources(
        current_routes,
        get_producing_plants(tables),
        costs,
        key=["item"],
        wanted=expr("nvl(barred, 0) + 1"),
        wide=has_widely_made_item(tables),
    )
    cheaper_routes = (
        lookup_join(candidates, costs, POSTAL_LANE_KEY)
        .where("cost < current_cost")
        .join(forbidden, ROUTE_KEY, "left_anti")
    )
    return first_row_per_group(cheaper_routes, NEED_KEY, ["cost", "source"]).select(
        *NEED_KEY,
        "qty",
        "current_source",
        "current_cost",
        col("source").alias("best_source"),
        col("cost").alias("best_cost"),
        _freight_cost(expr("qty * (current_cost - cost)"), settings).alias("saving"),
    )


def distance_limit_sweep(
    spark: SparkSession,
    inputs: Inputs,
    settings: Settings = DEFAULT_SETTINGS,
    distances: Sequence[int] = COMMON_DISTANCE_LIMITS,
) -> DataFrame:
    """Compare coverage and freight cost per material under several common distance limits."""
    tables = Tables.open(spark, inputs)
    group_cols = ["item", "dest_pc", "material"]
    needs = forecast_needs(tables).withColumn(
        "material", coalesce("matcode", lit(UNKNOWN))
    )
    needs = needs.groupBy(*group_cols).count()
    needs = materialize(semi_join(needs, producers(tables), ["item"], hot=True))

    def build_limit_exprs(template: str) -> list[Column]:
        return [expr(template.format(limit=limit)) for limit in sorted(set(distances))]

    # Keep separate columns per limit until the final unpivot to avoid multiplying the row count.
    lanes = (
        get_priced_lanes(tables, settings)
        .groupBy(*POSTAL_LANE_KEY)
        .agg(
            *build_limit_exprs(
                "min(if(distance < {limit}, cost, NULL)) AS cost_{limit}"
            )
        )
    )
    coverage = (
        join_reachable_origins(tables, needs, lanes)
        .groupBy(*group_cols, "count")
        .agg(
            *build_limit_exprs("min(cost_{limit}) AS best_{limit}"),
            *build_limit_exprs(
                "sum(if(cost_{limit} IS NULL, 0, plants)) AS plants_{limit}"
            ),
        )
    )
    metrics = build_limit_exprs("""struct(
        {limit} AS max_distance,
        sum(asking) AS pairs,
        sum(if(plants_{limit} > 0, count, 0)) AS covered_pairs,
        sum(if(plants_{limit} > 1, count, 0)) AS multi_source_pairs,
        CAST(nvl(sum(best_{limit} * count), 0) AS decimal(20,2)) AS best_cost_total
    )""")
    return (
        union_all([needs.selectExpr("material", "count AS asking"), coverage])
        .groupBy("material")
        .agg(array(*metrics).alias("figures"))
        .select("material", inline("figures"))
    )


def _freight_cost(units_times_price: Column, settings: Settings) -> Column:
    """Compute freight cost as units * price per load / units per load, treating null as 0."""
    return (
        coalesce(units_times_price.cast("double"), lit(0.0)) / settings.units_per_load
    )
