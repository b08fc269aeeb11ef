"""Reports that explain sourcing decisions and identify violations of planner-defined limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, when

from lanewright.concurrency import run_concurrently
from lanewright.operators.joins import with_match_flag, anti_join, hint_sort_merge
from lanewright.operators.ranking import with_row_number
from lanewright.plans.rebuild import compute_new_routes
from lanewright.rules import limits
from lanewright.rules.demand import forecast_needs, get_issue_forecasts, get_orders
from lanewright.rules.offers import build_offers, has_widely_made_item
from lanewright.rules.routing import DEMAND_KEY, key_routes_by_demand
from lanewright.session import apply_compression_factor
from lanewright.settings import DEFAULT_SETTINGS, Settings
from lanewright.sources.scratch import materialize
from lanewright.sources.tables import Inputs, Tables
from lanewright.vocabulary import (
    COLLECTION,
    CUSTOMER,
    ISSUE,
    NEED_KEY,
    READY,
    ROUTE_KEY,
    TO_COLLECT,
)


def unsourced_demand(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the demand that still has no route after the daily rules run, with the reason."""
    apply_compression_factor(spark)
    tables = Tables.open(spark, inputs)
    unrouted_demand, new_routes = run_concurrently(
        spark,
        lambda: materialize(_find_demand_without_existing_route(tables)),
        lambda: compute_new_routes(tables, settings),
    )
    return anti_join(
        unrouted_demand, hint_sort_merge(key_routes_by_demand(new_routes)), DEMAND_KEY
    )


def candidate_decisions(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explain why the distance rule adds or skips each candidate plant."""
    apply_compression_factor(spark)
    tables = Tables.open(spark, inputs)
    needs = with_match_flag(
        forecast_needs(tables), limits.mandatory(tables), NEED_KEY, "has_mandatory"
    )
    offers = build_offers(tables, needs, settings).selectExpr(
        *ROUTE_KEY,
        "has_mandatory",
        "has_lane",
        "u_max_src",
        "cost",
        "(distance < u_max_dist) IS TRUE AS in_reach",
    )
    sort_order = [desc("in_reach"), "cost", "source"]
    candidates = (
        with_row_number(
            offers,
            NEED_KEY,
            sort_order,
            "place",
            wide=tables.view(has_widely_made_item),
        )
        .groupBy(*ROUTE_KEY, "has_mandatory", "has_lane", "u_max_src")
        .agg(expr("min(place) FILTER (WHERE in_reach) AS best_rank"))
    )
    candidates = with_match_flag(
        candidates, limits.forbidden(tables), ROUTE_KEY, "is_forbidden"
    )
    outcome = """
        CASE WHEN has_mandatory THEN 'mandatory_source'
             WHEN NOT has_lane THEN 'no_lane'
             WHEN best_rank IS NULL THEN 'too_far'
             WHEN u_max_src IS NULL OR u_max_src <= best_rank THEN 'outranked'
             WHEN is_forbidden THEN 'forbidden'
             WHEN is_routed THEN 'already_sourced'
             ELSE 'added'
        END AS outcome
    """
    candidates = with_match_flag(candidates, tables.sourcing, ROUTE_KEY, "is_routed")
    return candidates.selectExpr(*ROUTE_KEY, "best_rank", outcome)


def limit_violations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find existing routes that violate a customer's forbidden, mandatory or exclusive limits."""
    tables = Tables.open(spark, inputs)
    routes = tables.sourcing.groupBy(*ROUTE_KEY).agg(
        count(lit(1)).alias("sourcing_rows")
    )
    checked_routes = limits.with_violations(tables, routes)
    return checked_routes.selectExpr(
        *ROUTE_KEY, "explode(violations) AS violation", "sourcing_rows"
    )


def limit_conflicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find item and customer pairs whose limits contradict each other or cannot be met."""
    tables = Tables.open(spark, inputs)
    required_routes = limits.get_limit_routes(tables).where("mandatory OR exclusive")
    return (
        with_match_flag(
            required_routes, limits.usable_required(tables), ROUTE_KEY, "usable"
        )
        .groupBy("item", col("dest").alias("loc"))
        .agg(
            count(lit(1)).alias("required_sources"),
            count_if("forbidden").alias("also_forbidden"),
            count_if(~col("usable")).alias("unusable"),
        )
        .where("required_sources > 1 OR also_forbidden > 0 OR unusable > 0")
    )


def _find_demand_without_existing_route(tables: Tables) -> DataFrame:
    """Return demand with no existing route, with the reason to report if the rules add none."""
    totals = (
        get_orders(tables, ISSUE, COLLECTION)
        .groupBy(*DEMAND_KEY)
        .agg(F.sum("qty").alias("qty"))
    )
    existing_routes = hint_sort_merge(key_routes_by_demand(tables.sourcing))
    demand = (
        anti_join(totals.dropna(subset=DEMAND_KEY), existing_routes, DEMAND_KEY)
        .join(tables.loc_master.select("loc", "loc_type"), "loc", "left")
        .join(tables.item_master.select("item", "u_stock"), "item", "left")
    )
    forecasts = get_issue_forecasts(tables).withColumnRenamed("dest", "loc")
    is_collection = col("category") == COLLECTION
    expected_stock = when(is_collection, TO_COLLECT).otherwise(READY)
    reason = (
        when(~col("loc_type").eqNullSafe(CUSTOMER), "not_customer")
        .when(~col("u_stock").eqNullSafe(expected_stock), "wrong_stock")
        .when(is_collection, "no_collection_plant")
        .when(~col("is_forecast"), "no_forecast_unit")
        .otherwise("no_producer")
    )
    demand = with_match_flag(
        demand, hint_sort_merge(forecasts), ["item", "loc"], "is_forecast"
    )
    return demand.select(*DEMAND_KEY, "qty", reason.alias("reason"))
