"""Reports on rule inputs: demand, producers, ranked offers, permits and transit times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, every, isnotnull, length, some, when

from lanewright.operators.joins import with_match_flag, triangle_join, union_all
from lanewright.operators.ranking import with_row_number
from lanewright.rules import limits
from lanewright.rules.demand import (
    forecast_needs,
    get_issue_forecasts,
    get_issue_needs,
    get_orders,
)
from lanewright.rules.lead_times import find_conflicting_reports
from lanewright.rules.masters import get_locations, get_distinct_stock_pairs
from lanewright.rules.offers import build_offers, has_widely_made_item, producers
from lanewright.rules.relocations import (
    TOKEN_KEY,
    offer_sort_order,
    match_permits,
    get_relocation_parties,
)
from lanewright.settings import DEFAULT_SETTINGS, Settings
from lanewright.sources.tables import Inputs, Tables
from lanewright.vocabulary import CUSTOMER, ISSUE, NEED_KEY, ROUTE_KEY


def issue_demand(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the item and customer pairs that need a source, with the limits that apply to them."""
    tables = Tables.open(spark, inputs)
    return with_match_flag(
        get_issue_needs(tables), limits.mandatory(tables), NEED_KEY, "has_mandatory"
    )


def producing_plants(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the plants that can supply each ready item, and whether they stock it."""
    tables = Tables.open(spark, inputs)
    stock_pairs = get_distinct_stock_pairs(tables, "source")
    return with_match_flag(
        producers(tables), stock_pairs, ["item", "source"], "has_sku"
    )


def forecast_unit_match(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile customers' issue forecasts with their demand; the cost rules need both."""
    tables = Tables.open(spark, inputs)
    forecasts = get_issue_forecasts(tables).selectExpr(
        "item", "dest AS loc", "u_dfu_grp"
    )
    is_order = isnotnull("qty")
    status = (
        when(every(is_order), "demand_only")
        .when(some(is_order), "both")
        .otherwise("forecast_only")
    )
    return (
        union_all([forecasts, get_orders(tables, ISSUE).select("item", "loc", "qty")])
        .where("item IS NOT NULL")
        .groupBy("item", "loc")
        .agg(
            status.alias("status"),
            F.max("u_dfu_grp").alias("u_dfu_grp"),
            F.sum("qty").alias("qty"),
        )
        .join(get_locations(tables, CUSTOMER), "loc", "left_semi")
        .select("item", "loc", "status", "u_dfu_grp", "qty")
    )


def issue_candidates(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all producing plants' offers per item and customer, before limits are applied."""
    tables = Tables.open(spark, inputs)
    offers = build_offers(
        tables, forecast_needs(tables).select(*NEED_KEY, "dest_pc"), settings
    )
    return with_row_number(
        offers.select(*ROUTE_KEY, "has_lane", "distance", "cost"),
        NEED_KEY,
        ["cost", "source", asc_nulls_last("distance")],
        "cost_rank",
        wide=tables.view(has_widely_made_item),
    )


def relocation_sites(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List which sites may send or receive each item under which permit.

    A ``loose`` permit matches the item only by its first character, most likely by accident.
    """
    return (
        match_permits(Tables.open(spark, inputs), settings)
        .groupBy("item", "loc", "res", "role", "postalcode")
        .agg(every(length("prefix") == 1).alias("loose"))
    )


def relocation_lanes_ranked(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank all permitted relocation offers, including those beyond the maximum source count."""
    sources, dests, lanes, has_high_fanout = get_relocation_parties(
        Tables.open(spark, inputs), settings
    )
    candidates = triangle_join(
        dests,
        sources,
        lanes,
        key=["item", *TOKEN_KEY],
        left_end=["dest_pc"],
        right_end=["source_pc"],
        wide=has_high_fanout,
    )
    offers = candidates.where("source <> dest").select(
        *ROUTE_KEY, "distance", "cost", "u_max_src"
    )
    return with_row_number(
        offers.distinct(),
        NEED_KEY,
        offer_sort_order(),
        "cost_rank",
        wide=has_high_fanout,
    ).selectExpr(
        *ROUTE_KEY,
        "distance",
        "cost AS cost_pallet",
        "cost_rank",
        "(cost_rank <= u_max_src) IS TRUE AS chosen",
    )


def transit_time_conflicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List routes with conflicting transit reports, where the latest determines the lead time."""
    return find_conflicting_reports(Tables.open(spark, inputs).transit_times)
