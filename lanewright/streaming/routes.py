"""Streaming jobs that update routes between daily runs as demand and transit reports arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanewright.concurrency import JobPool
from lanewright.functions.codes import padded
from lanewright.operators.joins import filter_by_keys, anti_join
from lanewright.plans import steps
from lanewright.plans.run import apply_step, open_plan
from lanewright.rates.lanes import issue_lanes
from lanewright.rules.collections import PICKUP_KEY, join_default_plants
from lanewright.rules.demand import filter_collectable
from lanewright.rules.lead_times import REPORT_TABLE, get_latest_reports
from lanewright.rules.offers import producers
from lanewright.settings import DEFAULT_SETTINGS, Settings
from lanewright.sources.scratch import materialize
from lanewright.sources.store import StagedChange, TableStore
from lanewright.sources.tables import Inputs, Tables
from lanewright.streaming.feeds import (
    DEFAULT_FEED,
    FileFeed,
    materialize_batch,
    filter_to_batch_keys,
)
from lanewright.vocabulary import COLLECTION, ISSUE, LABELLED_ROUTE_KEY, ROUTE_KEY

JOURNAL_TABLE = "routes_for_new_demand"
ZIP_ROUTE_TABLE = "zip_collection_routes"


def stream_lead_time_upsert(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    feed: FileFeed = DEFAULT_FEED,
) -> DataFrame:
    """Apply transit reports to the stored routes; an older report never overwrites a newer one.

    This includes reports applied by the daily job. Returns the current report for each route.
    """
    tables, store = open_plan(spark, inputs, output)
    report_stream = feed.open(tables, "transit_times")
    store.start_with(sourcing=tables.sourcing)

    def stage_lead_times(batch_df: DataFrame) -> list[StagedChange]:
        reports_df = materialize_batch(batch_df, spark)
        route_keys_df = reports_df.select(*ROUTE_KEY)
        batch_tables = filter_to_batch_keys(
            tables.replacing(transit_times=reports_df), store, sourcing=route_keys_df
        )
        applied_reports = steps.read_applied_reports(batch_tables, store, route_keys_df)
        updates_df = steps.LEAD_TIMES.rows(
            steps.with_applied_reports(applied_reports, batch_tables), DEFAULT_SETTINGS
        )
        result = steps.write_lead_times(
            materialize(updates_df), applied_reports, batch_tables, store
        )
        return [result.change, *result.also]

    report_stream.drain(
        get_latest_reports(report_stream.rows), store, "lead_times", stage_lead_times
    )
    return store.read(REPORT_TABLE)


def stream_new_demand_sourcing(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    feed: FileFeed = DEFAULT_FEED,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Source a customer's first order of an item using the max-distance and fallback cost rules.

    Exclusive and mandatory sources are applied first. The stored routes are the only state needed,
    since they stop the rules from firing again for later orders. Returns the routes added.
    """
    tables, store = open_plan(spark, inputs, output)
    demand_stream = feed.open(tables, "sku_demand")
    with JobPool(spark) as pool:
        tables = tables.sharing(pool, steps.SUPPLY_VIEWS)
        apply_step(steps.EXCLUSIVE, tables, store, settings)

        def stage_new_routes(batch_df: DataFrame) -> list[StagedChange]:
            orders_df = materialize_batch(batch_df.distinct(), spark)
            batch_tables = _filter_tables_for_orders(tables, store, orders_df)
            max_distance_change = steps.write_step(
                steps.MAX_DISTANCE, batch_tables, store, settings
            ).change
            batch_tables = steps.with_pending_changes(
                batch_tables, store, [max_distance_change]
            )
            fallback_change = steps.write_step(
                steps.FALLBACK, batch_tables, store, settings
            ).change
            added_df = store.preview([max_distance_change, fallback_change]).select(
                *LABELLED_ROUTE_KEY
            )
            return [
                max_distance_change,
                fallback_change,
                store.append(JOURNAL_TABLE, added_df),
            ]

        issues_df = demand_stream.rows.where(f"category = {ISSUE} AND qty > 0")
        # The rules only check whether an (item, loc) pair has demand, so the quantity is irrelevant.
        demand_df = issues_df.selectExpr("item", "loc", "category", "1 AS qty")
        demand_stream.drain(demand_df, store, "new_demand_sourcing", stage_new_routes)
    return store.read(JOURNAL_TABLE)


def stream_zip_collections(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    feed: FileFeed = DEFAULT_FEED,
) -> DataFrame:
    """Keep postal-code collection routes in sync with the running totals of collection demand.

    A route is deleted when corrections bring its total to zero, and reinserted if it rises again.
    """
    tables = Tables.open(spark, inputs)
    store = TableStore(spark, output)

    def stage_collection_routes(batch_df: DataFrame) -> list[StagedChange]:
        totals_df = materialize_batch(batch_df, spark)
        batch_tables = _filter_tables_for_pickups(tables, totals_df)
        collectable_df = filter_collectable(batch_tables, totals_df.where("qty > 0"))
        unrouted_df = anti_join(collectable_df, batch_tables.sourcing, PICKUP_KEY)
        routes_df = join_default_plants(batch_tables, unrouted_df).select(
            *ROUTE_KEY, "qty"
        )
        cancelled_df = totals_df.where("qty <= 0").withColumnRenamed("loc", "source")
        return [
            store.merge(ZIP_ROUTE_TABLE, routes_df, PICKUP_KEY, delete=cancelled_df)
        ]

    demand_stream = feed.open(tables, "sku_demand")
    collections_df = demand_stream.rows.where(col("category") == COLLECTION)
    running_totals_df = collections_df.groupBy("item", "loc").agg(
        F.sum("qty").alias("qty")
    )
    demand_stream.drain(
        running_totals_df, store, "zip_collections", stage_collection_routes
    )
    return store.read(ZIP_ROUTE_TABLE)


def _get_batch_customers(tables: Tables, batch_df: DataFrame) -> DataFrame:
    return materialize(
        filter_by_keys(tables.loc_master.drop("descr"), batch_df.select("loc"))
    )


def _filter_tables_for_orders(
    tables: Tables, store: TableStore, orders_df: DataFrame
) -> Tables:
    """Filter the cost rules' inputs to the items and customers in ``orders_df``."""
    item_locs_df = orders_df.select("item", "loc")
    items_df = orders_df.select("item")
    customers_df = _get_batch_customers(tables, orders_df)
    postal_codes_df = customers_df.select(padded("postalcode").alias("dest_pc"))
    batch_tables = filter_to_batch_keys(
        tables.replacing(sku_demand=orders_df, loc_master=customers_df),
        store,
        sourcing=item_locs_df.toDF("item", "dest"),
        forecast_units=item_locs_df.toDF("dmdunit", "loc"),
        source_limits=item_locs_df,
        item_master=items_df,
    )
    batch_tables = batch_tables.knowing(
        producers, filter_by_keys(tables.view(producers), items_df)
    )
    return batch_tables.knowing(
        issue_lanes, filter_by_keys(tables.view(issue_lanes), postal_codes_df)
    )


def _filter_tables_for_pickups(tables: Tables, totals_df: DataFrame) -> Tables:
    """Filter the postal-code rule's inputs to the items and customers in ``totals_df``."""
    items_df = totals_df.select("item")
    customers_df = _get_batch_customers(tables, totals_df)
    postal_codes_df = customers_df.select(padded("postalcode").alias("code"))
    return tables.replacing(
        loc_master=customers_df,
        item_master=filter_by_keys(tables.item_master, items_df),
        sku=filter_by_keys(tables.sku, items_df),
        sourcing=filter_by_keys(
            tables.sourcing, totals_df.selectExpr("item", "loc AS source")
        ),
        site_rules=filter_by_keys(
            tables.site_rules.withColumn("code", padded("postalcode")), postal_codes_df
        ),
    )
