"""Streaming jobs that maintain lane costs and resources as quotes and routes arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lanewright.concurrency import JobPool
from lanewright.functions.codes import cost_key, lane_name, cost_key_to_lane_name
from lanewright.operators.joins import filter_by_keys, union_all
from lanewright.plans import steps
from lanewright.plans.run import open_plan
from lanewright.rates.lanes import aggregate_country_lanes, with_padded_codes
from lanewright.rules.dependents import LANE_TARGETS
from lanewright.rules.masters import with_postal_codes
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
from lanewright.vocabulary import COUNTRY_LANE_KEY, LANE_KEY, POSTAL_LANE_KEY

COST_TABLE = "lane_costs"
JOURNAL_TABLE = "lane_records_added"

_LANE_STEPS = (steps.RESOURCES, steps.COSTS, steps.TIERS, steps.RESOURCE_COSTS)


def stream_lane_costs(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    feed: FileFeed = DEFAULT_FEED,
) -> DataFrame:
    """Upsert each lane's planning distance and cost as freight quotes arrive."""
    tables = Tables.open(spark, inputs)
    store = TableStore(spark, output)
    rate_stream = feed.open(tables, "lane_rates")
    quotes_df = with_padded_codes(rate_stream.rows.dropna(subset=POSTAL_LANE_KEY))
    rate_stream.drain(
        aggregate_country_lanes(quotes_df, F.max("eff").alias("last_eff")),
        store,
        COST_TABLE,
        lambda batch_df: [store.merge(COST_TABLE, batch_df, COUNTRY_LANE_KEY)],
    )
    return store.read(COST_TABLE)


def stream_lane_resources(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    feed: FileFeed = DEFAULT_FEED,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Create a lane's resource, cost record, tier and resource cost when its first route arrives.

    The four tables are updated in one commit, and existing records are never reinserted. Returns
    the journal of records added for each lane.
    """
    tables, store = open_plan(spark, inputs, output)
    route_stream = feed.open(tables, "sourcing")
    store.start_with(**{target: tables[target] for target in LANE_TARGETS})

    def stage_lane_records(batch_df: DataFrame) -> list[StagedChange]:
        lanes_df = materialize_batch(batch_df.distinct(), spark)
        endpoints_df = lanes_df.selectExpr("explode(array(source, dest)) AS loc")
        locations_df = materialize(
            filter_by_keys(tables.loc_master, endpoints_df).select("loc", "postalcode")
        )
        lane_tables = tables.replacing(sourcing=lanes_df, loc_master=locations_df)
        postal_keys_df = with_postal_codes(
            lane_tables, lanes_df, pad=False, how="inner"
        ).select(*POSTAL_LANE_KEY)
        cost_keys_df = lanes_df.select(cost_key().alias("cost"))
        batch_tables = filter_to_batch_keys(
            lane_tables,
            store,
            res=lanes_df.select(lane_name().alias("res")),
            cost=cost_keys_df,
            costtier=cost_keys_df,
            rescost=cost_keys_df.toDF("localcost"),
            lane_rates=materialize(postal_keys_df),
        )
        with JobPool(spark) as pool:
            jobs = steps.write_steps(pool, _LANE_STEPS, batch_tables, store, settings)
            changes = [job.result().change for job in jobs]
        return [
            *changes,
            store.append(JOURNAL_TABLE, _build_journal(*(c.rows for c in changes))),
        ]

    route_stream.drain(
        route_stream.rows.select(*LANE_KEY), store, "lane_resources", stage_lane_records
    )
    return store.read(JOURNAL_TABLE)


def _build_journal(
    res_df: DataFrame, cost_df: DataFrame, tier_df: DataFrame, rescost_df: DataFrame
) -> DataFrame:
    lane_col = cost_key_to_lane_name("cost").alias("res")
    added_dfs = [
        res_df.selectExpr("res", "'res' AS target"),
        cost_df.select(lane_col, lit("cost").alias("target")),
        tier_df.select(lane_col, lit("costtier").alias("target"), "value"),
        rescost_df.selectExpr("res", "'rescost' AS target"),
    ]
    return (
        union_all(added_dfs)
        .groupBy("res")
        .agg(
            expr("some(target = 'res') AS res_added"),
            expr("some(target = 'cost') AS cost_added"),
            expr("max(value) AS tier_value"),
            expr("some(target = 'rescost') AS rescost_added"),
        )
    )
