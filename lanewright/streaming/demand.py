"""Streaming ingestion and aggregation of demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    explode_outer,
    expr,
    isnotnull,
    lit,
    when,
)

from lanewright.concurrency import run_concurrently
from lanewright.functions.measures import total, week_of
from lanewright.sources.store import StagedChange, TableStore
from lanewright.sources.tables import Inputs, Tables
from lanewright.streaming.feeds import DEFAULT_FEED, FileFeed, materialize_batch
from lanewright.vocabulary import COLLECTION, ISSUE

ACCEPTED_TABLE = "demand"
QUARANTINE_TABLE = "demand_quarantine"
WEEKLY_TABLE = "weekly_demand"
MATCH_TABLE = "drop_and_collect"

# A week is closed this many days after its Monday.
DAYS_UNTIL_CLOSE = 14

# A delivery truck can also pick up collections due up to this many days after the delivery.
MAX_WAIT_DAYS = 2


def stream_demand_intake(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    feed: FileFeed = DEFAULT_FEED,
) -> DataFrame:
    """Ingest demand: deduplicate it, validate it against master data and flag late rows.

    Valid rows go to ``demand`` and invalid rows to ``demand_quarantine``. Returns their union.
    """
    tables = Tables.open(spark, inputs)
    store = TableStore(spark, output)
    demand = feed.open(tables, "sku_demand")

    def stage_batch(batch_df: DataFrame) -> list[StagedChange]:
        validated_df = _checked(tables, materialize_batch(batch_df, spark))
        is_valid = col("status").isin("ok", "late")
        return run_concurrently(
            spark,
            lambda: store.append(ACCEPTED_TABLE, validated_df.where(is_valid)),
            lambda: store.append(QUARANTINE_TABLE, validated_df.where(~is_valid)),
        )

    deduplicated_df = demand.rows.dropDuplicates(["demand_id"])
    demand.drain(deduplicated_df, store, "demand_intake", stage_batch)
    return store.read(ACCEPTED_TABLE).unionByName(store.read(QUARANTINE_TABLE))


def stream_weekly_demand(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    feed: FileFeed = DEFAULT_FEED,
) -> DataFrame:
    """Upsert weekly totals per item, with separate totals for rows loaded after the week closed."""
    tables = Tables.open(spark, inputs)
    store = TableStore(spark, output)
    demand = feed.open(tables, "sku_demand")
    key = ["item", "category", "week"]
    is_late = col("late")
    totals_df = (
        demand.rows.where(isnotnull("item") & col("category").isin(ISSUE, COLLECTION))
        .withColumn("week", week_of("eff"))
        .withColumn("late", datediff("loaded_at", "week") >= DAYS_UNTIL_CLOSE)
        .select("demand_id", *key, "qty", "late")
        .dropDuplicates(["demand_id"])
        .groupBy(*key)
        .agg(
            count_if(~is_late).alias("demand_rows"),
            total("qty", ~is_late).alias("qty"),
            count_if(is_late).alias("late_rows"),
            total("qty", is_late).alias("late_qty"),
        )
    )
    demand.drain(
        totals_df,
        store,
        WEEKLY_TABLE,
        lambda batch_df: [store.merge(WEEKLY_TABLE, batch_df, key)],
    )
    return store.read(WEEKLY_TABLE)


def stream_drop_and_collect(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    feed: FileFeed = DEFAULT_FEED,
) -> DataFrame:
    """Match issues with collections due soon after at the same customer, so one truck can do both.

    Each collection is exploded across its candidate issue days and then aggregated. Individual rows
    are never joined, so a high-volume customer needs no more aggregation state than a low-volume one.
    """
    tables = Tables.open(spark, inputs)
    store = TableStore(spark, output)
    demand = feed.open(tables, "sku_demand")
    wait_days = list(range(MAX_WAIT_DAYS + 1))
    daily_totals_df = (
        demand.rows.where(
            f"loc IS NOT NULL AND qty > 0 AND category IN ({ISSUE}, {COLLECTION})"
        )
        .select("demand_id", "loc", "category", "qty", "eff")
        .dropDuplicates(["demand_id"])
        .withColumn(
            "wait", explode_outer(when(col("category") == COLLECTION, lit(wait_days)))
        )
        .groupBy("loc", expr("date_sub(eff, nvl(wait, 0)) AS issue_day"))
        .agg(
            expr("sum(if(wait IS NULL, qty, NULL)) AS issue_qty"),
            array(*(expr(f"sum(if(wait = {n}, qty, NULL))") for n in wait_days)).alias(
                "after"
            ),
        )
    )
    matches_df = (
        daily_totals_df.selectExpr("*", "posexplode(after) AS (wait, collection_qty)")
        .where("issue_qty IS NOT NULL AND collection_qty IS NOT NULL")
        .withColumn("collection_day", date_add("issue_day", "wait"))
    )
    key = ["loc", "issue_day", "collection_day"]
    demand.drain(
        matches_df.select(*key, "issue_qty", "collection_qty"),
        store,
        MATCH_TABLE,
        lambda batch_df: [store.merge(MATCH_TABLE, batch_df, key)],
    )
    return store.read(MATCH_TABLE)


def _checked(tables: Tables, demand_df: DataFrame) -> DataFrame:
    status_expr = """
        CASE WHEN item_known IS NULL THEN 'unknown_item'
             WHEN loc_known IS NULL THEN 'unknown_location'
             WHEN category IS NULL OR qty IS NULL THEN 'incomplete'
             WHEN days_late > 0 THEN 'late'
             ELSE 'ok'
        END AS status
    """
    return (
        demand_df.join(
            tables.item_master.selectExpr("item", "true AS item_known"), "item", "left"
        )
        .join(tables.loc_master.selectExpr("loc", "true AS loc_known"), "loc", "left")
        .withColumn("days_late", expr("greatest(datediff(loaded_at, eff), 0)"))
        .selectExpr(
            "demand_id",
            "item",
            "loc",
            "category",
            "qty",
            "eff",
            status_expr,
            "days_late",
        )
    )
