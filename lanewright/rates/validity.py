"""Maintain each lane's current rate and build its effective-dated rate history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lag, lead, max_by, struct, when

from lanewright.concurrency import run_concurrently
from lanewright.rates.lanes import with_padded_codes
from lanewright.sources.arrivals import (
    RECENT_DAYS,
    unmerged_rows_filter,
    compute_recent_cutoff,
)
from lanewright.sources.scratch import materialize
from lanewright.sources.store import StagedChange, TableStore
from lanewright.sources.tables import Inputs, Tables
from lanewright.vocabulary import COUNTRY_LANE_KEY

CURRENT_TABLE = "current_lane_rates"
REJECTED_TABLE = "rejected_lane_rates"

_RATE_COLUMNS = ["rate_id", "distance", "cost_pallet", "eff"]


def rejection_reason() -> Column:
    """Return an expression for a quote's rejection reason, which is null for valid quotes."""
    return expr("""
        CASE WHEN source_pc IS NULL OR dest_pc IS NULL THEN 'no_postal_code'
             WHEN cost_pallet IS NULL THEN 'no_cost'
             WHEN cost_pallet < 0 THEN 'bad_cost'
        END
    """)


def lane_rate_upsert(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Upsert recently loaded quotes into the current lane rates table.

    Quotes are recent if loaded since the cutoff, ``recent_days`` before the latest effective date.
    If the table does not exist yet, it is initialized from the earlier quotes.
    """
    quotes = Tables.open(spark, inputs).lane_rates
    store = TableStore(spark, output)
    cutoff = compute_recent_cutoff(quotes, "eff", recent_days)
    is_recent = unmerged_rows_filter(store, CURRENT_TABLE, cutoff)
    earlier_quotes = quotes.where(~is_recent)
    store.start_with(
        **{
            CURRENT_TABLE: _get_latest_quotes(_get_valid_quotes(earlier_quotes)),
            REJECTED_TABLE: _get_rejected_quotes(earlier_quotes),
        }
    )
    lanes, changes = merge_quotes(store, quotes.where(is_recent))
    store.commit(*changes, progress={CURRENT_TABLE: cutoff})
    store.compact()
    return lanes


def merge_quotes(
    store: TableStore, quotes: DataFrame
) -> tuple[DataFrame, list[StagedChange]]:
    """Stage an upsert of the quotes; return all lanes with their ``action``, and the changes.

    Keeps the quote with the latest effective date, then the highest ID, so late or duplicate
    deliveries never restore an old rate. Only changed lanes and rejected quotes are written.
    """
    current_rates = store.read(CURRENT_TABLE).withColumn("stored_id", col("rate_id"))
    candidates = current_rates.unionByName(
        _get_valid_quotes(quotes), allowMissingColumns=True
    )
    action = (
        when(isnull("stored_id"), "inserted")
        .when(col("stored_id") == col("rate_id"), "unchanged")
        .otherwise("updated")
    )
    lanes = _get_latest_quotes(candidates, F.max("stored_id").alias("stored_id"))
    lanes = materialize(
        lanes.select(*COUNTRY_LANE_KEY, *_RATE_COLUMNS, action.alias("action"))
    )
    changed_lanes = lanes.where("action <> 'unchanged'").drop("action")
    return lanes, run_concurrently(
        store.spark,
        lambda: store.merge(CURRENT_TABLE, changed_lanes, COUNTRY_LANE_KEY),
        lambda: store.merge(REJECTED_TABLE, _get_rejected_quotes(quotes), ["rate_id"]),
    )


def lane_rate_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build an SCD Type 2 price history per lane, including each period's previous price."""
    return build_price_periods(
        _get_valid_quotes(Tables.open(spark, inputs).lane_rates), COUNTRY_LANE_KEY
    )


def build_price_periods(quotes: DataFrame, lane_key: Sequence[str]) -> DataFrame:
    """Build contiguous price periods from ``valid_from`` up to ``valid_to`` (null for the latest).

    Quotes are first deduplicated to the highest ID per lane and day, so even a heavily quoted lane
    has at most one row per day in its window partition.
    """
    lane_window = Window.partitionBy(*lane_key).orderBy("valid_from")
    return (
        quotes.groupBy(*lane_key, col("eff").alias("valid_from"))
        .agg(max_by("cost_pallet", "rate_id").alias("cost_pallet"))
        .withColumn("previous_cost", lag("cost_pallet").over(lane_window))
        .where("cost_pallet IS DISTINCT FROM previous_cost")
        .withColumn("valid_to", lead("valid_from").over(lane_window))
        .select(*lane_key, "valid_from", "valid_to", "cost_pallet", "previous_cost")
    )


def _get_valid_quotes(quotes: DataFrame) -> DataFrame:
    return with_padded_codes(quotes.where(rejection_reason().isNull())).select(
        *COUNTRY_LANE_KEY, *_RATE_COLUMNS
    )


def _get_rejected_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("reason", rejection_reason()).where("reason IS NOT NULL")


def _get_latest_quotes(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    latest_rate = F.max(struct("eff", "rate_id", "distance", "cost_pallet")).alias(
        "rate"
    )
    lanes = quotes.groupBy(*COUNTRY_LANE_KEY).agg(latest_rate, *extra_aggs)
    return lanes.select("*", *(f"rate.{column}" for column in _RATE_COLUMNS)).drop(
        "rate"
    )
