"""Freight cost model trained on quotes, for lanes that would otherwise use the default cost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, format_string, lit, struct, when

from lanewright.functions.codes import postal_zone
from lanewright.models.distance_model import DistanceModel
from lanewright.sources.arrivals import (
    RECENT_DAYS,
    cutoff_literal,
    compute_recent_cutoff,
)
from lanewright.sources.scratch import materialize
from lanewright.sources.store import TableStore
from lanewright.sources.tables import Inputs, Tables

MODEL_NAME = "lane_cost_model"

# Prices drift, so quotes within this many days of the training cutoff set the current price level.
_CURRENT_PERIOD_DAYS = 180


def lane_cost_model(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    test_days: int = RECENT_DAYS,
) -> DataFrame:
    """Train on older quotes and predict freight costs for recent and unpriced quotes.

    Saves the model for ``estimate_costs`` and writes its test errors to ``lane_cost_model_errors``.
    """
    rates = Tables.open(spark, inputs).lane_rates
    store = TableStore(spark, output)
    cutoff = cutoff_literal(compute_recent_cutoff(rates, "eff", test_days))
    split = when(
        col("cost_pallet") > 0, when(col("eff") < cutoff, "train").otherwise("test")
    ).otherwise("unpriced")
    features = _feature_columns(
        is_current=datediff(cutoff, "eff") <= _CURRENT_PERIOD_DAYS
    )
    quotes = materialize(
        rates.where("distance > 0")
        .select(
            "rate_id",
            split.alias("split"),
            expr("double(cost_pallet) AS actual"),
            *features
        )
        .distinct()
    )
    model = DistanceModel.fit(
        quotes.where("split = 'train'"), ["market", "source_zone"]
    )
    store.commit(
        *model.write(store, MODEL_NAME, held_out=quotes.where("split = 'test'"))
    )
    scored = model.score(quotes.where("split <> 'train'"))
    return scored.selectExpr("rate_id", "split", "estimate AS predicted_cost")


def estimate_costs(lanes: DataFrame, store: TableStore) -> DataFrame:
    """Add the current ``predicted_cost`` given distance, source postal code and both countries."""
    scored = DistanceModel.load(store, MODEL_NAME).score(
        lanes.select("*", *_feature_columns(lit(True)))
    )
    return scored.select(*lanes.columns, col("estimate").alias("predicted_cost"))


def estimate_route_costs(routes: DataFrame, store: TableStore) -> DataFrame:
    """Add ``predicted_cost`` to routes that have postal codes and, where available, lane data.

    A missing distance falls back to ``road_miles``. All shipments are assumed to be domestic.
    """
    lanes = routes.select(
        struct(*routes.columns).alias("offer"),
        expr("if(distance > 0, distance, road_miles) AS distance"),
        "source_pc",
        "source_co",
        col("source_co").alias("dest_co"),
    )
    return estimate_costs(lanes, store).select("offer.*", "predicted_cost")


def _feature_columns(is_current: Column) -> list[Column]:
    period = when(is_current, "current").otherwise("past")
    return [
        col("distance").cast("double").alias("miles"),
        format_string("%s to %s, %s", "source_co", "dest_co", period).alias("market"),
        postal_zone("source_pc").alias("source_zone"),
    ]
