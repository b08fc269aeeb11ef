"""Aggregate freight quotes into the lanes used by the planning rules.

Planning is conservative: it uses the maximum distance and maximum price across a lane's quotes.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewright.functions.codes import padded
from lanewright.functions.measures import price_or_default
from lanewright.sources.tables import Inputs, Tables
from lanewright.vocabulary import COUNTRY_LANE_KEY, POSTAL_LANE_KEY


def with_padded_codes(df: DataFrame) -> DataFrame:
    """Pad the source and destination postal codes to five characters."""
    return df.withColumns({column: padded(column) for column in POSTAL_LANE_KEY})


def aggregate_country_lanes(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the maximum ``distance`` and ``cost_pallet`` per postal code pair and country pair."""
    return quotes.groupBy(*COUNTRY_LANE_KEY).agg(
        F.max("distance").alias("distance"),
        F.max("cost_pallet").alias("cost_pallet"),
        *extra_aggs
    )


def issue_lanes(tables: Tables) -> DataFrame:
    """Return the lanes used by the issue rules, with padded postal codes.

    Locations have no country, so one postal code pair may have several lanes. Lanes that differ
    only in destination country are deduplicated.
    """
    return (
        aggregate_country_lanes(with_padded_codes(tables.lane_rates))
        .drop("dest_co")
        .distinct()
    )


def get_min_lane_costs(lanes: DataFrame, default_cost: Decimal) -> DataFrame:
    """Return the minimum ``cost`` per postal code pair; unpriced lanes use ``default_cost``."""
    min_cost = F.min(price_or_default("cost_pallet", default_cost))
    return lanes.groupBy(*POSTAL_LANE_KEY).agg(min_cost.alias("cost"))


def get_max_quoted_costs(quotes: DataFrame) -> DataFrame:
    """Return the maximum quoted ``cost`` per padded postal code pair, excluding unpriced quotes."""
    priced_quotes = with_padded_codes(quotes.where("cost_pallet IS NOT NULL"))
    return priced_quotes.groupBy(*POSTAL_LANE_KEY).agg(
        F.max("cost_pallet").alias("cost")
    )


def lane_costs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the distance and price that the issue rules use for each lane."""
    return issue_lanes(Tables.open(spark, inputs))
