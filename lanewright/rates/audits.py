"""Audit freight quotes for missing rates, data entry errors and inconsistent matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from lanewright.functions.codes import postal_zone
from lanewright.functions.measures import TOTAL_TYPE, distance_band, price_or_default
from lanewright.operators.joins import lookup_join, salted_join
from lanewright.operators.quantiles import lower_medians
from lanewright.rates.lanes import get_max_quoted_costs, with_padded_codes
from lanewright.rules.demand import forecast_needs
from lanewright.rules.dependents import lanes_in_use
from lanewright.rules.masters import with_postal_codes
from lanewright.rules.offers import has_widely_made_item, aggregate_origins
from lanewright.settings import DEFAULT_SETTINGS, Settings
from lanewright.sources.scratch import materialize
from lanewright.sources.tables import Inputs, Tables
from lanewright.vocabulary import LANE_KEY, NEED_KEY, POSTAL_LANE_KEY, UNKNOWN

OUTLIER_BAND_MILES = 100
OUTLIER_FACTOR = 3
OUTLIER_MIN_PEERS = 5
QUANTILE_BAND_MILES = 200
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def missing_lane_rates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the postal lanes that the issue rules cannot price, with the affected demand.

    ``reverse_cost`` is the price in the opposite direction, which buyers can use as a baseline.
    """
    tables = Tables.open(spark, inputs)
    costs = get_max_quoted_costs(tables.lane_rates)
    needs = forecast_needs(tables, with_qty=True).select(*NEED_KEY, "dest_pc", "qty")
    candidates = salted_join(
        needs.where("dest_pc IS NOT NULL"),
        aggregate_origins(tables).drop("source").where("source_pc IS NOT NULL"),
        ["item"],
        wide=has_widely_made_item(tables),
    )
    return (
        lookup_join(candidates, costs, POSTAL_LANE_KEY, "left_anti")
        .groupBy(*POSTAL_LANE_KEY)
        .agg(
            F.sum("plants").alias("candidates"),
            count_distinct("dest").alias("customers"),
            F.sum("qty").cast(TOTAL_TYPE).alias("qty"),
        )
        .join(
            costs.toDF("dest_pc", "source_pc", "reverse_cost"), POSTAL_LANE_KEY, "left"
        )
    )


def postal_match_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find lanes where the job's three postal code matching strategies return different quotes.

    Cost tiers use unpadded codes, relocations pad only location codes, and issues pad both sides.
    """
    tables = Tables.open(spark, inputs)
    raw_counts = materialize(
        tables.lane_rates.groupBy(*POSTAL_LANE_KEY).agg(
            count_distinct("rate_id").alias("n")
        )
    )
    padded_counts = (
        with_padded_codes(raw_counts)
        .groupBy(*POSTAL_LANE_KEY)
        .agg(F.sum("n").alias("n"))
    )

    def with_quote_count(
        lanes: DataFrame, quote_counts: DataFrame, output_col: str
    ) -> DataFrame:
        joined = lookup_join(
            lanes,
            quote_counts.withColumnRenamed("n", output_col),
            POSTAL_LANE_KEY,
            "left",
        )
        return joined.fillna({output_col: 0})

    lanes = with_postal_codes(tables, lanes_in_use(tables), pad=False, how="inner")
    lanes = with_quote_count(lanes, raw_counts, "raw_rates")
    lanes = with_quote_count(with_padded_codes(lanes), raw_counts, "site_padded_rates")
    lanes = with_quote_count(lanes, padded_counts, "both_padded_rates")
    return lanes.select(
        *LANE_KEY, "raw_rates", "site_padded_rates", "both_padded_rates"
    ).where("raw_rates <> both_padded_rates OR site_padded_rates <> both_padded_rates")


def zone_rate_fallback(
    spark: SparkSession, inputs: Inputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Price each existing lane by postal code, falling back to its zone, then the default cost."""
    tables = Tables.open(spark, inputs)
    zone_cols = {
        f"{endpoint}_zone": postal_zone(f"{endpoint}_pc") for endpoint in LANE_KEY
    }
    postal_costs = materialize(
        with_padded_codes(tables.lane_rates.where("cost_pallet IS NOT NULL"))
        .groupBy(*POSTAL_LANE_KEY)
        .agg(
            F.max("cost_pallet").alias("code_cost"),
            count_distinct("rate_id").alias("code_rates"),
        )
    )
    zone_costs = (
        postal_costs.withColumns(zone_cols)
        .groupBy(*zone_cols)
        .agg(
            F.max("code_cost").alias("zone_cost"),
            F.sum("code_rates").alias("zone_rates"),
        )
    )
    lanes = with_postal_codes(tables, lanes_in_use(tables), pad=True, how="left")
    lanes = lookup_join(lanes, postal_costs, POSTAL_LANE_KEY, "left").withColumns(
        zone_cols
    )
    basis = (
        when(isnotnull("code_cost"), "postal")
        .when(isnotnull("zone_cost"), "zone")
        .otherwise("default")
    )
    return lookup_join(lanes, zone_costs, list(zone_cols), "left").select(
        *LANE_KEY,
        basis.alias("basis"),
        price_or_default(
            coalesce("code_cost", "zone_cost"), settings.stand_in_cost
        ).alias("cost"),
        coalesce("code_rates", "zone_rates", lit(0)).alias("rates"),
    )


def lane_rate_outliers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag quotes far from the median of their distance band and country of origin.

    The rules use a lane's highest quote, so a single mistyped digit can determine its cost.
    """
    quotes = _bucket_quotes_by_distance(
        Tables.open(spark, inputs), OUTLIER_BAND_MILES, "source_co"
    )
    # The empty string never occurs as a value, so it is a safe join sentinel for a null country.
    quotes = materialize(quotes.fillna({"source_co": ""}))
    group_cols = ["band", "source_co"]
    medians = lower_medians(quotes, group_cols, "cost_pallet", bucket_width=100)
    cost = col("cost_pallet")
    median = col("median")
    direction = when(cost > OUTLIER_FACTOR * median, "high").when(
        OUTLIER_FACTOR * cost < median, "low"
    )
    return (
        lookup_join(quotes, medians.where(col("size") >= OUTLIER_MIN_PEERS), group_cols)
        .select(
            "rate_id",
            "band",
            cost,
            median.alias("median_cost"),
            direction.alias("direction"),
        )
        .where("direction IS NOT NULL")
    )


def approx_rate_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate price quantiles per country pair and distance band using mergeable sketches.

    Each estimate is an actual quoted price, with a rank error of at most 0.1% of the group size.
    """
    tables = Tables.open(spark, inputs)
    quotes = _bucket_quotes_by_distance(
        tables, QUANTILE_BAND_MILES, "source_co", "dest_co"
    ).fillna(UNKNOWN)
    group_cols = ["source_co", "dest_co", "band"]
    estimates = percentile_approx("cost_pallet", list(QUANTILES.values()), 2000)
    return (
        quotes.groupBy(*group_cols)
        .agg(count(lit(1)).alias("rates"), estimates.alias("q"))
        .select(
            *group_cols,
            "rates",
            *(col("q")[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def _bucket_quotes_by_distance(
    tables: Tables, band_miles: int, *extra_cols: str
) -> DataFrame:
    """Return distinct quotes with a positive distance and price, adding their distance ``band``."""
    band = distance_band(col("distance"), band_miles).alias("band")
    valid_quotes = tables.lane_rates.where("distance > 0 AND cost_pallet > 0")
    return valid_quotes.select("rate_id", band, "cost_pallet", *extra_cols).distinct()
