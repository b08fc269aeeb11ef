"""Transit time model trained on reports, for routes whose lead time would otherwise stay 0."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, isnull, when

from lanewright.functions.codes import padded
from lanewright.functions.geo import has_valid_coordinates
from lanewright.models.distance_model import DistanceModel
from lanewright.operators.joins import lookup_join, union_all
from lanewright.rates.lanes import with_padded_codes
from lanewright.rules.masters import estimate_road_miles
from lanewright.sources.arrivals import (
    RECENT_DAYS,
    cutoff_literal,
    compute_recent_cutoff,
)
from lanewright.sources.scratch import materialize
from lanewright.sources.store import TableStore
from lanewright.sources.tables import Inputs, Tables
from lanewright.vocabulary import LANE_KEY, POSTAL_LANE_KEY, ROUTE_KEY

MODEL_NAME = "transit_time_model"


def transit_time_model(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    test_days: int = RECENT_DAYS,
) -> DataFrame:
    """Train on older reports and predict transit times for recently reported and unreported routes.

    Saves the model for ``estimate_days`` and writes test errors to ``transit_time_model_errors``.
    """
    tables = Tables.open(spark, inputs)
    store = TableStore(spark, output)
    reports = split_reports(tables, test_days)
    train_and_save_model(tables, reports, store)

    existing_routes = tables.sourcing.selectExpr(*ROUTE_KEY, "'unreported' AS split")
    route_splits = union_all([reports.select(*ROUTE_KEY, "split"), existing_routes])
    split_expr = """
        CASE WHEN some(split = 'test') THEN 'test'
             WHEN every(split = 'unreported') THEN 'unreported'
        END AS split
    """
    routes = (
        route_splits.groupBy(*ROUTE_KEY)
        .agg(expr(split_expr))
        .where("split IS NOT NULL")
    )
    return estimate_days(tables, routes, store)


def split_reports(tables: Tables, test_days: int = RECENT_DAYS) -> DataFrame:
    """Return valid reports with a ``split``: ``test`` in the last ``test_days``, else ``train``."""
    cutoff = cutoff_literal(
        compute_recent_cutoff(tables.transit_times, "loaded_at", test_days)
    )
    split = when(col("loaded_at") < cutoff, "train").otherwise("test")
    reports = tables.transit_times.where("item IS NOT NULL AND transittime > 0")
    return reports.withColumn("split", split)


def train_and_save_model(tables: Tables, reports: DataFrame, store: TableStore) -> None:
    """Fit on deduplicated ``split_reports`` output, then commit the model and its test errors."""
    trips = reports.distinct().selectExpr(
        *LANE_KEY, "split", "double(transittime) AS actual"
    )
    trips = _with_miles(tables, trips)
    model = DistanceModel.fit(trips.where("split = 'train'"), ["source"])
    store.commit(
        *model.write(store, MODEL_NAME, held_out=trips.where("split = 'test'"))
    )


def estimate_days(tables: Tables, lanes: DataFrame, store: TableStore) -> DataFrame:
    """Add ``predicted_days``, dropping rows whose ``source`` or ``dest`` is an unknown location."""
    scored = DistanceModel.load(store, MODEL_NAME).score(_with_miles(tables, lanes))
    return scored.select(*lanes.columns, col("estimate").alias("predicted_days"))


def _with_miles(tables: Tables, lanes: DataFrame) -> DataFrame:
    """Add road ``miles`` from coordinates, falling back to the quoted distance and then to null.

    Rows are shuffled once per endpoint, and only those without coordinates are joined to quotes.
    The result is materialized, so it is cheap to reuse.
    """
    coordinates = [when(has_valid_coordinates(), col(axis)) for axis in ("lat", "lon")]
    enriched = lanes
    locations = tables.loc_master.select("loc", padded("postalcode"), *coordinates)
    for end in LANE_KEY:
        enriched = enriched.join(
            locations.toDF(end, f"{end}_pc", f"{end}_lat", f"{end}_lon"), end
        )
    postal_codes = [
        when(isnull("miles"), col(name)).alias(name) for name in POSTAL_LANE_KEY
    ]
    enriched = enriched.withColumn("miles", estimate_road_miles())
    enriched = materialize(enriched.select(*lanes.columns, "miles", *postal_codes))
    missing_miles = enriched.where("miles IS NULL").drop("miles")
    quoted = materialize(
        lookup_join(missing_miles, tables.view(_quoted_miles), POSTAL_LANE_KEY, "left")
    )
    return (
        enriched.where("miles IS NOT NULL").unionByName(quoted).drop(*POSTAL_LANE_KEY)
    )


def _quoted_miles(tables: Tables) -> DataFrame:
    quotes = with_padded_codes(tables.lane_rates.where("distance > 0"))
    return materialize(
        quotes.groupBy(*POSTAL_LANE_KEY).agg(avg("distance").alias("miles"))
    )
