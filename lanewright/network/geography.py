"""Geospatial analysis of customers: nearest plants and collection zone clustering."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, posexplode, struct

from lanewright.functions.codes import padded
from lanewright.functions.geo import has_valid_coordinates
from lanewright.operators.clustering import (
    squared_distances,
    fit_weighted_centres,
    with_nearest_centre,
)
from lanewright.operators.joins import with_match_flag
from lanewright.operators.nearest import nearest_targets
from lanewright.rules.collections import get_default_plants
from lanewright.rules.demand import get_orders
from lanewright.rules.masters import items, get_locations
from lanewright.sources.scratch import materialize
from lanewright.sources.store import TableStore
from lanewright.sources.tables import Inputs, Tables
from lanewright.vocabulary import COLLECTION, CUSTOMER, PLANT, TO_COLLECT

CENTRE_TABLE = "collection_zone_centres"
PROPOSAL_TABLE = "proposed_site_rules"

_CENTRE_SCHEMA = pa.schema(
    {"zone": pa.int32(), "centre_lat": pa.float64(), "centre_lon": pa.float64()}
)
_CENTRE_TOLERANCE_DEGREES = 0.04


def nearest_plant(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each customer's nearest plant by great-circle distance, for use when no quote exists.

    Distances are compared to a thousandth of a mile, with ties broken by the lowest plant code.
    """
    tables = Tables.open(spark, inputs)
    customers = (
        get_locations(tables, CUSTOMER)
        .where(has_valid_coordinates())
        .select("loc", "lat", "lon")
    )
    plants = (
        get_locations(tables, PLANT)
        .where(has_valid_coordinates())
        .selectExpr("loc AS target", "lat", "lon")
    )
    return nearest_targets(customers, plants, 3).selectExpr(
        "loc", "target AS plant", "miles"
    )


def collection_zones(
    spark: SparkSession, inputs: Inputs, output: str | None = None, zones: int = 16
) -> DataFrame:
    """Cluster collection customers by volume-weighted location, to help reassign default plants.

    The centres are saved so that ``assign_zones`` can assign new customers later.
    """
    tables = Tables.open(spark, inputs)
    store = TableStore(spark, output)
    volumes = (
        get_orders(tables, COLLECTION).groupBy("loc").agg(F.sum("qty").alias("qty"))
    )
    geocoded = (
        get_locations(tables, CUSTOMER)
        .where(has_valid_coordinates())
        .select("loc", "lat", "lon")
    )
    customers = materialize(geocoded.join(volumes, "loc"))
    points = customers.groupBy(col("lat").alias("x"), col("lon").alias("y")).agg(
        F.sum("qty").cast("double").alias("weight")
    )
    centres = fit_weighted_centres(points, zones, _CENTRE_TOLERANCE_DEGREES)
    centre_rows = [
        {"zone": zone, "centre_lat": lat, "centre_lon": lon}
        for zone, (lat, lon) in enumerate(centres)
    ]
    centres_df = spark.createDataFrame(
        pa.Table.from_pylist(centre_rows, _CENTRE_SCHEMA)
    ).coalesce(1)
    store.commit(store.replace(CENTRE_TABLE, centres_df))
    return assign_zones(customers, store).select(
        "loc", "qty", "zone", "centre_lat", "centre_lon"
    )


def zone_default_plants(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    centres: str | None = None,
) -> DataFrame:
    """Propose the plant nearest to the zone centre as the default for each customer postal code.

    ``centres`` is an output folder of ``collection_zones``; if omitted, the zones are computed and
    saved first. Only plants that stock an item to be collected are eligible. Existing rules are
    left unchanged, and the proposals are written alongside them to ``proposed_site_rules``.
    """
    tables = Tables.open(spark, inputs)
    if centres is None:
        centres = output = TableStore(spark, output).folder
        collection_zones(spark, tables, centres)
    zone_store = TableStore(spark, centres)
    store = TableStore(spark, output)
    postal_codes = (
        get_locations(tables, CUSTOMER)
        .where(has_valid_coordinates() & isnotnull("postalcode"))
        .groupBy(padded("postalcode").alias("postalcode"))
        .agg(
            count(lit(1)).alias("customers"),
            avg("lat").alias("lat"),
            avg("lon").alias("lon"),
        )
    )
    collection_skus = tables.sku.join(items(tables, TO_COLLECT), "item", "left_semi")
    nearest_plants = (
        get_locations(tables, PLANT)
        .where(has_valid_coordinates())
        .join(collection_skus.select("loc").distinct(), "loc")
        .selectExpr("loc", "lat AS x", "lon AS y")
        .select(
            "loc",
            posexplode(squared_distances(_load_centres(zone_store))).alias(
                "zone", "gap"
            ),
        )
        .groupBy("zone")
        .agg(F.min(struct("gap", "loc"))["loc"].alias("plant"))
    )
    existing_rules = get_default_plants(tables).toDF("postalcode", "plant")
    proposed = assign_zones(postal_codes, zone_store).join(
        nearest_plants, "zone", "left"
    )
    proposed = with_match_flag(proposed, existing_rules, ["postalcode"], "has_rule")
    proposed = with_match_flag(
        proposed, existing_rules, ["postalcode", "plant"], "is_named"
    )
    change_expr = """
        CASE WHEN plant IS NULL THEN 'no_plant' WHEN NOT has_rule THEN 'new'
             WHEN is_named THEN 'kept' ELSE 'moved'
        END AS change
    """
    proposed = materialize(
        proposed.selectExpr(
            *postal_codes.columns, *_CENTRE_SCHEMA.names, "plant", change_expr
        )
    )
    rules = proposed.where("plant IS NOT NULL").selectExpr(
        "'ZIP' AS kind", "postalcode", "plant"
    )
    store.commit(
        store.replace("site_rules", tables.site_rules),
        store.replace(PROPOSAL_TABLE, rules.to(tables.site_rules.schema)),
    )
    return proposed


def assign_zones(customers: DataFrame, store: TableStore) -> DataFrame:
    """Assign rows with ``lat`` and ``lon`` to the ``zone`` of the nearest saved centre, if any."""
    points = customers.selectExpr("*", "lat AS x", "lon AS y")
    assigned = with_nearest_centre(points, _load_centres(store)).selectExpr(
        *customers.columns, "cluster zone"
    )
    return assigned.join(store.read(CENTRE_TABLE), "zone", "left")


def _load_centres(store: TableStore) -> list[tuple[float, float]]:
    return [(lat, lon) for _, lat, lon in sorted(store.read(CENTRE_TABLE).collect())]
