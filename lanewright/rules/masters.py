"""Lookups on item and location master data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lanewright.functions.codes import padded
from lanewright.functions.geo import great_circle_miles, has_valid_coordinates
from lanewright.sources.tables import Tables

# Typical ratio of road distance to great-circle distance.
_CIRCUITY_FACTOR = 1.2


def get_locations(tables: Tables, *loc_types: int) -> DataFrame:
    """Return location master rows for the given location types."""
    return tables.loc_master.where(col("loc_type").isin(*loc_types))


def most_sources(tables: Tables) -> int:
    """Return the maximum ``u_max_src``, at least 1, so Spark can limit ranks before a shuffle."""
    return max(tables.loc_master.agg(F.max("u_max_src")).first()[0] or 0, 1)


def items(tables: Tables, *stock_classes: str) -> DataFrame:
    """Return item master rows for the given stock classes."""
    return tables.item_master.where(col("u_stock").isin(*stock_classes))


def get_item_materials(tables: Tables) -> DataFrame:
    """Return the ``item`` to ``material`` mapping, excluding nulls."""
    return tables.item_master.selectExpr("item", "u_materialcode AS material").dropna()


def get_stock_rows(tables: Tables, loc_col: str) -> DataFrame:
    """Return item-location stock pairs with duplicates, avoiding a needless shuffle in semi joins."""
    return tables.sku.selectExpr("item", f"loc AS {loc_col}")


def get_distinct_stock_pairs(tables: Tables, loc_col: str) -> DataFrame:
    """Return distinct pairs of ``item`` and stocking location (aliased as ``loc_col``)."""
    return get_stock_rows(tables, loc_col).distinct()


def with_postal_codes(
    tables: Tables, routes: DataFrame, *, pad: bool, how: str
) -> DataFrame:
    """Add ``source_pc`` and ``dest_pc``. An inner join drops routes with an unknown endpoint."""
    postal_code = padded("postalcode") if pad else col("postalcode")
    for loc_col in ("source", "dest"):
        postal_lookup = tables.loc_master.select(
            col("loc").alias(loc_col), postal_code.alias(f"{loc_col}_pc")
        )
        routes = routes.join(postal_lookup, loc_col, how)
    return routes


def with_coordinates(tables: Tables, df: DataFrame, loc_col: str) -> DataFrame:
    """Add ``<loc_col>_lat`` and ``<loc_col>_lon``, null for locations without valid coordinates."""
    coordinates = tables.loc_master.where(has_valid_coordinates()).select(
        "loc", "lat", "lon"
    )
    return df.join(
        coordinates.toDF(loc_col, f"{loc_col}_lat", f"{loc_col}_lon"), loc_col, "left"
    )


def estimate_road_miles() -> Column:
    """Estimate road distance in miles from the ``source`` and ``dest`` coordinates."""
    return _CIRCUITY_FACTOR * great_circle_miles(
        "source_lat", "source_lon", "dest_lat", "dest_lon"
    )
