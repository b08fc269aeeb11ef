"""Geospatial column expressions. Latitudes and longitudes are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, radians, sin, sqrt

EARTH_RADIUS_MILES = 3958.8


def has_valid_coordinates(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that the coordinates are in range and are not the (0, 0) placeholder."""
    lat_col, lon_col = col(lat), col(lon)
    return (
        lat_col.between(-90, 90)
        & lon_col.between(-180, 180)
        & ((lat_col != 0) | (lon_col != 0))
    )


def great_circle_miles(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance in miles, or null if any coordinate is null."""
    lat_a_rad = radians(lat_a)
    lat_b_rad = radians(lat_b)
    lat_term = F.pow(sin((lat_b_rad - lat_a_rad) / 2), 2)
    lon_term = F.pow(sin((radians(lon_b) - radians(lon_a)) / 2), 2)
    haversine = lat_term + cos(lat_a_rad) * cos(lat_b_rad) * lon_term
    return 2 * EARTH_RADIUS_MILES * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def unit_vector(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Convert to unit-sphere x, y and z, avoiding discontinuities at the poles and date line."""
    phi, theta = radians(lat), radians(lon)
    return {"x": cos(phi) * cos(theta), "y": cos(phi) * sin(theta), "z": sin(phi)}
