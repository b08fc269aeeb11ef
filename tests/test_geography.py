"""Tests for nearest-plant search and collection zone clustering."""

import random
from math import dist

import numpy as np
import pytest

from lanewright import TableStore
from lanewright.network.geography import assign_zones, collection_zones, nearest_plant
from lanewright.operators.clustering import fit_weighted_centres
from lanewright.plain_sql import load_statement
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_query,
    collect_sorted_rows,
)
from tests.networks import rows


def test_nearest_plant_handles_dense_clusters_poles_and_date_line(spark, network):
    rng = random.Random(9)

    def sample_coordinates() -> tuple[float, float]:
        return rng.choice(
            [
                (rng.uniform(-90, 90), rng.uniform(-180, 180)),
                (40 + rng.gauss(0, 0.0002), -100 + rng.gauss(0, 0.0002)),
                (rng.uniform(89.9, 90), rng.uniform(-180, 180)),
                (rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179.9, 180)),
                (-33.0, 151.0),
            ]
        )

    locations = [
        (f"L{i}", rng.choice([2, 3]), *sample_coordinates()) for i in range(1200)
    ]
    locations += [
        ("nowhere", 2, 0.0, 0.0),
        ("broken", 2, float("nan"), 0.0),
        ("gulf", 3, 0.0, 0.1),
    ]
    input_dir = network(loc_master=rows("loc loc_type lat lon", *locations))
    assert_matches_sql(
        nearest_plant(spark, input_dir), input_dir, load_statement("nearest_plant")
    )


def assert_valid_zones(customers: list, num_zones: int) -> None:
    centres = {row.zone: (row.centre_lat, row.centre_lon) for row in customers}
    assert sorted(centres) == list(range(num_zones))
    points = np.array([(row.lat, row.lon) for row in customers])
    weights = np.array([float(row.qty) for row in customers])
    for zone, centre in centres.items():
        zone_mask = [row.zone == zone for row in customers]
        assert (
            dist(
                np.average(points[zone_mask], axis=0, weights=weights[zone_mask]),
                centre,
            )
            <= 0.05
        )
    distances = np.array(
        [dist(point, centres[row.zone]) for point, row in zip(points, customers)]
    )
    min_distances = [
        min(dist(point, centre) for centre in centres.values()) for point in points
    ]
    assert distances == pytest.approx(min_distances)
    squared_deviations = (
        (points - np.average(points, axis=0, weights=weights)) ** 2
    ).sum(axis=1)
    assert weights @ distances**2 <= 0.1 * (weights @ squared_deviations)


def test_zones_are_compact_and_new_customers_get_nearest_zone(
    spark, medium_tables, output
):
    assignments_df = collection_zones(spark, medium_tables, output)
    volumes_sql = """
        SELECT loc, sum(qty) FROM (${orders}) JOIN loc_master USING (loc)
        WHERE category = 10 AND loc_type = 3 AND abs(lat) + abs(lon) > 0 GROUP BY loc
    """
    assert_same_rows(
        collect_sorted_rows(assignments_df, "loc", "qty"),
        run_query(medium_tables, volumes_sql),
    )
    locations_df = spark.read.parquet(f"{medium_tables}/loc_master.parquet")
    assert_valid_zones(assignments_df.join(locations_df, "loc").collect(), 16)

    new_customers_df = assignments_df.selectExpr(
        "zone AS home", "centre_lat + 0.001 AS lat", "centre_lon AS lon"
    )
    assert (
        assign_zones(new_customers_df, TableStore(spark, output))
        .where("zone <> home")
        .isEmpty()
    )


@pytest.mark.parametrize("points", [3, 17])
def test_small_skewed_input_produces_no_empty_zones(spark, network, points):
    coordinates = [(1 + 80 * 0.3**i, 5.0) for i in range(points)] * 2
    locations = [(f"C{i}", *lat_lon) for i, lat_lon in enumerate(coordinates)]
    input_dir = network(
        loc_master=rows("loc lat lon", *locations, loc_type=3),
        sku_demand=[
            {"loc": loc, "category": 10, "qty": 10 ** (i % 7)}
            for i, (loc, *_) in enumerate(locations)
        ],
    )
    assignments_df = collection_zones(spark, input_dir).join(
        spark.read.parquet(f"{input_dir}/loc_master.parquet"), "loc"
    )
    assert_valid_zones(assignments_df.collect(), min(points, 16))


def test_nearby_high_weight_points_get_separate_centres(spark):
    low_weight_points = [
        (float(x), float(y), 1.0) for x in range(20) for y in range(20)
    ]
    high_weight_points = [(5.1, 5.1, 1e12), (5.1, 5.3, 1e12)]
    points_df = spark.createDataFrame(
        low_weight_points + high_weight_points, ["x", "y", "weight"]
    )
    centres = fit_weighted_centres(points_df, 4, 0.01)
    assert all(
        min(dist(point[:2], centre) for centre in centres) < 0.01
        for point in high_weight_points
    )


def test_empty_input_produces_no_zones(spark, empty_tables):
    assert collection_zones(spark, empty_tables).isEmpty()
