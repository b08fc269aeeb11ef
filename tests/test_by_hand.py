"""Test the reports on a synthetic network small enough to verify every value by hand."""

from datetime import date, timedelta

import pytest

from lanewright.jobs import JOBS
from lanewright.vocabulary import ROUTE_KEY
from tests.compare import collect_sorted_rows
from tests.networks import MONDAY, rows, write_network


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


# Plants P, Q and R; customers A and B. X is issued, U is collected, and Y has no forecast.
NETWORK = {
    "item_master": rows("item u_stock u_materialcode", "XCM", "UAM", ("Y", "C", None)),
    "loc_master": rows(
        "loc loc_type postalcode u_area u_max_dist u_max_src",
        ("P", 2, "1", "NA", None, None),
        ("Q", 2, "00002", "NA", None, 1),
        ("R", 2, "00003", None, None, None),
        ("A", 3, "00011", "NA", 500, 2),
        ("B", 3, "12", None, 150, 3),
    ),
    "sku": rows("item loc", "XP", "XQ", "XA", "XB", "UP", "UQ"),
    "production_yield": rows(
        "outputitem loc productionmethod", "XPm", ("X", "Q", None), "XRm"
    ),
    "forecast_units": rows(
        "dmdunit loc dmdgroup u_dfu_grp",
        ("X", "A", "ISS", 1),
        ("X", "A", "CPU", 2),
        ("X", "B", "ISS", None),
        ("U", "B", "ISS", 3),
    ),
    "sku_demand": rows(
        "item loc category qty eff",
        ("X", "A", 1, 480, day(0)),
        ("X", "A", 1, 960, day(8)),
        ("X", "A", 1, -40, day(8)),
        ("X", "B", 1, 240, day(1)),
        ("Y", "A", 1, 5, day(0)),
        ("U", "A", 10, 100, day(2)),
        ("U", "B", 10, 60, day(2)),
    ),
    "lane_rates": rows(
        "source_pc dest_pc distance cost_pallet eff",
        ("1", "00011", 300, 200, day(0)),
        ("00001", "00011", 300, 300, day(7)),
        ("00002", "00011", 150, 100, day(0)),
        ("00001", "00012", 400, 500, day(5)),
        ("00012", "00002", 90, 70, day(0)),
        ("00001", "00002", 50, 40, day(0)),
    ),
    "sourcing": rows(
        "item source dest priority", (*"XPA", 1), (*"XRA", 2), (*"XPB", 1), (*"UAP", 1)
    ),
    "source_limits": rows("item loc mandatory_loc forbidden_loc", "XBQQ"),
    "site_rules": [
        *rows("loc plant matcode", "QPM", "PQM", "PRM", kind="RELOC"),
        *rows("postalcode plant", ("12", "P"), kind="ZIP"),
        *rows("loc res", ("P", "XRUSOURCE"), ("Q", "XRUDEST"), kind="SITE", status=1),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_network(tmp_path_factory.mktemp("by_hand"), **NETWORK)


def test_outliers_differ_from_median_by_more_than_factor_of_three(spark, network):
    costs = ["29.99", 30, 90, 90, 270, "270.01"]
    data_dir = network(lane_rates=rows("cost_pallet", *zip(costs), distance=150))
    outliers_df = JOBS["lane_rate_outliers"](spark, data_dir).drop("cost_pallet")
    assert collect_sorted_rows(outliers_df) == [
        (0, 100, 90, "low"),
        (5, 100, 90, "high"),
    ]


@pytest.mark.parametrize(
    ("report", "condition", "rule"),
    [
        ("candidate_decisions", "outcome = 'added'", "max_distance_sources"),
        ("relocation_lanes_ranked", "chosen", "relocation_sources"),
    ],
)
def test_report_routes_match_rule_output(spark, untidy_tables, report, condition, rule):
    report_df = (
        JOBS[report](spark, untidy_tables)
        .where(condition)
        .select(*ROUTE_KEY)
        .distinct()
    )
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        JOBS[rule](spark, untidy_tables), *ROUTE_KEY
    )


def test_site_and_lane_volume_totals_match(spark, untidy_tables):
    site_total_df = JOBS["plant_weekly_load"](spark, untidy_tables).selectExpr(
        "sum(issued + collected)"
    )
    lane_total_df = JOBS["lane_volume_classes"](spark, untidy_tables).selectExpr(
        "double(sum(qty))"
    )
    assert site_total_df.first()[0] == pytest.approx(lane_total_df.first()[0])
