"""Test the sourcing rules on hand-written cases, focusing on counterintuitive behaviour."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest

from lanewright import Tables
from lanewright.rules import collections, dependents, issues, lead_times, relocations
from lanewright.settings import DEFAULT_SETTINGS
from tests.compare import collect_sorted_rows
from tests.networks import MIDNIGHT, rows


@pytest.fixture
def apply(spark, network):
    def apply_rule(rule, tables: dict, *columns: str, **overrides):
        result_df = rule(
            Tables.open(spark, network(**tables)),
            replace(DEFAULT_SETTINGS, **overrides),
        )
        return collect_sorted_rows(result_df, *columns)

    return apply_rule


def make_single_customer_network(
    *quotes: tuple, max_sources: int | None = 3, **extra_tables
) -> dict:
    """Build tables where customer C needs item X, made by plants P1-P3 in postal codes 1-3."""
    return {
        "item_master": rows("item u_stock", ("X", "C")),
        "loc_master": rows(
            "loc loc_type postalcode",
            ("C", 3, "9"),
            *((f"P{n}", 2, str(n)) for n in (1, 2, 3)),
            ("S", 4, "4"),
            u_max_dist=500,
            u_max_src=max_sources,
        ),
        "sku": rows("loc", ("C",), ("P1",), ("P2",), ("S",), item="X"),
        "sku_demand": rows("item loc category qty", ("X", "C", 1, 5)),
        "forecast_units": rows("dmdunit loc dmdgroup", ("X", "C", "ISS")),
        "production_yield": rows("loc", ("P1",), ("P2",), ("P3",), outputitem="X"),
        "lane_rates": rows(
            "source_pc source_co distance cost_pallet", *quotes, dest_pc="00009"
        ),
    } | extra_tables


RISING_COST_QUOTES = [("1", "US", 100, 10), ("2", "US", 100, 20), ("3", "US", 100, 30)]


@pytest.mark.parametrize(
    ("limit", "plants"), [(None, []), (1, []), (3, [("P1",), ("P2",)])]
)
def test_distance_rule_treats_source_limit_as_exclusive(apply, limit, plants):
    tables = make_single_customer_network(*RISING_COST_QUOTES, max_sources=limit)
    assert apply(issues.max_distance_routes, tables, "source") == plants


def test_plant_with_lanes_in_two_countries_counts_twice_towards_source_limit(apply):
    tables = make_single_customer_network(*RISING_COST_QUOTES, ("1", "CA", 100, 15))
    assert apply(issues.max_distance_routes, tables, "source") == [("P1",)]


def test_forbidden_plant_counts_towards_source_limit(apply):
    tables = make_single_customer_network(
        *RISING_COST_QUOTES,
        source_limits=rows("item loc forbidden_loc", ("X", "C", "P1")),
    )
    assert apply(issues.max_distance_routes, tables, "source") == [("P2",)]


def test_lane_at_distance_limit_or_with_null_distance_is_excluded(apply):
    tables = make_single_customer_network(
        ("1", "US", 500, 10), ("2", "US", None, 20), ("3", "US", 499, None)
    )
    assert apply(issues.max_distance_routes, tables, "source") == [("P3",)]


def test_single_space_mandatory_source_blocks_distance_rule_but_not_fallback(apply):
    limits = rows("item loc mandatory_loc forbidden_loc", ("X", "C", " ", "P1"))
    tables = make_single_customer_network(*RISING_COST_QUOTES, source_limits=limits)
    assert apply(issues.max_distance_routes, tables, "source") == []
    assert apply(issues.fallback_routes, tables, "source") == [("P1",)]


def test_fallback_prefers_unquoted_lane_when_quotes_exceed_default_cost(apply):
    tables = make_single_customer_network(("1", "US", 1, 1200), ("2", "US", 1, 1000))
    assert apply(issues.fallback_routes, tables, "source") == [("P3",)]
    assert apply(
        issues.fallback_routes, tables, "source", stand_in_cost=Decimal(5000)
    ) == [("P2",)]


def test_customer_without_postal_code_falls_back_to_lowest_plant_code(
    apply, tight_limits
):
    tables = make_single_customer_network(*RISING_COST_QUOTES[1:])
    tables["loc_master"][0]["postalcode"] = None
    assert apply(issues.fallback_routes, tables, "source") == [("P1",)]


def test_exclusive_rule_adds_all_eligible_required_sources(apply):
    limits = rows(
        "exclusive_loc mandatory_loc de",
        ("S", "P1", "E"),
        ("P2", "P3", "E"),
        item="X",
        loc="C",
    )
    tables = make_single_customer_network(source_limits=limits)
    assert apply(issues.exclusive_routes, tables, "source") == [("P1",), ("S",)]


def make_two_collection_network(*quantities: int, **extra_tables) -> dict:
    """Build tables where customers C1 and C2 return item X, with P as fixed and default plant."""
    return {
        "item_master": rows("item u_stock", ("X", "A")),
        "loc_master": rows(
            "loc loc_type", ("C1", 3), ("C2", 3), ("P", 2), postalcode="501"
        ),
        "sku": rows("item loc", ("X", "P")),
        "sku_demand": rows(
            "loc qty",
            ("C2", 1),
            *(("C1", qty) for qty in quantities),
            item="X",
            category=10,
        ),
        "site_rules": rows(
            "kind loc postalcode",
            ("FIXED", "C1", None),
            ("FIXED", "C2", None),
            ("ZIP", None, "00501-1234"),
            plant="P",
        ),
    } | extra_tables


def test_zero_net_demand_cancels_zip_route_but_not_fixed_route(apply):
    tables = make_two_collection_network(5, -5)
    assert apply(collections.fixed_routes, tables, "source") == [("C1",), ("C2",)]
    assert apply(collections.zip_routes, tables, "source") == [("C2",)]


def test_existing_route_blocks_fixed_routes_by_plant_and_zip_routes_by_customer(apply):
    tables = make_two_collection_network(
        5, sourcing=rows("item dest source", ("X", "P", "C2"))
    )
    assert apply(collections.fixed_routes, tables, "source") == []
    assert apply(collections.zip_routes, tables, "source") == [("C1",)]


def test_plant_is_assigned_only_one_unmatched_customer(apply):
    assert apply(
        collections.unmatched_routes, make_two_collection_network(5), "source"
    ) == [("C1",)]


def make_single_receiver_network(*quotes: tuple, permit: str = "12RUSOURCE") -> dict:
    """Build tables where site D may receive item 12RU-1 from either site S1 or S2."""
    sites = [("S1", "1"), ("S2", "2"), ("D", "9")]
    return {
        "item_master": rows("item u_stock", ("12RU-1", "B")),
        "loc_master": rows(
            "loc postalcode", *sites, loc_type=4, u_area="NA", u_max_src=1
        ),
        "sku": [{"item": "12RU-1", "loc": loc} for loc, _ in sites],
        "site_rules": rows(
            "loc res",
            ("S1", permit),
            ("S2", permit),
            ("D", "12RUDEST"),
            kind="SITE",
            status=1,
        ),
        "lane_rates": rows("source_pc distance cost_pallet", *quotes, dest_pc="00009"),
    }


@pytest.mark.parametrize(
    "first_quote",
    [("00001", 800, 1), ("00001", 100, None), ("1", 100, 1)],
    ids=["at the distance limit", "unpriced", "code not padded"],
)
def test_relocation_skips_ineligible_lane(apply, first_quote):
    tables = make_single_receiver_network(first_quote, ("00002", 799, 5000))
    assert apply(relocations.permit_routes, tables, "source") == [("S2",)]


@pytest.mark.parametrize(
    ("permit", "sites"), [("17RUSOURCE", [("S1",)]), ("27RUSOURCE", [])]
)
def test_permit_for_another_family_matches_on_first_character(apply, permit, sites):
    tables = make_single_receiver_network(("00001", 100, 1), permit=permit)
    assert apply(relocations.permit_routes, tables, "source") == sites


def test_relocations_use_date_from_settings(apply):
    day = date(2025, 6, 1)
    date_cols = ("eff", "disc", "nonewsupplydate")
    tables = make_single_receiver_network(("00001", 100, 1))
    assert apply(
        relocations.permit_routes, tables, *date_cols, relocation_date=day
    ) == [(day,) * 3]


def test_lead_time_uses_latest_report_and_breaks_ties_by_longest_transit_time(apply):
    later = MIDNIGHT + timedelta(microseconds=1)
    tables = {
        "sourcing": rows(
            "source", ("A",), ("B",), ("C",), item="X", dest="D", minleadtime=7
        ),
        "transit_times": rows(
            "source transittime loaded_at",
            *[("A", 9, MIDNIGHT), ("A", None, later), ("A", 2, later), ("A", 1, later)],
            *[("B", 9, MIDNIGHT), ("B", None, later)],
            item="X",
            dest="D",
        ),
    }

    def update_lead_times(inputs: Tables, settings):
        reported_df = lead_times.reported_routes(inputs, settings)
        return lead_times.with_lead_times(inputs.sourcing, reported_df)

    assert apply(update_lead_times, tables, "source", "minleadtime", "matched") == [
        ("A", 2880, True),
        ("B", None, True),
        ("C", 7, False),
    ]


def test_default_tier_value_for_unpriced_quote_can_override_priced_quote(apply):
    sources = ["1", "2", "3", "00004"]
    keys = [f"LOCAL:RES:{source}->9-202" for source in sources]
    tables = {
        "loc_master": [{"loc": code, "postalcode": code} for code in [*sources, "9"]],
        "sourcing": [
            {"item": "X", "source": source, "dest": "9"} for source in sources
        ],
        "plan_records": [{"target": "cost", "cost": key} for key in keys],
        "lane_rates": rows(
            "source_pc cost_pallet",
            *[("1", 1200), ("1", None), ("2", 1200), ("3", 0), ("4", 1200)],
            dest_pc="9",
        ),
    }
    tier_values = dict(apply(dependents.missing_tiers, tables, "cost", "value"))
    assert [tier_values[key] for key in keys] == [10, Decimal("2.5"), 0, 10]


def test_duplicate_route_yields_duplicate_draws_but_one_resource(apply):
    tables = {"sourcing": rows("item source dest", ("X", "P", "C"), ("X", "P", "C"))}
    assert apply(dependents.missing_draws, tables, "item") == [("X",), ("X",)]
    assert apply(dependents.missing_resources, tables, "res", "loc") == [("P->C", "C")]


def test_resource_costs_deduplicate_by_lane_name_and_skip_null_names(apply):
    key = "LOCAL:RES:A->B->C-202"
    tables = {
        "sourcing": rows(
            "source dest", ("A->B", "C"), ("A", "B->C"), ("", "C"), item="X"
        ),
        "plan_records": rows("cost", [key], [key], [None], target="costtier"),
    }
    resource_costs = apply(
        dependents.missing_resource_costs, tables, "res", "localcost"
    )
    assert resource_costs == [("A->B->C", key)]
    resources = apply(dependents.missing_resources, tables, "res", "loc")
    assert resources == [(None, "C"), ("A->B->C", "B->C"), ("A->B->C", "C")]
