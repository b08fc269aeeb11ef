"""Test the persisted results and idempotency of table maintenance jobs."""

from datetime import timedelta

import pytest

from lanewright import TableStore
from lanewright.plans import single_steps, steps
from lanewright.plans.rebuild import (
    merge_plan_changes,
    get_rebuild_store,
    sourcing_incremental_refresh,
    sourcing_rebuild_diff,
)
from lanewright.plans.upkeep import cost_tier_refresh, stale_sourcing_purge
from lanewright.rates.validity import CURRENT_TABLE, REJECTED_TABLE, lane_rate_upsert
from lanewright.rules.dependents import ROUTE_TARGETS
from lanewright.vocabulary import LABELLED_ROUTE_KEY
from tests.compare import assert_same_rows, run_query, collect_sorted_rows
from tests.networks import MIDNIGHT, MONDAY, rows


@pytest.mark.parametrize("step", steps.FOLLOW_UPS[1:], ids=lambda step: step.name)
def test_insert_preserves_existing_rows_and_is_idempotent(
    spark, untidy_tables, output, step
):
    job = getattr(single_steps, step.name)
    existing_count = len(
        run_query(untidy_tables, f"FROM plan_records WHERE target = '{step.target}'")
    )
    inserted_count = job(spark, untidy_tables, output).count()
    assert inserted_count > 0 and job(spark, untidy_tables, output).isEmpty()
    assert (
        TableStore(spark, output).read(step.target).count()
        == existing_count + inserted_count
    )


def test_lead_time_update_keeps_other_columns_and_reports_conflicts(
    spark, untidy_tables, output
):
    single_steps.min_lead_time_update(spark, untidy_tables, output)
    rerun_df = single_steps.min_lead_time_update(spark, untidy_tables, output)
    assert rerun_df.where("old_minleadtime IS DISTINCT FROM minleadtime").isEmpty()

    store = TableStore(spark, output)
    expected = run_query(untidy_tables, "SELECT * EXCLUDE (minleadtime) FROM sourcing")
    assert_same_rows(
        collect_sorted_rows(store.read("sourcing").drop("minleadtime")), expected
    )
    conflicts = collect_sorted_rows(store.read("transit_time_conflicts"))
    assert_same_rows(conflicts, run_query(untidy_tables, "${transit_time_conflicts}"))


def test_tier_refresh_leaves_one_row_per_key(spark, untidy_tables, output):
    expected = collect_sorted_rows(
        cost_tier_refresh(spark, untidy_tables, output), "cost", "value"
    )
    rerun_df = cost_tier_refresh(spark, untidy_tables, output)
    assert collect_sorted_rows(rerun_df.select("action").distinct()) == [
        ("unchanged",),
        ("untouched",),
    ]
    assert (
        collect_sorted_rows(TableStore(spark, output).read("costtier"), "cost", "value")
        == expected
    )


def test_purge_changes_four_tables_in_one_commit(spark, untidy_tables, output):
    stale_routes = stale_sourcing_purge(spark, untidy_tables, output).collect()
    store = TableStore(spark, output)
    assert store.version == 1
    route_count = len(run_query(untidy_tables, "FROM sourcing"))
    dependent_count = len(
        run_query(untidy_tables, "FROM plan_records WHERE target LIKE 'sourcing%'")
    )
    assert store.count("sourcing") == route_count - sum(
        row.sourcing_rows for row in stale_routes
    )
    assert sum(map(store.count, ROUTE_TARGETS)) == dependent_count - sum(
        row.dependent_rows for row in stale_routes
    )
    assert stale_sourcing_purge(spark, untidy_tables, output).isEmpty()


def test_refresh_replans_only_affected_items_and_matches_full_rebuild(
    spark, network, output
):
    recent_dates = {
        "eff": MONDAY + timedelta(days=100),
        "loaded_at": MIDNIGHT + timedelta(days=100),
    }
    demand_keys = [("quiet", "C"), ("requoted", "C"), ("new", "C")]
    input_dir = network(
        item_master=[{"item": item, "u_stock": "C"} for item, _ in demand_keys],
        loc_master=rows(
            "loc loc_type postalcode",
            ("C", 3, "9"),
            ("P1", 2, "1"),
            ("P2", 2, "2"),
            ("P3", 2, "3"),
        ),
        forecast_units=rows("dmdunit loc", *demand_keys, dmdgroup="ISS"),
        sku_demand=rows("item loc", *demand_keys[:2], category=1, qty=1)
        + rows("item loc", demand_keys[2], category=1, qty=1, **recent_dates),
        production_yield=rows(
            "outputitem loc",
            ("quiet", "P3"),
            ("new", "P3"),
            ("requoted", "P1"),
            ("requoted", "P2"),
        ),
        lane_rates=rows(
            "source_pc dest_pc cost_pallet", ("00002", "9", 5), **recent_dates
        ),
    )
    changes_df = sourcing_incremental_refresh(spark, input_dir, output)
    assert collect_sorted_rows(changes_df, "item", "source", "action") == [
        ("new", "P3", "insert"),
        ("requoted", "P1", "delete"),
        ("requoted", "P2", "insert"),
    ]
    store = get_rebuild_store(spark, output)
    full_plan = run_query(input_dir, "SELECT * EXCLUDE (step) FROM (${rebuilt_routes})")
    assert_same_rows(
        collect_sorted_rows(store.read("sourcing"), *LABELLED_ROUTE_KEY), full_plan
    )
    store.commit(merge_plan_changes(store, changes_df))
    assert_same_rows(
        collect_sorted_rows(store.read("sourcing"), *LABELLED_ROUTE_KEY), full_plan
    )

    sourcing_rebuild_diff(spark, input_dir, output)
    rebuilt_df = get_rebuild_store(spark, output).read("sourcing")
    assert_same_rows(
        collect_sorted_rows(rebuilt_df), collect_sorted_rows(store.read("sourcing"))
    )


def test_refresh_sums_historical_recent_and_undated_demand(spark, network):
    recent_dates = {
        "eff": MONDAY + timedelta(days=100),
        "loaded_at": MIDNIGHT + timedelta(days=100),
    }
    collection_fields = {"loc": "C", "category": 10}
    items = ["cancelled", "repeated", "restored", "blank", "undated"]
    historical = [
        ("cancelled", 5),
        ("repeated", 3),
        ("repeated", 3),
        ("restored", -2),
        (None, 1),
    ]
    recent = [
        ("cancelled", -5),
        ("repeated", -5),
        ("restored", 3),
        ("blank", None),
        ("undated", 0),
    ]
    input_dir = network(
        item_master=rows("item", *zip(items), u_stock="A"),
        loc_master=rows("loc loc_type postalcode", ("C", 3, "9")),
        site_rules=rows("plant", ["P"], ["P"], [None], kind="ZIP", postalcode="9"),
        sku=rows("item", *zip(items * 2), loc="P")
        + rows("item", *zip(items), loc=None),
        sku_demand=rows("item qty", *historical, **collection_fields)
        + rows("item qty", *recent, **collection_fields, **recent_dates)
        + rows("item qty", ("undated", 1), **collection_fields, loaded_at=None),
    )
    assert collect_sorted_rows(
        sourcing_incremental_refresh(spark, input_dir), "item", "dest", "action"
    ) == [
        ("cancelled", "P", "delete"),
        ("restored", "P", "insert"),
        ("undated", "P", "insert"),
    ]


def test_rate_upsert_is_idempotent(spark, untidy_tables, output):
    current_rates = collect_sorted_rows(
        lane_rate_upsert(spark, untidy_tables, output).drop("action")
    )
    assert (
        lane_rate_upsert(spark, untidy_tables, output)
        .where("action <> 'unchanged'")
        .isEmpty()
    )
    store = TableStore(spark, output)
    assert collect_sorted_rows(store.read(CURRENT_TABLE)) == current_rates
    invalid_filter = (
        "(source_pc || dest_pc) IS NULL OR cost_pallet IS NULL OR cost_pallet < 0"
    )
    rejected_rates = run_query(untidy_tables, f"FROM lane_rates WHERE {invalid_filter}")
    assert_same_rows(
        collect_sorted_rows(store.read(REJECTED_TABLE).drop("reason")), rejected_rates
    )


def test_rate_upsert_catches_up_after_long_gap_between_runs(spark, network, output):
    def make_quote(source_pc: str, day: int) -> dict:
        dates = {
            "eff": MONDAY + timedelta(days=day),
            "loaded_at": MIDNIGHT + timedelta(days=day),
        }
        return {"source_pc": source_pc, "dest_pc": "9", "cost_pallet": day, **dates}

    lane_rate_upsert(spark, network(lane_rates=[make_quote("1", 0)]), output)
    input_dir = network(
        lane_rates=[make_quote("1", 0), make_quote("1", 100), make_quote("2", 300)]
    )
    merged_df = lane_rate_upsert(spark, input_dir, output)
    assert collect_sorted_rows(merged_df, "cost_pallet", "action") == [
        (100, "updated"),
        (300, "inserted"),
    ]
