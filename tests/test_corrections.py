"""Tests for stored plan corrections on hand-computed cases: preserved data and idempotency."""

from lanewright import TableStore
from lanewright.plans.corrections import (
    limit_enforcement,
    orphan_record_purge,
    route_code_repair,
)
from lanewright.plans.run import load_stored_plan
from lanewright.plans.upkeep import dependent_integrity, repeated_route_purge
from lanewright.reports.decisions import limit_violations
from lanewright.vocabulary import LABELLED_ROUTE_KEY, ROUTE_KEY
from tests.compare import assert_same_rows, run_query, collect_sorted_rows
from tests.networks import rows


def test_route_purge_removes_only_exact_duplicates(spark, network, output):
    routes = rows(
        "source priority",
        *[("P", 1)] * 3,
        ("P", 2),
        ("Q", None),
        ("Q", None),
        ("R", 1),
        item="X",
        dest="C",
    )
    input_dir = network(sourcing=routes)
    report_df = repeated_route_purge(spark, input_dir, output)
    assert collect_sorted_rows(report_df, "source", "rows_kept", "rows_deleted") == [
        ("P", 2, 2),
        ("Q", 1, 1),
    ]
    stored_df = TableStore(spark, output).read("sourcing")
    assert collect_sorted_rows(stored_df, "source", "priority") == [
        ("P", 1),
        ("P", 2),
        ("Q", None),
        ("R", 1),
    ]
    assert repeated_route_purge(spark, input_dir, output).isEmpty()


def test_orphan_purge_removes_only_orphans_in_one_commit(spark, untidy_tables, output):
    orphan_record_purge(spark, untidy_tables, output)
    assert TableStore(spark, output).version == 1
    remaining_issues_df = dependent_integrity(
        spark, load_stored_plan(spark, untidy_tables, output)
    )
    assert_same_rows(
        collect_sorted_rows(remaining_issues_df),
        run_query(
            untidy_tables, "FROM (${dependent_integrity}) WHERE problem <> 'orphan'"
        ),
    )
    rerun_df = orphan_record_purge(spark, untidy_tables, output)
    assert rerun_df.where("rows_before <> rows_after").isEmpty()


def test_code_repair_updates_all_keys_and_preserves_other_values(
    spark, network, output
):
    input_dir = network(
        item_master=rows("item", ("X",)),
        loc_master=rows("loc", ("P",), ("C",), ("D",), ("d",)),
        sourcing=rows(
            "item source dest priority",
            ("x", "p ", "C", 1),
            ("x ", "p ", "C", 2),
            ("X", "P", "D", 3),
            ("X", "p", "D", 4),
            ("X", "nowhere", "d", 5),
        ),
        plan_records=[
            *rows("target res source dest", ("res", "p ->C", "wrong", "wrong")),
            *rows("target cost value", ("costtier", "LOCAL:RES:p ->C-202", 7)),
            *rows("target cost res", ("rescost", "LOCAL:RES:p->D-202", "p->D")),
            *rows(
                "target item source dest sourcing",
                ("sourcingrequirement", "X", "p", "D", "MANUAL"),
            ),
        ],
    )
    report_df = route_code_repair(spark, input_dir, output)
    assert collect_sorted_rows(report_df.where("action = 'merged'"), "old_key") == [
        ("X|D|p|MANUAL",),
        ("x|C|p |MANUAL",),
    ]
    store = TableStore(spark, output)
    assert store.version == 1
    assert collect_sorted_rows(store.read("sourcing"), *ROUTE_KEY, "priority") == [
        ("X", "C", "P", 2),
        ("X", "D", "P", 3),
        ("X", "d", "nowhere", 5),
    ]
    assert collect_sorted_rows(store.read("res"), "res", "source", "loc") == [
        ("P->C", "P", "C")
    ]
    assert collect_sorted_rows(store.read("costtier"), "cost", "value") == [
        ("LOCAL:RES:P->C-202", 7)
    ]
    assert collect_sorted_rows(store.read("rescost"), "localcost", "res") == [
        ("LOCAL:RES:P->D-202", "P->D")
    ]
    assert collect_sorted_rows(store.read("sourcingrequirement"), "source", "res") == [
        ("P", "P->D")
    ]
    assert route_code_repair(spark, input_dir, output).isEmpty()


def test_limit_enforcement_adds_permitted_route_when_all_are_removed(
    spark, network, output
):
    customers = [("bound",), ("free",), ("stuck",), ("served",)]
    input_dir = network(
        item_master=rows("item u_stock", ("X", "C")),
        loc_master=rows("loc", *customers, loc_type=3)
        + rows("loc", "P", "Q", "R", loc_type=2),
        sku=rows("loc", ("bound",), "R", item="X"),
        sku_demand=rows("loc", *customers, item="X", category=1, qty=1),
        forecast_units=rows("loc", *customers, dmdunit="X", dmdgroup="ISS"),
        production_yield=rows("loc", "P", "Q", outputitem="X"),
        source_limits=rows(
            "loc mandatory_loc", ("bound", "R"), ("stuck", "R"), item="X"
        )
        + rows("loc forbidden_loc", ("free", "P"), ("served", "P"), item="X"),
        sourcing=rows("dest", *customers, item="X", source="P")
        + rows("item dest source", ("X", "served", "R")),
    )
    report_df = limit_enforcement(spark, input_dir, output)
    assert collect_sorted_rows(report_df.where("action = 'stranded'"), "dest") == [
        ("stuck",)
    ]
    plan = load_stored_plan(spark, input_dir, output)
    assert collect_sorted_rows(plan.sourcing, *LABELLED_ROUTE_KEY, "transmode") == [
        ("X", "bound", "R", "ISS1EXCL", "TRUCK"),
        ("X", "free", "Q", "ISS3CLOSEST", "TRUCK"),
        ("X", "served", "R", "MANUAL", None),
    ]
    assert limit_violations(spark, plan).isEmpty()
    assert limit_enforcement(spark, input_dir, output).isEmpty()
