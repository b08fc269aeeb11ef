"""Test the physical plan properties that jobs need to scale to large tables."""

import re
import time
from itertools import product

import pytest

from lanewright import Tables, TableStore
from lanewright.plans import steps
from lanewright.plans.single_steps import min_lead_time_update, relocation_sources
from lanewright.reports.freight import freight_spend_as_of
from lanewright.reports.rule_inputs import relocation_lanes_ranked
from lanewright.rules.routing import select_preferred_sites
from lanewright.settings import DEFAULT_SETTINGS
from tests.compare import collect_sorted_rows, get_shuffle_bytes
from tests.networks import rows


@pytest.fixture
def plan_of(spark, untidy_tables, configure, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def explain(build_query) -> str:
        build_query(Tables.open(spark, untidy_tables)).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scan(table: str, plan: str) -> str:
    (scan,) = re.findall(rf"/{table}\.parquet\].*?ReadSchema: \S+", plan, re.DOTALL)
    return scan


@pytest.mark.parametrize(
    "step", [*steps.RULES, *steps.FOLLOW_UPS], ids=lambda step: step.name
)
def test_step_uses_only_equi_joins_and_no_python_udfs(plan_of, step):
    plan = plan_of(lambda tables: step.rows(tables, DEFAULT_SETTINGS))
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python|Arrow", plan
    )


def test_distance_rule_scans_large_tables_once_with_pushdown_and_column_pruning(
    plan_of,
):
    plan = plan_of(lambda tables: steps.MAX_DISTANCE.rows(tables, DEFAULT_SETTINGS))
    demand_scan = find_table_scan("sku_demand", plan)
    assert "EqualTo(category,1)" in demand_scan
    assert demand_scan.endswith(
        "struct<item:string,loc:string,category:int,qty:decimal(12,2)>"
    )
    assert "EqualTo(loc_type,3)" in plan and "EqualTo(u_stock,C)" in plan
    assert "In(dmdgroup" in find_table_scan("forecast_units", plan)
    assert "note" not in find_table_scan("lane_rates", plan)
    assert find_table_scan("sourcing", plan).endswith(
        "struct<item:string,dest:string,source:string>"
    )


def test_top_row_is_selected_before_shuffle(plan_of):
    plan = plan_of(lambda tables: select_preferred_sites(tables.sourcing))
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    "step", [steps.MAX_DISTANCE, steps.PERMITS], ids=lambda step: step.name
)
def test_candidates_beyond_max_source_limit_are_pruned_before_shuffle(plan_of, step):
    assert re.search(
        r"\), 5, Partial", plan_of(lambda tables: step.rows(tables, DEFAULT_SETTINGS))
    )


def test_as_of_prices_use_forward_fill_instead_of_range_join(plan_of):
    plan = plan_of(lambda tables: freight_spend_as_of(tables.spark, tables))
    assert "last(quote" in plan and set(re.findall("Join condition: (.*)", plan)) == {
        "None"
    }


@pytest.mark.parametrize("job", [relocation_sources, relocation_lanes_ranked])
def test_relocation_shuffle_scales_with_lanes_not_site_pairs(
    spark, network, configure, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    sites = [f"{i:05d}" for i in range(2000)]
    lanes = list(zip(sites, sites[1:] + sites[:1]))
    input_dir = network(
        item_master=rows("item u_stock", ("1RU", "C")),
        loc_master=rows(
            "loc postalcode", *zip(sites, sites), loc_type=4, u_area="NA", u_max_src=2
        ),
        sku=rows("loc", *zip(sites), item="1RU"),
        site_rules=rows(
            "loc res", *product(sites, ["1RUSOURCE", "1RUDEST"]), kind="SITE", status=1
        ),
        lane_rates=rows("source_pc dest_pc", *lanes, distance=10),
    )
    start = time.time()
    assert collect_sorted_rows(job(spark, input_dir), "source", "dest") == lanes
    # A cross join of sites would shuffle at least one byte per pair, or 2000 bytes per lane.
    assert get_shuffle_bytes(spark, since=start) < 1000 * len(lanes)


def test_lead_time_update_writes_only_changed_routes(spark, network, output):
    input_dir = network(
        sourcing=rows("source", *"PQRSTUVW", item="X", dest="C", minleadtime=1440),
        transit_times=rows(
            "source transittime", ("P", 1), ("Q", 2), item="X", dest="C"
        ),
    )
    min_lead_time_update(spark, input_dir, output)
    assert (
        TableStore(spark, output).read("sourcing").where("minleadtime = 2880").count()
        == 1
    )
    assert spark.read.parquet(f"{output}/sourcing/*").count() == 8 + 1
