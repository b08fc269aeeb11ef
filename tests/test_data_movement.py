"""What the jobs broadcast, shuffle and write, in a session that the caller brings."""

import re

import pytest

from lanewright import TableStore, Tables
from lanewright.models.transit_times import transit_time_model
from lanewright.network.structure import quickest_supply_paths, relocation_cycles
from lanewright.operators import transport
from lanewright.plain_sql import load_statement
from lanewright.plans import steps
from lanewright.plans.estimates import estimated_cost_sourcing, estimated_lead_time_fill
from lanewright.plans.rebuild import rule_change_impact, sourcing_incremental_refresh
from lanewright.plans.run import LOG_TABLE, Run
from lanewright.reports.decisions import candidate_decisions, unsourced_demand
from lanewright.reports.volumes import backhaul_lanes
from lanewright.rules.dependents import lanes_in_use
from lanewright.session import MAX_FAN_OUT, MAX_GROUP_ROWS
from lanewright.settings import DEFAULT_SETTINGS
from lanewright.sources.scratch import materialize
from lanewright.vocabulary import LABELLED_ROUTE_KEY
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.networks import rows

COMPRESSION_FACTOR_KEY = "spark.sql.sources.fileCompressionFactor"


@pytest.fixture
def session(spark):
    """A session whose broadcast limit the routes exceed in memory, but not by their file's size."""
    own = spark.newSession()
    own.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    return own


@pytest.fixture
def written(spark, monkeypatch):
    """The DataFrames that are written during the test."""
    frames, frame_type = [], type(spark.range(0))
    writer_of = frame_type.write.fget

    def write(frame):
        frames.append(frame)
        return writer_of(frame)

    monkeypatch.setattr(frame_type, "write", property(write))
    return frames


@pytest.fixture
def in_plans(capsys):
    """All matches of a pattern in the physical plans of some DataFrames, without column ids."""

    def find(pattern: str, *frames) -> list[str]:
        for frame in frames:
            frame.explain()
        return re.findall(pattern, re.sub(r"#\d+L?", "", capsys.readouterr().out))

    return find


@pytest.fixture
def without_broadcast(session, untidy_tables, written, in_plans):
    """Check that a job gives the rows of its SQL and broadcasts nothing on the way."""

    def check(job) -> None:
        result = job(session, untidy_tables)
        assert not in_plans("BroadcastExchange", result, *written)
        assert assert_matches_sql(result, untidy_tables, load_statement(job.__name__))

    return check


def test_compression_factor_of_the_owner_is_kept(session, untidy_tables):
    session.conf.set(COMPRESSION_FACTOR_KEY, "2")
    candidate_decisions(session, untidy_tables)
    assert session.conf.get(COMPRESSION_FACTOR_KEY) == "2"


def test_decisions_do_not_broadcast_the_routes(without_broadcast):
    without_broadcast(candidate_decisions)


def test_rewritten_routes_equal_merged_ones(session, network):
    folder = network(
        sourcing=rows(
            "source minleadtime priority",
            *[("P", 7, 1), ("P", 7, 1), ("P", 1440, 2), ("Q", 7, 1), ("R", None, 1)],
            *[("S", 2880, 1), ("T", 7, None), ("", 7, 1), (None, 7, 1)],
            item="X",
            dest="C",
        ),
        transit_times=rows(
            "source transittime",
            *[
                ("P", 1),
                ("P", 1),
                ("Q", None),
                ("R", 3),
                ("S", 2),
                ("U", 1),
                ("", 1),
                (None, 1),
            ],
            item="X",
            dest="C",
        ),
    )

    def retimed(limit: int) -> TableStore:
        session.conf.set(MAX_GROUP_ROWS, limit)
        store = TableStore(session)
        Run(
            Tables.open(session, folder),
            store,
            [steps.LEAD_TIMES],
            DEFAULT_SETTINGS,
            "monday",
        ).advance()
        return store

    merged = retimed(limit=3)
    rewritten = retimed(limit=2)
    assert merged.has_merges("sourcing") and not rewritten.has_merges("sourcing")
    assert collect_sorted_rows(
        rewritten.read(LOG_TABLE), "rows_changed", "rows_after"
    ) == [(6, 9)]
    for table in merged.table_names:
        assert collect_sorted_rows(rewritten.read(table)) == collect_sorted_rows(
            merged.read(table)
        )


def test_reader_of_a_store_does_not_broadcast_its_merged_keys(
    spark, session, output, in_plans
):
    store = TableStore(spark, output)
    records = spark.range(0, 5000, 1, 1)
    records = records.selectExpr("string(id % 50) AS a", "string(id DIV 50) AS b")
    store.start_with(pairs=records)
    store.commit(store.merge("pairs", records, ["a", "b"]))
    assert not in_plans("BroadcastExchange", TableStore(session, output).read("pairs"))


def test_proposal_repeats_only_the_rules_that_it_can_affect(without_broadcast, written):
    without_broadcast(rule_change_impact)
    # The six daily rules, the two optional ones, and the postal-code rule once more.
    assert sum("transmode" in frame.columns for frame in written) == 6 + 2 + 1


def test_unsourced_demand_does_not_broadcast_the_routes(without_broadcast):
    without_broadcast(unsourced_demand)


def test_backhauls_do_not_broadcast_the_preferred_sites(without_broadcast):
    without_broadcast(backhaul_lanes)


@pytest.mark.parametrize(
    "step", [steps.EXCLUSIVE, steps.FIXED, steps.ZIP], ids=lambda s: s.name
)
def test_stock_reaches_its_join_without_being_grouped_first(
    session, untidy_tables, in_plans, step
):
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    routes = step.rows(Tables.open(session, untidy_tables), DEFAULT_SETTINGS)
    above_the_scans = in_plans(r"(?:.*\n){3}.*/sku\.parquet", routes)
    assert above_the_scans and not any(
        "Aggregate" in lines for lines in above_the_scans
    )


@pytest.mark.parametrize(
    "step", [steps.DRAWS, steps.YIELDS, steps.REQUIREMENTS], ids=lambda step: step.name
)
def test_routes_and_their_records_are_shuffled_once_each(
    session, untidy_tables, in_plans, step
):
    missing = step.rows(Tables.open(session, untidy_tables), DEFAULT_SETTINGS)
    assert len(in_plans("Exchange hashpartitioning", missing)) == 2


def test_inserts_of_a_run_share_one_shuffle_of_the_routes(
    session, network, written, in_plans
):
    route = {"item": "X", "dest": "C", "sourcing": "MANUAL"}
    folder = network(
        sourcing=rows("source", *"PPQQRS", [""], [None], **route),
        plan_records=rows(
            "source", *"PPS", [""], [None], target="sourcingdraw", **route
        )
        + rows("source", *"QS", target="sourcingyield", **route)
        + rows("source", *"ST", target="sourcingrequirement", **route),
    )
    tables = Tables.open(session, folder)
    inserts = [steps.DRAWS, steps.YIELDS, steps.REQUIREMENTS]
    changes = Run(
        tables, TableStore(session), inserts, DEFAULT_SETTINGS, "monday"
    ).advance()
    assert [change.count for change in changes] == [5, 5, 7]
    for step, change in zip(inserts, changes):
        alone = step.rows(tables, DEFAULT_SETTINGS)
        assert collect_sorted_rows(change.rows, *alone.columns) == collect_sorted_rows(
            alone
        )
    assert in_plans(r"\w+Join", *written) == ["SortMergeJoin"]


@pytest.mark.parametrize(
    "step",
    [steps.RESOURCES, steps.TIERS, steps.RESOURCE_COSTS],
    ids=lambda step: step.name,
)
def test_lanes_are_shuffled_without_their_long_keys(
    session, untidy_tables, in_plans, step
):
    tables = Tables.open(session, untidy_tables)
    as_in_a_run = tables.knowing(lanes_in_use, materialize(lanes_in_use(tables)))
    missing = step.rows(as_in_a_run, DEFAULT_SETTINGS)
    assert len(in_plans(r"Exchange hashpartitioning\(concat", missing)) == 1
    assert not in_plans(r"Exchange hashpartitioning.*\n.*Project.*concat", missing)


def test_reports_meet_the_locations_once_for_each_end(
    session, untidy_tables, written, in_plans
):
    transit_time_model(session, untidy_tables)
    trips = [frame for frame in written if "actual" in frame.columns]
    assert [len(in_plans("Join ", frame)) for frame in trips] == [2, 1]
    located, quoted = trips
    assert quoted.count() == located.where("miles IS NULL").count() < located.count()


def test_lead_times_are_estimated_without_the_full_records(
    session, network, output, written
):
    folder = network(
        loc_master=rows("loc", "P", "C"),
        sourcing=rows("minleadtime", [None], [0], [7], item="X", dest="C", source="P"),
    )
    filled = estimated_lead_time_fill(session, folder, output)
    stored = TableStore(session, output).read("sourcing")
    assert collect_sorted_rows(filled, "minleadtime") == [(7,), (1440,), (1440,)]
    assert collect_sorted_rows(stored, "minleadtime") == [(7,), (1440,), (1440,)]
    assert not any(
        {"predicted_days", "transmode"} <= set(frame.columns) for frame in written
    )


def test_one_long_problem_does_not_send_the_others_through_price_rounds(
    session, monkeypatch
):
    arcs = [("long", f"C{n}", "P", 1, 1, 9) for n in range(5)] + [
        ("short", "C0", "P", 1, 1, 9)
    ]
    schema = (
        "item string, dest string, source string, cost long, demand long, capacity long"
    )
    price_rounds, priced = transport._price_rounds, []

    def watched(own_arcs, *args):
        priced.extend(collect_sorted_rows(own_arcs.select("item").distinct()))
        return price_rounds(own_arcs, *args)

    monkeypatch.setattr(transport, "_price_rounds", watched)
    flows = transport.allocate(
        session.createDataFrame(arcs, schema), "item", 0, arcs_per_round=2
    )
    assert collect_sorted_rows(flows) == [(*arc[:3], 1) for arc in arcs]
    assert priced == [("long",)]


def test_no_task_of_the_cycle_search_holds_all_routes(without_broadcast):
    without_broadcast(relocation_cycles)


def test_no_task_of_the_path_search_holds_all_routes(without_broadcast):
    without_broadcast(quickest_supply_paths)


def test_ends_of_offers_are_placed_before_they_pair_up(
    session, untidy_tables, written, in_plans
):
    estimated_cost_sourcing(session, untidy_tables)
    (offers,) = [frame for frame in written if "estimate" in frame.columns]
    last_join_first = in_plans(r"Join \[(\w+)", offers)
    assert last_join_first[:4] == ["source_zone", "market", "source_pc", "item"]


def test_each_plan_of_a_refresh_matches_the_forecasts_once(
    session, untidy_tables, written
):
    changes = sourcing_incremental_refresh(session, untidy_tables)
    assert assert_matches_sql(
        changes, untidy_tables, load_statement("sourcing_incremental_refresh")
    )
    files = [file for frame in written for file in frame.inputFiles()]
    assert sum(file.endswith("forecast_units.parquet") for file in files) == 2


def test_plans_of_a_refresh_share_stock_and_earlier_demand(
    session, untidy_tables, written, in_plans
):
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    sourcing_incremental_refresh(session, untidy_tables)
    files = [file for frame in written for file in frame.inputFiles()]
    # For required sources, collecting plants, permits and touched items.
    assert sum(file.endswith("/sku.parquet") for file in files) == 4
    earlier, later = in_plans(
        r"/sku_demand\.parquet.*PushedFilters: (.*category.*)", *written
    )
    assert "LessThan(loaded_at" in earlier and "GreaterThanOrEqual(loaded_at" in later


def test_relocation_search_groups_the_quotes_once(
    session, untidy_tables, written, in_plans
):
    session.conf.set(MAX_FAN_OUT, 1)
    routes = steps.PERMITS.rows(Tables.open(session, untidy_tables), DEFAULT_SETTINGS)
    assert (
        len(
            in_plans(
                r"Exchange hashpartitioning.*(?:dest_co|distance)", routes, *written
            )
        )
        == 1
    )
    routes = routes.select(*LABELLED_ROUTE_KEY)
    assert assert_matches_sql(
        routes, untidy_tables, load_statement("relocation_sources")
    )


@pytest.fixture
def broadcast_inputs(spark, untidy_tables, written, in_plans):
    """The input tables that a job broadcasts in a session that takes every table for small."""
    own = spark.newSession()
    own.conf.set(COMPRESSION_FACTOR_KEY, "1")
    own.conf.set("spark.sql.maxMetadataStringLength", 1000)

    def find(job) -> set[str]:
        result = job(own, untidy_tables)
        to_its_scan = r"- BroadcastExchange.*\n(?:(?!.*(?:Join|Scan|Reused)).*\n)*.*/(\w+)\.parquet"
        return set(in_plans(to_its_scan, result, *written))

    return find


def test_rules_shuffle_routes_that_look_small(broadcast_inputs):
    broadcast = broadcast_inputs(unsourced_demand)
    assert "item_master" in broadcast and "sourcing" not in broadcast


def test_backhauls_shuffle_sites_and_codes_that_look_small(broadcast_inputs):
    assert not broadcast_inputs(backhaul_lanes)


@pytest.mark.parametrize("step", steps.FOLLOW_UPS[1:], ids=lambda step: step.name)
def test_inserts_shuffle_standing_records_that_look_small(broadcast_inputs, step):
    def missing_records(session, folder):
        return step.rows(Tables.open(session, folder), DEFAULT_SETTINGS)

    assert "plan_records" not in broadcast_inputs(missing_records)


def test_cycle_search_shuffles_routes_that_look_small(broadcast_inputs):
    assert not broadcast_inputs(relocation_cycles)


def test_path_search_shuffles_routes_that_look_small(broadcast_inputs):
    assert not broadcast_inputs(quickest_supply_paths)
