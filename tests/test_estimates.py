"""Tests that jobs use stored models without retraining and make only their documented changes."""

from math import dist

from lanewright import TableStore
from lanewright.models.lane_costs import lane_cost_model
from lanewright.network.geography import (
    CENTRE_TABLE,
    PROPOSAL_TABLE,
    zone_default_plants,
)
from lanewright.plans.estimates import estimated_cost_sourcing, estimated_lead_time_fill
from lanewright.vocabulary import LABELLED_ROUTE_KEY
from tests.compare import assert_same_rows, run_query, collect_sorted_rows
from tests.networks import rows


def test_estimates_do_not_change_fully_quoted_selections(
    spark, small_tables, output, tmp_path
):
    model_dir = str(tmp_path / "model")
    lane_cost_model(spark, small_tables, model_dir)
    candidates_pdf = estimated_cost_sourcing(
        spark, small_tables, output, model_dir
    ).toPandas()
    assert TableStore(spark, model_dir).version == 1
    assert len(candidates_pdf) == len(run_query(small_tables, "${issue_candidates}"))

    def get_routes(label_col: str) -> set[tuple]:
        return set(
            candidates_pdf[["item", "dest", "source", label_col]]
            .dropna()
            .itertuples(index=False)
        )

    cost_routes_sql = (
        "SELECT * EXCLUDE (step) FROM (${added_routes}) WHERE step IN (2, 3)"
    )
    assert get_routes("old_label") == set(run_query(small_tables, cost_routes_sql))
    assert get_routes("new_label") <= set(
        collect_sorted_rows(
            TableStore(spark, output).read("sourcing"), *LABELLED_ROUTE_KEY
        )
    )
    quoted_pdf = candidates_pdf.groupby(["item", "dest"]).filter(
        lambda group: group.quoted_cost.notna().all()
    )
    assert quoted_pdf.old_label.equals(quoted_pdf.new_label)
    priced_pdf = candidates_pdf[
        (candidates_pdf.quoted_cost > 0) & (candidates_pdf.distance > 0)
    ]
    assert (priced_pdf.estimate / priced_pdf.quoted_cost - 1).abs().median() < 0.2
    assert candidates_pdf.estimate.min() > 0


def test_prefers_nearby_unquoted_plant_over_distant_quoted_plant(spark, network):
    quotes = [("00009", "00008", miles, 2 * miles) for miles in range(50, 900, 10)]
    input_dir = network(
        item_master=rows("item u_stock", ("X", "C")),
        loc_master=rows(
            "loc loc_type postalcode lat",
            ("C", 3, "1", 40.0),
            ("far", 2, "2", 45.0),
            ("near", 2, "3", 41.0),
            lon=-90.0,
        ),
        sku_demand=rows("item loc category qty", ("X", "C", 1, 1)),
        forecast_units=rows("dmdunit loc dmdgroup", ("X", "C", "ISS")),
        production_yield=rows("loc", ("far",), ("near",), outputitem="X"),
        lane_rates=rows(
            "source_pc dest_pc distance cost_pallet", *quotes, ("2", "1", 400, 800)
        ),
    )
    model_dir = TableStore(spark).folder
    lane_cost_model(spark, input_dir, model_dir, test_days=-1)
    far, near = (
        estimated_cost_sourcing(spark, input_dir, model=model_dir)
        .sort("source")
        .collect()
    )
    assert (
        (far.old_label, far.new_label)
        == (near.new_label, near.old_label)
        == ("ISS3CLOSEST", None)
    )
    assert 150 < near.estimate < 180


def test_only_missing_lead_times_are_imputed(spark, untidy_tables, output):
    filled_rows = estimated_lead_time_fill(spark, untidy_tables, output).collect()
    daily_run_sql = "SELECT item, dest, source, d.sourcing, minleadtime FROM (${daily_sourcing_run}) d"
    assert_same_rows(
        [row[:5] for row in filled_rows], run_query(untidy_tables, daily_run_sql)
    )
    reported_sql = "SELECT item, dest, source FROM (${winning_reports}) WHERE transittime IS NOT NULL"
    reported_routes = set(run_query(untidy_tables, reported_sql))
    known_locations = {loc for loc, *_ in run_query(untidy_tables, "FROM loc_master")}
    for item, dest, source, _, old_minutes, basis, days, minutes in filled_rows:
        assert (days is not None) == ({dest, source} <= known_locations)
        if (item, dest, source) in reported_routes:
            assert (basis, minutes) == ("reported", old_minutes)
        elif days is None or (old_minutes or 0) > 0:
            assert (basis, minutes) == ("kept", old_minutes)
        else:
            assert (basis, minutes) == (
                "estimated",
                1440 * int(days + 0.5) * (days >= 1),
            )
    assert {row.basis for row in filled_rows} == {"reported", "kept", "estimated"}
    stored_rows = collect_sorted_rows(
        TableStore(spark, output).read("sourcing"), *LABELLED_ROUTE_KEY, "minleadtime"
    )
    assert_same_rows(stored_rows, [(*row[:4], row.minleadtime) for row in filled_rows])


def test_assigns_zone_default_plant_to_each_postal_code(spark, network, output):
    customers = [
        ("a", "1", 10.0),
        ("b", "00001", 12.0),
        ("c", "2", 50.0),
        ("idle", "3", 45.0),
        ("lost", None, 9.0),
    ]
    plants = [("north", 49.0), ("south", 8.0), ("tied", 12.0), ("unfit", 10.0)]
    input_dir = network(
        item_master=rows("item u_stock", ("used", "A"), ("ready", "C")),
        loc_master=rows("loc postalcode lat", *customers, loc_type=3, lon=1.0)
        + rows("loc lat", *plants, loc_type=2, lon=1.0),
        sku=rows(
            "item loc",
            ("used", "north"),
            ("used", "south"),
            ("used", "tied"),
            ("ready", "unfit"),
        ),
        sku_demand=rows("loc", "a", "c", category=10, qty=1),
        site_rules=rows(
            "postalcode plant",
            ("1", "south"),
            ("1", "tied"),
            ("2", "south"),
            kind="ZIP",
        ),
    )
    proposals_df = zone_default_plants(spark, input_dir, output)
    assert collect_sorted_rows(
        proposals_df, "postalcode", "customers", "plant", "change", "lat", "centre_lat"
    ) == [
        ("00001", 2, "south", "kept", 11, 10),
        ("00002", 1, "north", "moved", 50, 50),
        ("00003", 1, "north", "new", 45, 50),
    ]
    store = TableStore(spark, output)
    assert store.count("site_rules") == store.count(PROPOSAL_TABLE) == 3
    assert store.read(PROPOSAL_TABLE).dtypes == store.read("site_rules").dtypes


def test_stored_centres_are_used_without_refitting(spark, untidy_tables, output):
    store = TableStore(spark, output)
    centres = [(0, 30.0, -60.0), (1, -20.0, 70.0)]
    centres_df = spark.createDataFrame(
        centres, "zone int, centre_lat double, centre_lon double"
    )
    store.commit(store.replace(CENTRE_TABLE, centres_df))
    for row in zone_default_plants(spark, untidy_tables, centres=output).collect():
        assert row[4:7] == min(
            centres, key=lambda centre: dist(centre[1:], (row.lat, row.lon))
        )
    store.commit(store.replace(CENTRE_TABLE, centres_df.limit(0)))
    unassigned_df = zone_default_plants(spark, untidy_tables, centres=output)
    assert set(collect_sorted_rows(unassigned_df, "zone", "plant", "change")) == {
        (None, None, "no_plant")
    }
