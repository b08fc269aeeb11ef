"""Tests that models outperform their baselines on held-out rows without data leakage."""

import math
from datetime import timedelta
from statistics import median

import pytest

from lanewright import Tables, TableStore
from lanewright.models.demand import ERROR_TABLE, item_demand_forecast
from lanewright.models.lane_costs import estimate_costs, lane_cost_model
from lanewright.models.transit_times import estimate_days, transit_time_model
from tests.compare import assert_same_rows, run_query, collect_sorted_rows
from tests.networks import MONDAY, make_messy_network

QUOTES_SQL = """
    SELECT DISTINCT rate_id,
           CASE WHEN coalesce(cost_pallet, 0) <= 0 THEN 'unpriced'
                WHEN eff < (SELECT max(eff) - 56 FROM lane_rates) THEN 'train' ELSE 'test' END,
           cost_pallet::DOUBLE
    FROM lane_rates WHERE distance > 0
"""

KNOWN_ENDPOINTS_FILTER = (
    "source IN (SELECT loc FROM loc_master) AND dest IN (SELECT loc FROM loc_master)"
)

REPORTS_SQL = f"""
    SELECT item, dest, source, transittime::DOUBLE,
           loaded_at >= (SELECT max(loaded_at) - INTERVAL 56 DAY FROM transit_times)
    FROM (SELECT DISTINCT * FROM transit_times)
    WHERE transittime > 0 AND item IS NOT NULL AND {KNOWN_ENDPOINTS_FILTER}
"""

HELD_OUT_WEEKS_SQL = """
    WITH start AS (SELECT date_trunc('week', max(eff))::DATE - 21 FROM sku_demand),
    dated AS (
        SELECT item, category, qty, date_trunc('week', eff)::DATE AS own_week,
               (FROM start) + unnest([0, 7, 14, 21]) AS week
        FROM (${orders}) SEMI JOIN item_master USING (item) WHERE category IN (1, 10)
    )
    SELECT item, category, week, sum(if(own_week = week, qty, 0)),
           sum(if(own_week = (FROM start) - 7, qty, 0))
    FROM dated GROUP BY ALL HAVING min(own_week) < (FROM start)
"""


@pytest.fixture(params=["small_tables", "untidy_tables", "empty_tables"])
def folder(request) -> str:
    """Return each input directory. Only small_tables has enough signal for accuracy checks."""
    return request.getfixturevalue(request.param)


def test_lane_costs(spark, folder, small_tables, output):
    quotes = run_query(folder, QUOTES_SQL)
    result_rows = collect_sorted_rows(lane_cost_model(spark, folder, output))
    assert [row[:2] for row in result_rows] == sorted(
        row[:2] for row in quotes if row[1] != "train"
    )
    predictions = {rate_id: cost for rate_id, _, cost in result_rows}
    assert all(0 < cost < math.inf for cost in predictions.values())
    if folder != small_tables:
        return
    test_costs = {rate_id: cost for rate_id, split, cost in quotes if split == "test"}
    baseline = median(cost for _, split, cost in quotes if split == "train")
    error = median(
        abs(predictions[rate_id] / cost - 1) for rate_id, cost in test_costs.items()
    )
    assert error <= 0.2 and error < median(
        abs(baseline / cost - 1) for cost in test_costs.values()
    )

    store = TableStore(spark, output)
    metrics = store.read("lane_cost_model_errors").first()
    assert metrics.model_relative_error == pytest.approx(error, abs=0.01)
    rescored_df = estimate_costs(Tables.open(spark, folder).lane_rates, store)
    rescored_costs = dict(collect_sorted_rows(rescored_df, "rate_id", "predicted_cost"))
    assert all(
        rescored_costs[rate_id] == pytest.approx(predictions[rate_id])
        for rate_id in test_costs
    )


def test_transit_times(spark, folder, small_tables, output):
    reports = run_query(folder, REPORTS_SQL)
    result_df = transit_time_model(spark, folder, output)
    existing_routes = set(
        run_query(
            folder,
            f"SELECT item, dest, source FROM sourcing WHERE {KNOWN_ENDPOINTS_FILTER}",
        )
    )
    unreported_routes = {
        (*route, "unreported")
        for route in existing_routes - {row[:3] for row in reports}
    }
    test_routes = {(*row[:3], "test") for row in reports if row[4]}
    assert collect_sorted_rows(result_df.drop("predicted_days")) == sorted(
        unreported_routes | test_routes
    )
    predictions = {row[:3]: row[4] for row in collect_sorted_rows(result_df)}
    assert all(0 <= days < math.inf for days in predictions.values())
    if folder != small_tables:
        return
    baseline = median(row[3] for row in reports if not row[4])
    error = median(abs(predictions[row[:3]] - row[3]) for row in reports if row[4])
    assert error <= 0.5 * median(abs(baseline - row[3]) for row in reports if row[4])

    tables = Tables.open(spark, folder)
    store = TableStore(spark, output)
    rescored_df = estimate_days(tables, result_df.drop("predicted_days"), store)
    assert_same_rows(collect_sorted_rows(rescored_df), collect_sorted_rows(result_df))


def test_demand_forecast(spark, folder, small_tables, output):
    held_out_weeks = sorted(run_query(folder, HELD_OUT_WEEKS_SQL))
    result_rows = collect_sorted_rows(item_demand_forecast(spark, folder, output))
    assert [row[:4] for row in result_rows] == [row[:4] for row in held_out_weeks]
    assert all(0 <= row[4] < math.inf for row in result_rows)
    if folder != small_tables:
        return
    error, last_week_error = (
        sum(abs(float(row[3]) - float(row[4])) for row in rows)
        for rows in (result_rows, held_out_weeks)
    )
    zero_forecast_error = float(sum(row[3] for row in held_out_weeks))
    assert error < min(last_week_error, zero_forecast_error)
    metrics = TableStore(spark, output).read(ERROR_TABLE).first()
    assert tuple(metrics) == pytest.approx(
        (error, last_week_error, zero_forecast_error)
    )


@pytest.mark.parametrize(
    ("job", "table", "value", "when", "held_out_from"),
    [
        (lane_cost_model, "lane_rates", "cost_pallet", "eff", 64),
        (transit_time_model, "transit_times", "transittime", "loaded_at", 34),
        (item_demand_forecast, "sku_demand", "qty", "eff", 98),
    ],
)
def test_held_out_values_do_not_leak_into_predictions(
    spark, network, untidy_tables, job, table, value, when, held_out_from
):
    modified_tables = make_messy_network(seed=1)
    cutoff_ordinal = (MONDAY + timedelta(days=held_out_from)).toordinal()
    for row in modified_tables[table]:
        if (
            row.get(when, MONDAY).toordinal() >= cutoff_ordinal
            and float(row[value] or 0) > 0
        ):
            row[value] = 77
    before_df, after_df = (
        job(spark, input_dir)
        for input_dir in (untidy_tables, network(**modified_tables))
    )
    assert_same_rows(
        collect_sorted_rows(after_df.drop("actual_qty")),
        collect_sorted_rows(before_df.drop("actual_qty")),
    )
