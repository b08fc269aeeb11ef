"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from math import ceil, floor

import pytest

from lanewright.rates.audits import QUANTILES, approx_rate_quantiles
from lanewright.reports.sketches import approx_customer_reach, approx_heavy_demand_keys
from tests.compare import assert_same_rows, run_query, collect_sorted_rows
from tests.networks import MONDAY, rows


@pytest.fixture(params=["untidy_tables", "medium_tables", "empty_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_customer_reach_approximates_exact_distinct_count(spark, folder):
    sql = """
        SELECT u_materialcode, period, count(DISTINCT loc)
        FROM (SELECT *, unnest([strftime(eff, '%Y-%m'), 'ALL']) AS period FROM (${orders}))
        JOIN item_master USING (item)
        WHERE category = 1 AND loc IS NOT NULL AND u_materialcode IS NOT NULL
        GROUP BY ALL
    """
    exact = sorted(run_query(folder, sql))
    estimated = collect_sorted_rows(approx_customer_reach(spark, folder))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert all(
        abs(a[2] - b[2]) <= max(2, 0.05 * b[2]) for a, b in zip(estimated, exact)
    )


def test_incremental_load_merges_into_stored_sketches(spark, network, output):
    def load_orders(*orders: tuple) -> list[tuple]:
        input_dir = network(
            item_master=rows("item u_materialcode", ("X", "M")),
            sku_demand=rows("loc eff", *orders, item="X", category=1, qty=1),
        )
        return collect_sorted_rows(
            approx_customer_reach(spark, input_dir, output), "period", "customers"
        )

    load_orders(("a", MONDAY), ("b", MONDAY))
    reach = load_orders(("b", MONDAY), ("c", MONDAY), ("a", MONDAY.replace(month=2)))
    assert reach == [("2025-01", 3), ("2025-02", 1), ("ALL", 3)]


def test_quantiles_are_quoted_prices_within_rank_error(spark, folder):
    sql = """
        SELECT coalesce(source_co, 'UNKNOWN'), coalesce(dest_co, 'UNKNOWN'), distance // 200 * 200,
               list(cost_pallet ORDER BY cost_pallet)
        FROM (SELECT DISTINCT * FROM lane_rates WHERE distance > 0 AND cost_pallet > 0)
        GROUP BY ALL
    """
    prices_by_group = {row[:3]: row[3] for row in run_query(folder, sql)}
    estimated = approx_rate_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in estimated) == sorted(prices_by_group)
    for row in estimated:
        prices = prices_by_group[row[:3]]
        assert row.rates == len(prices)
        for name, quantile in QUANTILES.items():
            min_rank = floor((quantile - 0.005) * row.rates)
            max_rank = ceil((quantile + 0.005) * row.rates)
            assert row[name] in prices[max(min_rank - 1, 0) : max_rank]


def test_heavy_hitters_are_exactly_the_keys_meeting_the_threshold(spark, folder):
    sql = """
        SELECT dimension, code, count(*) FROM sku_demand UNPIVOT (code FOR dimension IN (item, loc))
        GROUP BY ALL HAVING 200 * count(*) >= (SELECT count(*) FROM sku_demand)
    """
    assert_same_rows(
        collect_sorted_rows(approx_heavy_demand_keys(spark, folder)),
        run_query(folder, sql),
    )
