"""Capacity allocation must satisfy all constraints exactly and stay within its cost tolerance."""

import random
from collections import Counter, defaultdict
from math import dist

import pytest
from lanewright.operators.transport import allocate
from lanewright.session import MAX_GROUP_ROWS
from tests.optimum import solve_min_cost_flow

ARC_SCHEMA = (
    "item string, dest string, source string, cost long, demand long, capacity long"
)


def assert_valid_allocation(
    arcs: list[tuple], flows: dict[tuple, int], excess_percent: int
) -> None:
    arcs_by_item = defaultdict(list)
    for arc in arcs:
        arcs_by_item[arc[0]].append(arc)
    for item_arcs in arcs_by_item.values():
        demand = {arc[1]: arc[4] for arc in item_arcs}
        capacity = {arc[2]: arc[5] for arc in item_arcs}
        received = Counter()
        shipped = Counter()
        total_cost = 0
        for item, dest, source, cost, *_ in item_arcs:
            qty = flows.get((item, dest, source), 0)
            assert qty >= 0
            received[dest] += qty
            shipped[source] += qty
            total_cost += qty * cost
        assert received <= Counter(demand) and shipped <= Counter(capacity)
        assert shipped.total() == min(sum(demand.values()), sum(capacity.values()))
        assert 100 * total_cost <= (100 + excess_percent) * solve_min_cost_flow(
            item_arcs
        )


def make_item_arcs(
    item: str, num_dests: int, num_sources: int, supply_ratio: float, costs: list
) -> list[tuple]:
    """Build arcs with a third of the demand at one dest; ``supply_ratio`` is capacity / demand."""
    rng = random.Random(item)
    demand = [rng.randint(1, 900) for _ in range(num_dests)]
    demand[0] += sum(demand) // 2
    total_capacity = int(supply_ratio * sum(demand))
    bounds = [
        0,
        *sorted(rng.randint(0, total_capacity) for _ in range(num_sources - 1)),
        total_capacity,
    ]
    return [
        (
            item,
            f"d{d}",
            f"s{s}",
            rng.choice(costs),
            demand[d],
            bounds[s + 1] - bounds[s],
        )
        for d in range(num_dests)
        for s in range(num_sources)
    ]


def run_allocation(spark, arcs: list[tuple], **options) -> dict[tuple, int]:
    flows = allocate(
        spark.createDataFrame(arcs, ARC_SCHEMA), "item", 0.01, **options
    ).collect()
    return {(row.item, row.dest, row.source): row.qty for row in flows}


def test_small_items_are_solved_exactly(spark):
    rng, arcs = random.Random(8), []
    for i in range(300):
        costs = rng.choice([[0, 1], [0, 5, 999, 999], list(range(100))])
        shape = (
            rng.randint(1, 9),
            rng.randint(1, 7),
            rng.choice([0, 0.001, 0.5, 1, 1.1, 3]),
        )
        arcs += make_item_arcs(f"item{i}", *shape, costs)
    assert_valid_allocation(arcs, run_allocation(spark, arcs), excess_percent=0)


def test_items_with_pooled_dests_are_solved_within_tolerance(spark):
    arcs = make_item_arcs("free", 250, 4, 1.2, [0, 0, 0, 7])
    arcs += make_item_arcs("many plants", 3, 200, 1.5, list(range(300, 1000)))
    for supply_ratio in (0.00002, 0.6, 1, 1.3):
        arcs += make_item_arcs(
            f"supply {supply_ratio}", 250, 4, supply_ratio, list(range(300, 1000))
        )
    assert_valid_allocation(
        arcs, run_allocation(spark, arcs, arcs_per_round=250), excess_percent=1
    )


def test_tight_capacity_allocation_is_independent_of_max_group_rows(spark, configure):
    rng = random.Random(9)
    plants, customers = (
        [(rng.random(), rng.random()) for _ in range(n)] for n in (40, 200)
    )
    demand = [rng.randint(1, 900) for _ in customers]
    arcs = [
        (
            "X",
            f"d{d}",
            f"s{s}",
            int(1000 * dist(customer, plant)),
            demand[d],
            11 * sum(demand) // 400,
        )
        for d, customer in enumerate(customers)
        for s, plant in enumerate(plants)
    ]
    baseline = run_allocation(spark, arcs)
    configure({MAX_GROUP_ROWS: 50})
    assert run_allocation(spark, arcs) == baseline
    assert_valid_allocation(arcs, baseline, excess_percent=0)
    assert_valid_allocation(
        arcs, run_allocation(spark, arcs, arcs_per_round=50), excess_percent=1
    )
