"""Minimum-cost allocation of demand to limited capacity, for many independent problems at once.

A problem that fits in one task is solved exactly. Larger ones use iterative pricing (aggregation
with refinement; Zipkin, 1980):

1. Aggregate destinations into a bounded number of pools and solve the reduced problem exactly.
2. Disaggregate each pool's flows to its destinations.
3. Use the sources' shadow prices to compute each destination's regret: what it would save with
   an unconstrained choice. The total regret bounds the optimality gap.
4. While the gap exceeds the tolerance, move the highest-regret destinations to new pools.

A task therefore holds pools times sources arcs, regardless of the number of destinations.
Quantities and costs are integers, so all totals are exact.
"""

from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    greatest,
    least,
    xxhash64,
)

from lanewright.operators.groups import Arrays, solve_each
from lanewright.operators.joins import lookup_join, union_all
from lanewright.operators.ranking import top_n_per_group, running_totals
from lanewright.operators.transport_solver import TransportSolver
from lanewright.session import configured
from lanewright.sources.scratch import IterationState, materialize

# Fixed-point scale for a pool's mean cost.
_SCALE_FACTOR = 1024

_TRANSPOSED_COLUMNS = [
    ("dest", "source"),
    ("source", "dest"),
    ("demand", "capacity"),
    ("capacity", "demand"),
]


def allocate(
    arcs: DataFrame, problem: str, tolerance: float, *, arcs_per_round: int = 100_000
) -> DataFrame:
    """Allocate as much as demand and capacity allow, within ``tolerance`` of the minimum cost.

    ``arcs`` has a row for every ``dest`` and ``source`` pair of a problem, with a non-negative
    ``cost``, the destination's ``demand`` and the source's ``capacity``. The result has
    ``problem``, ``dest``, ``source`` and a positive ``qty``.

    Each round may add ``arcs_per_round`` pooled arcs per problem, or one pool per source if more.
    """
    usable_arcs = arcs.where("demand > 0 AND capacity > 0")
    usable_arcs = materialize(
        usable_arcs.select(problem, "dest", "source", "cost", "demand", "capacity")
    )
    # Sources and destinations are symmetric, so transpose where needed to pool the larger side.
    num_sources = count_distinct("source")
    num_dests = expr("count(*) DIV count(DISTINCT source)")
    sizes = usable_arcs.groupBy(problem).agg(
        (num_sources > num_dests).alias("_swap"),
        least(num_sources, num_dests).alias("width"),
        greatest(num_sources, num_dests).alias("length"),
    )
    is_large = col("length") > _pools_per_round(arcs_per_round)
    shapes = IterationState(sizes, is_large)

    def transpose_if_needed(rows: DataFrame, problems: DataFrame) -> DataFrame:
        swapped_cols = {
            a: expr(f"if(_swap, {b}, {a})")
            for a, b in _TRANSPOSED_COLUMNS
            if a in rows.columns
        }
        return (
            rows.join(problems, problem)
            .withColumns(swapped_cols)
            .drop("_swap", "length")
        )

    # Small problems use one pool per destination, so they need no disaggregation or refinement.
    small_problems = transpose_if_needed(
        usable_arcs, shapes.rows.where(~is_large)
    ).withColumn("pool", xxhash64("dest"))
    flows = (
        _solve_pools(small_problems, problem)
        .where("qty > 0")
        .select(problem, "dest", "source", "qty")
    )
    if shapes.pending:
        large_problems = materialize(
            transpose_if_needed(usable_arcs, shapes.rows.where(is_large))
        )
        # Up to this threshold, Spark applies a skewed problem's top-N limit before the shuffle.
        group_limit_conf = {
            "spark.sql.optimizer.windowGroupLimitThreshold": str(arcs_per_round)
        }
        with configured(arcs.sparkSession, group_limit_conf):
            flows = flows.unionByName(
                _price_rounds(large_problems, problem, tolerance, arcs_per_round)
            )
    return transpose_if_needed(flows, shapes.rows).select(*flows.columns)


def _pools_per_round(budget: int) -> Column:
    return expr(f"greatest(width, {budget} / width)")


def _price_rounds(
    arcs: DataFrame, problem: str, tolerance: float, budget: int
) -> DataFrame:
    dest_key = [problem, "width", "dest", "demand"]
    # Initially the highest-demand destinations get their own pools; the rest pool by cheapest source.
    candidates = arcs.groupBy(*dest_key).agg(
        expr("xxhash64(min(struct(cost, source)).source) AS pool")
    )
    candidates = candidates.selectExpr(
        "*", "xxhash64(-1, dest) AS wish", "demand AS regret"
    )
    assignments = IterationState(_reassign_pools(candidates, problem, budget))
    converged_flows = []
    for iteration in count():
        if not assignments.pending:
            return union_all(converged_flows)
        active_arcs = lookup_join(arcs, assignments.rows, dest_key)
        solution = materialize(_solve_pools(active_arcs, problem))
        flows = materialize(_disaggregate_flows(solution, assignments.rows, problem))
        regrets = materialize(_compute_regrets(active_arcs, solution, flows, dest_key))
        is_converged = F.sum("regret") <= tolerance * (F.sum("spent") - F.sum("regret"))
        unconverged = (
            regrets.groupBy(problem).agg(is_converged.alias("close")).where("NOT close")
        )
        converged_flows.append(lookup_join(flows, unconverged, [problem], "left_anti"))
        # Group by best source and similar unit regret, salted so they do not all stay in one pool.
        salt_sql = f"pmod(xxhash64({iteration}, dest), 2)"
        target_pool = expr(
            f"xxhash64(pool, best, floor(log2(regret / demand)), {salt_sql})"
        )
        candidates = lookup_join(
            regrets, unconverged, [problem], "left_semi"
        ).withColumn("wish", target_pool)
        assignments.advance(_reassign_pools(candidates, problem, budget))


def _reassign_pools(candidates: DataFrame, problem: str, budget: int) -> DataFrame:
    """Reassign destinations to the proposed pools (``wish``) with the highest total ``regret``."""
    pool_gains = (
        candidates.where("regret > 0")
        .groupBy(problem, "width", "wish")
        .agg(F.sum("regret").alias("gain"))
    )
    ranked_pools = top_n_per_group(
        pool_gains, [problem], [desc("gain"), "wish"], budget, "place"
    )
    selected_pools = ranked_pools.where(col("place") <= _pools_per_round(budget))
    return lookup_join(
        candidates, selected_pools, [problem, "width", "wish"], "left"
    ).selectExpr(problem, "width", "dest", "demand", "nvl2(place, wish, pool) AS pool")


def _solve_pools(arcs: DataFrame, problem: str) -> DataFrame:
    """Solve the pooled problems, returning flows (``qty`` at offset ``before``) and price rows."""
    mean_cost_sql = f"ceil({_SCALE_FACTOR} * sum(double(cost) * demand) / sum(demand))"
    pooled_arcs = arcs.groupBy(problem, "pool", "source", "capacity").agg(
        F.min("dest").alias("dest"),
        F.sum("demand").alias("demand"),
        expr(
            f"if(min(cost) = max(cost), {_SCALE_FACTOR} * min(cost), {mean_cost_sql}) AS cost"
        ),
    )
    schema = "source string, dest string, pool long, qty long, before long, price long, short int"
    return solve_each(pooled_arcs, problem, _solve, schema)


def _solve(
    group: np.ndarray, source: np.ndarray, dest: np.ndarray, **arcs: np.ndarray
) -> Arrays:
    order = np.lexsort((source, dest))
    result_blocks = []
    for start, stop in pairwise(group.searchsorted(np.arange(group[-1] + 2))):
        indices = order[start:stop]
        grid = indices.reshape(-1, np.count_nonzero(dest[indices] == dest[indices[0]]))
        solver = TransportSolver(
            arcs["cost"][grid], arcs["demand"][grid[:, 0]], arcs["capacity"][grid[0]]
        )
        has_flow = solver.flows > 0
        offsets = solver.flows.cumsum(axis=1) - solver.flows
        result_blocks.append(
            np.broadcast_arrays(
                grid[has_flow], solver.flows[has_flow], offsets[has_flow], 0, 0
            )
        )
        result_blocks.append(
            np.broadcast_arrays(grid[0], 0, 0, solver.prices, solver.is_short)
        )
    arc_indices, *results = np.hstack(result_blocks)
    columns = dict(zip(("qty", "before", "price", "short"), results))
    return columns | {
        "source": source[arc_indices],
        "dest": dest[arc_indices],
        "pool": arcs["pool"][arc_indices],
    }


def _disaggregate_flows(
    solution: DataFrame, assignments: DataFrame, problem: str
) -> DataFrame:
    """Split pool flows among destinations by overlap of cumulative demand and flow intervals."""
    cumulative_demand = running_totals(
        assignments, [problem, "pool"], ["dest"], up_to=col("demand")
    )
    overlap_sql = "least(up_to, before + qty) - greatest(up_to - demand, before) AS qty"
    joined = lookup_join(
        cumulative_demand, solution.where("qty > 0").drop("dest"), [problem, "pool"]
    )
    return joined.selectExpr(problem, "dest", "source", overlap_sql).where("qty > 0")


def _compute_regrets(
    arcs: DataFrame, solution: DataFrame, flows: DataFrame, dest: list[str]
) -> DataFrame:
    """Return each destination's cost (``spent``), ``best`` source at shadow prices, and ``regret``.

    With capacity constraints relaxed into prices, each destination uses its cheapest source, or
    none if there is a shortage and no charge is negative. This bounds any allocation's savings.
    """
    source_key = [dest[0], "source"]
    prices = solution.where("qty = 0").select(*source_key, "price", "short")
    priced_arcs = (
        lookup_join(arcs, prices, source_key)
        .join(flows, [*source_key, "dest"], "left")
        .fillna(0, "qty")
    )
    min_charge_sql = "if(max(short) = 1, least(min(charge), 0), min(charge))"
    regret_sql = f"sum(CAST(qty AS decimal(19)) * charge) - CAST(demand AS decimal(19)) * {min_charge_sql}"
    return (
        priced_arcs.withColumn("charge", expr(f"{_SCALE_FACTOR} * cost + price"))
        .groupBy(*dest, "pool")
        .agg(
            expr(f"sum(double(qty) * {_SCALE_FACTOR} * cost) AS spent"),
            expr("min(struct(charge, source)).source AS best"),
            expr(f"double({regret_sql}) AS regret"),
        )
    )
