"""An independent reference solver for small transportation problems."""


def solve_min_cost_flow(arcs: list[tuple]) -> int:
    """Return the optimal cost for one item using the successive shortest path algorithm."""
    residual, costs = {}, {}
    for _, dest, source, cost, demand, capacity in arcs:
        for a, b, amount, unit_cost in [
            ("start", source, capacity, 0),
            (source, dest, demand, cost),
            (dest, "end", demand, 0),
        ]:
            residual[a, b], residual[b, a], costs[a, b], costs[b, a] = (
                amount,
                0,
                unit_cost,
                -unit_cost,
            )
    total_cost = 0
    while True:
        shortest, improved = {"start": (0, [])}, True
        while improved:
            improved = False
            for (a, b), amount in residual.items():
                if not amount or a not in shortest:
                    continue
                if b not in shortest or shortest[a][0] + costs[a, b] < shortest[b][0]:
                    shortest[b], improved = (
                        shortest[a][0] + costs[a, b],
                        [*shortest[a][1], (a, b)],
                    ), True
        if "end" not in shortest:
            return total_cost
        unit_cost, path = shortest["end"]
        amount = min(residual[arc] for arc in path)
        total_cost += amount * unit_cost
        for a, b in path:
            residual[a, b] -= amount
            residual[b, a] += amount
