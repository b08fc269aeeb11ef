"""Exact solver for a transportation problem that fits in a single task."""

import numpy as np


class TransportSolver:
    """Successive shortest path solver for an integer cost matrix of destinations by sources.

    Destinations are processed in order. When the cheapest source is saturated, flow is rerouted
    along the cheapest augmenting path to a source with residual capacity. A final zero-cost dummy
    source absorbs any demand in excess of total capacity.
    """

    def __init__(
        self, cost: np.ndarray, demand: np.ndarray, capacity: np.ndarray
    ) -> None:
        num_sources = len(capacity) + 1
        self.is_short = bool(demand.sum() > capacity.sum())
        self._cost = np.column_stack([cost, np.zeros(len(demand))])
        self._spare = np.append(capacity, max(demand.sum() - capacity.sum(), 0))
        self._flow = np.zeros((num_sources, len(demand)), dtype=np.int64)
        self._price = np.zeros(num_sources)
        # Per source pair: the minimum extra cost of rerouting one unit, and that unit's destination.
        self._move = np.full((num_sources, num_sources), np.inf)
        self._mover = np.full((num_sources, num_sources), -1)
        for dest, unmet_demand in enumerate(demand.tolist()):
            while unmet_demand:
                unmet_demand -= self._serve(dest, unmet_demand)

    @property
    def flows(self) -> np.ndarray:
        """The quantity allocated to each destination from each source."""
        return self._flow[:-1].T

    @property
    def prices(self) -> np.ndarray:
        """The shadow price of each source: the saving from one more unit of capacity."""
        return (self._price[:-1] - self._price[-1] * self.is_short).astype(np.int64)

    def _serve(self, dest: int, unmet_demand: int) -> int:
        path = self._cheapest_chain(dest)
        reroutes = [
            (old, new, self._mover[old, new]) for old, new in zip(path, path[1:])
        ]
        reroutable_flows = (
            int(self._flow[old, rerouted_dest]) for old, _, rerouted_dest in reroutes
        )
        amount = min(unmet_demand, int(self._spare[path[-1]]), *reroutable_flows)
        self._spare[path[-1]] -= amount
        self._give(path[0], dest, amount)
        for old, new, rerouted_dest in reroutes:
            self._give(new, rerouted_dest, amount)
            self._take(old, rerouted_dest, amount)
        return amount

    def _cheapest_chain(self, dest: int) -> list[int]:
        """Find an augmenting path with Dijkstra, repricing saturated sources to keep weights positive."""
        # Costs are integers, so a 0.5 penalty breaks ties against saturated sources.
        penalized_prices = self._price + 0.5 * (self._spare == 0)
        distances = self._cost[dest] + penalized_prices
        predecessors = np.full(len(distances), -1)
        settled = {}
        while not self._spare[current := int(distances.argmin())]:
            settled[current] = distances[current] - 0.5
            distances[current] = penalized_prices[current] = np.inf
            new_distances = (
                self._move[current]
                + penalized_prices
                + (settled[current] - self._price[current])
            )
            predecessors[new_distances < distances] = current
            np.minimum(distances, new_distances, out=distances)
        for source, distance in settled.items():
            self._price[source] += distances[current] - distance
        path = [current]
        while predecessors[path[-1]] >= 0:
            path.append(predecessors[path[-1]])
        return path[::-1]

    def _give(self, source: int, dest: int, amount: int) -> None:
        if not self._flow[source, dest]:
            cost_deltas = self._cost[dest] - self._cost[dest, source]
            self._mover[source][cost_deltas < self._move[source]] = dest
            np.minimum(self._move[source], cost_deltas, out=self._move[source])
        self._flow[source, dest] += amount

    def _take(self, source: int, dest: int, amount: int) -> None:
        self._flow[source, dest] -= amount
        if self._flow[source, dest]:
            return
        served_dests = self._flow[source].nonzero()[0]
        if not len(served_dests):
            self._move[source] = np.inf
            return
        stale_indices = (self._mover[source] == dest).nonzero()[0]
        cost_deltas = (
            self._cost[served_dests, stale_indices[:, None]]
            - self._cost[served_dests, source]
        )
        self._move[source, stale_indices] = cost_deltas.min(axis=1)
        self._mover[source, stale_indices] = served_dests[cost_deltas.argmin(axis=1)]
