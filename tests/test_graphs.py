"""Tests for graph operators on long chains and cycles, in single-task and distributed modes."""

import random

import pytest
from lanewright.operators.components import connected_components
from lanewright.operators.cover import greedy_cover
from lanewright.operators.cycles import find_cyclic_components
from lanewright.operators.pagerank import pagerank
from lanewright.operators.paths import shortest_paths
from lanewright.session import MAX_GROUP_ROWS
from lanewright.sources.scratch import IterationState
from tests.compare import collect_sorted_rows


@pytest.fixture(params=["one task", "spread"])
def either_way(request, configure):
    configure({MAX_GROUP_ROWS: 100_000 if request.param == "one task" else 1})


def names(count: int, prefix: str = "n") -> list[str]:
    return [f"{prefix}{i:05d}" for i in range(count)]


def make_chain_edges(nodes: list[str]) -> list[tuple[str, str]]:
    return list(zip(nodes, nodes[1:]))


def make_graph(spark, edges: list[tuple]):
    columns = ["source", "dest", "length"][: len(edges[0])]
    return spark.createDataFrame(edges, columns).selectExpr("'g' AS graph", "*")


def test_long_chain_is_one_component(spark):
    chain_nodes = names(400)
    nodes_df = spark.createDataFrame(
        [(node,) for node in [*chain_nodes, "alone"]], ["node"]
    )
    components_df = connected_components(
        nodes_df,
        make_graph(spark, [*make_chain_edges(chain_nodes), ("alone", "alone")]),
    )
    assert collect_sorted_rows(components_df.groupBy("label").count(), "count") == [
        (1,),
        (400,),
    ]


def test_cycles_connected_in_one_direction_are_separate_components(spark, either_way):
    cycle_a = names(40, "a")[::-1]
    cycle_b = names(3, "b")
    edges = make_chain_edges(
        ["in", *cycle_a, cycle_a[0], "between", *cycle_b, cycle_b[0], "out", "out"]
    )
    expected = [
        (node, min(cycle), len(cycle))
        for cycle in (cycle_a, cycle_b)
        for node in sorted(cycle)
    ]
    assert (
        collect_sorted_rows(
            find_cyclic_components(make_graph(spark, edges), "graph").drop("graph")
        )
        == expected
    )


def test_single_task_mode_handles_deep_graphs(spark):
    cycle = names(5000)
    edges_df = make_graph(
        spark, [(*edge, 2**31 - 1) for edge in make_chain_edges([*cycle, cycle[0]])]
    )
    assert (
        find_cyclic_components(edges_df, "graph").where("size = 5000").count() == 5000
    )
    origins_df = spark.createDataFrame([("g", cycle[0])], ["graph", "node"])
    farthest_df = shortest_paths(edges_df, origins_df, "graph").where(
        f"node = '{cycle[-1]}'"
    )
    assert collect_sorted_rows(farthest_df, "length", "legs") == [
        (4999 * (2**31 - 1), 4999)
    ]


def test_distributed_paths_converge_quickly_on_long_bidirectional_chain(
    spark, configure, monkeypatch
):
    configure({MAX_GROUP_ROWS: 1})
    iterations = []
    original_advance = IterationState.advance
    monkeypatch.setattr(
        IterationState,
        "advance",
        lambda *args: iterations.append(original_advance(*args)),
    )
    nodes = names(1001)
    edges_df = make_graph(
        spark,
        [
            (*edge, 3)
            for edge in make_chain_edges(nodes) + make_chain_edges(nodes[::-1])
        ],
    )
    paths_df = shortest_paths(
        edges_df, spark.createDataFrame([("g", nodes[0])], ["graph", "node"]), "graph"
    )
    assert collect_sorted_rows(paths_df, "node", "length", "legs") == [
        (node, 3 * i, i) for i, node in enumerate(nodes)
    ]
    assert len(iterations) < 60


def test_groups_spanning_arrow_batches_are_not_split(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    cycles = {f"g{size}": names(size) for size in range(2, 14)}
    edges = [
        (name, *edge)
        for name, cycle in cycles.items()
        for edge in make_chain_edges([*cycle, cycle[0]])
    ]
    components_df = find_cyclic_components(
        spark.createDataFrame(edges, ["graph", "source", "dest"]), "graph"
    )
    assert collect_sorted_rows(components_df, "graph", "size") == sorted(
        (name, len(cycles[name])) for name, *_ in edges
    )


def test_shortest_paths_break_ties_by_hop_count_then_origin(spark, either_way):
    edges = [("a", "m", 0), ("m", "x", 5), ("b", "x", 5), ("a", "y", 1), ("b", "y", 1)]
    edges += [
        ("a", "b", 0),
        ("y", "y", 0),
        ("cut off", "y", 0),
        ("b", "z", 9),
        ("y", "z", 1),
    ]
    origins_df = spark.createDataFrame(
        [("g", "b"), ("g", "a"), ("g", "idle")], ["graph", "node"]
    )
    assert collect_sorted_rows(
        shortest_paths(make_graph(spark, edges), origins_df, "graph").drop("graph")
    ) == [
        ("a", 0, 0, "a"),
        ("b", 0, 0, "b"),
        ("cut off", None, None, None),
        ("m", 0, 1, "a"),
        ("x", 5, 1, "b"),
        ("y", 1, 1, "a"),
        ("z", 2, 2, "a"),
    ]


def test_greedy_cover_matches_sequential_reference(spark, either_way):
    rng = random.Random(7)
    dests = names(30, "d")
    coverage = {
        source: set(rng.sample(dests, rng.randint(1, 6))) for source in names(14)
    }
    weights = {dest: rng.choice([1, 1, 3]) for dest in dests}
    edges = [
        (source, dest, weights[dest])
        for source in coverage
        for dest in coverage[source]
    ]
    coverage_df = make_graph(spark, edges).withColumnRenamed("length", "weight")
    expected, uncovered = [], set().union(*coverage.values())
    while uncovered:
        gains = {
            source: sum(map(weights.get, coverage[source] & uncovered))
            for source in coverage
        }
        source = max(gains, key=gains.get)
        expected.append((len(expected) + 1, source, gains[source]))
        uncovered -= coverage[source]
    assert (
        collect_sorted_rows(greedy_cover(coverage_df, "graph").drop("graph"))
        == expected
    )


@pytest.mark.parametrize(
    "way_back", [[], [("c", "a", 1), ("d", "a", 1)]], ids=["open", "closed"]
)
def test_pagerank_matches_reference_power_iteration(spark, way_back):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("b", "d", 1), *way_back]
    scores = dict.fromkeys("abcd", 0.25)
    out_weights = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in scores
    }
    for _ in range(7):
        contributions = dict.fromkeys(
            scores, sum(scores[n] for n in scores if not out_weights[n]) / 4
        )
        for node, target, weight in edges:
            contributions[target] += scores[node] * weight / out_weights[node]
        scores = {node: 0.2 / 4 + 0.8 * contributions[node] for node in scores}
    ranks_df = pagerank(
        spark.createDataFrame(edges, ["node", "target", "weight"]), 7, 0.8
    )
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(scores, abs=1e-12)
