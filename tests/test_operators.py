"""Test the generic operators against brute-force results and under data skew."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from statistics import median_low

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from lanewright.operators.joins import (
    has_hot_key,
    lookup_join,
    salted_join,
    triangle_join,
)
from lanewright.operators.quantiles import lower_medians
from lanewright.operators.ranking import running_totals
from lanewright.operators.shortlist import shortlist_sources
from lanewright.operators.similarity import find_similar_sets
from tests.compare import assert_same_rows, collect_sorted_rows


def test_lookup_join_splits_skewed_partition_when_joining_an_aggregate(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.adaptive.enabled": True,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    facts_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    result_df = joined_df.select("id", "count", spark_partition_id().alias("task"))
    partition_sizes = Counter(row.task for row in result_df.collect())
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out
    assert partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 5_000


def test_salted_join_distributes_hot_key_without_losing_matches(
    spark, tight_limits, configure
):
    configure({"spark.sql.shuffle.partitions": 8})
    left, right = (
        spark.range(120).selectExpr("'hot' AS key", f"id AS {name}") for name in "ab"
    )
    assert has_hot_key(right, ["key"])
    joined_df = salted_join(left, right, ["key"], wide=True)
    matches = joined_df.select("a", "b", spark_partition_id()).collect()
    assert len({(a, b) for a, b, _ in matches}) == len(matches) == 120 * 120
    assert (
        max(Counter(partition_id for *_, partition_id in matches).values())
        < len(matches) / 3
    )


@pytest.mark.parametrize("wide", [False, True])
def test_triangle_join_matches_brute_force(spark, tight_limits, wide):
    rng = random.Random(3)
    values = [None, 0, 0, 0, 0, *range(9)]
    ka, kb, ab = (
        [tuple(rng.choices(values, k=2)) for _ in range(60)] for _ in range(3)
    )
    result_df = triangle_join(
        spark.createDataFrame(ka, "k int, a int"),
        spark.createDataFrame(kb, "k int, b int"),
        spark.createDataFrame(ab, "a int, b int"),
        key=["k"],
        left_end=["a"],
        right_end=["b"],
        wide=wide,
    )
    triangles = [
        (k, a, b)
        for k, a in ka
        for j, b in kb
        for edge in ab
        if j == k and edge == (a, b)
    ]
    assert_same_rows(
        collect_sorted_rows(result_df, "k", "a", "b"),
        [row for row in triangles if None not in row],
    )


def test_shortlist_scales_linearly_with_skewed_item_and_postal_code(spark):
    size = 30_000
    pc_expr = "if(id % 3 = 0, 'hub', string(id))"
    dests = spark.range(size).selectExpr(
        "'hot' AS item", "id AS dest", f"{pc_expr} AS dest_pc"
    )
    sources = spark.range(size).selectExpr(
        "'hot' AS item", "id AS source", f"{pc_expr} AS source_pc"
    )
    lanes = spark.range(size).selectExpr(
        f"stack(2, 'hub', {pc_expr}, {pc_expr}, 'hub') AS (source_pc, dest_pc)",
        "id % 3 AS cost",
    )
    pairs = shortlist_sources(
        dests, sources, lanes.distinct(), key=["item"], wanted=lit(2), wide=True
    )
    assert collect_sorted_rows(pairs.groupBy("source").count()) == [
        (0, size),
        (3, size),
    ]


def test_running_totals_accumulate_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": 7})
    rng = random.Random(4)
    groups = ["hot"] * 6 + ["a", "z", None]
    values = [(rng.choice(groups), number, rng.randint(-5, 9)) for number in range(200)]
    sums, expected = Counter(), []
    for group, number, amount in reversed(values):
        sums[group] += amount
        expected.append((group, number, amount, sums[group]))
    df = spark.createDataFrame(values, "group string, number int, amount int")
    totals_df = running_totals(df, ["group"], [desc("number")], so_far=col("amount"))
    assert_same_rows(collect_sorted_rows(totals_df), expected)


def test_lower_medians_match_median_low(spark):
    rng = random.Random(5)
    groups = {
        size: rng.choices([-10, 0, 9, 10, 10, 11, 500], k=size) for size in range(1, 30)
    }
    values = [(size, value) for size, members in groups.items() for value in members]
    medians_df = lower_medians(
        spark.createDataFrame(values, "g int, v int"), ["g"], "v", 10
    )
    assert collect_sorted_rows(medians_df) == [
        (size, size, median_low(groups[size])) for size in groups
    ]


@pytest.mark.parametrize("threshold", [Fraction(2, 5), Fraction(3, 4)])
def test_similar_sets_match_brute_force(spark, threshold):
    rng, sets = random.Random(6), defaultdict(set)
    members = [(owner, 0) for owner in range(0, 80, 2)]
    members += [(rng.randrange(80), int(rng.expovariate(0.2))) for _ in range(300)]
    for owner, element in members:
        sets[owner].add(element)
    expected = [
        (a, b, overlap, overlap / union_size)
        for a, b in combinations(sorted(sets), 2)
        if (overlap := len(sets[a] & sets[b]))
        >= threshold * (union_size := len(sets[a] | sets[b]))
    ]
    result_df = find_similar_sets(
        spark.createDataFrame(members, "owner int, element int"), threshold
    )
    assert expected
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_element_common_to_all_sets_yields_no_similar_pairs(spark):
    members = spark.range(1, 50_000).selectExpr(
        "id AS owner", "explode(array(0, id)) AS element"
    )
    assert find_similar_sets(members, Fraction(2, 5)).isEmpty()
