"""An exact set-similarity self-join by prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from lanewright.operators.joins import has_hot_key, lookup_join, salted_join
from lanewright.operators.ranking import with_row_number
from lanewright.sources.scratch import materialize


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets whose Jaccard ``similarity`` is at least ``threshold``.

    ``members`` has ``owner`` (the set ID) and ``element``. The result has owners ``a`` < ``b``
    and their intersection size in ``shared``.

    With elements sorted by ascending frequency, two similar sets must have overlapping prefixes.
    Only prefix elements are used as join keys, so a very frequent element generates no candidate
    pairs, except between sets that contain little else.
    """
    numer = threshold.numerator
    denom = threshold.denominator
    members = materialize(members.select("owner", "element").distinct())
    has_large_sets = has_hot_key(members, ["owner"])
    set_sizes = members.groupBy("owner").agg(count(lit(1)).alias("size"))
    frequencies = members.groupBy("element").agg(count(lit(1)).alias("spread"))
    with_counts = lookup_join(
        lookup_join(members, frequencies, ["element"]), set_sizes, ["owner"]
    )
    # "rest" counts this element and those after it, an upper bound on the remaining overlap.
    prefixes = materialize(
        with_row_number(
            with_counts, ["owner"], ["spread", "element"], "place", wide=has_large_sets
        )
        .withColumn("rest", expr("size - place + 1"))
        .where(f"spread > 1 AND rest * {denom} >= size * {numer}")
    )

    # The overlap must cover a greater fraction of the smaller set, so its prefix is even shorter.
    probe_prefixes = prefixes.selectExpr(
        "element", "owner AS other", "size AS other_size", "rest AS other_rest"
    )
    index_prefixes = prefixes.where(f"rest * {numer + denom} >= size * {2 * numer}")
    overlap_check_sql = f"* {numer + denom} >= (size + other_size) * {numer}"
    candidates = (
        salted_join(
            probe_prefixes,
            index_prefixes,
            ["element"],
            wide=has_hot_key(index_prefixes, ["element"]),
        )
        .where("size < other_size OR size = other_size AND owner < other")
        .where(f"least(rest, other_rest) {overlap_check_sql}")
        .select("owner", "other", "size", "other_size")
        .distinct()
    )
    candidate_elements = salted_join(
        candidates, members, ["owner"], wide=has_large_sets
    )
    return (
        lookup_join(
            candidate_elements,
            members.toDF("other", "element"),
            ["other", "element"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(count(lit(1)).alias("shared"))
        .where(f"shared {overlap_check_sql}")
        .selectExpr(
            "least(owner, other) AS a",
            "greatest(owner, other) AS b",
            "shared",
            "shared / (size + other_size - shared) AS similarity",
        )
    )
