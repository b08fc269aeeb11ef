"""Skew-tolerant joins.

A hot key can overload a task in two ways. It may have many *input* rows: adaptive query execution
(AQE) splits those partitions by size, provided each side of the join has its own shuffle. Or it may
have high *fan-out* (many matches per row), which partition sizes do not reveal. Joins exposed to
high fan-out take a ``wide`` flag, which can be computed with ``has_hot_key``.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lanewright.session import get_max_fan_out, get_shuffle_partitions
from lanewright.sources.scratch import materialize, materialize_all


def enable_skew_split(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Force a separate shuffle before a join on ``key`` so that AQE can split skewed partitions.

    A side just aggregated by the join key would reuse its partitioning, leaving a hot key on the
    other side in a single task. Recomputing the key with a no-op expression prevents that.
    """
    return df.withColumn(key[0], greatest(key[0], key[0]))


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint that the next join should be a sort-merge join, which can spill to disk.

    Use for tables that grow with the network but look small on disk, such as routes. Regardless of
    Spark's size estimate, neither the driver nor a single task then has to hold the whole table.
    """
    return df.hint("merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key."""
    return df.join(enable_skew_split(lookup_df, key), list(key), how)


def semi_join(
    df: DataFrame, other: DataFrame, key: Sequence[str], *, hot: bool = False
) -> DataFrame:
    """Return rows whose key exists in ``other``. Set ``hot`` if ``df`` may be skewed."""
    return df.join(_distinct_keys(other, key, hot), list(key), "left_semi")


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match the small ``keys`` DataFrame on all of its columns.

    No shuffle is needed if the keys come from a materialized table small enough to broadcast.
    """
    return df.join(keys, keys.columns, "left_semi").select(*df.columns)


def anti_join(
    df: DataFrame, other: DataFrame, key: Sequence[str], *, hot: bool = False
) -> DataFrame:
    """Return rows whose key does not exist in ``other``. Set ``hot`` if ``df`` may be skewed."""
    return df.join(_distinct_keys(other, key, hot), list(key), "left_anti")


def with_match_flag(
    df: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    flag_col: str,
    *,
    hot: bool = False,
) -> DataFrame:
    """Flag whether each row's key exists in ``other``. Set ``hot`` if ``df`` may be skewed."""
    flagged_keys = _distinct_keys(other, key, hot).withColumn(flag_col, lit(True))
    return df.join(flagged_keys, list(key), "left").withColumn(
        flag_col, isnotnull(flag_col)
    )


def null_safe_join_condition(left: str, right: str, key: Sequence[str]) -> Column:
    """Build a null-safe equality condition on ``key`` between two DataFrame aliases."""
    return reduce(
        and_, (expr(f"`{left}`.`{name}` <=> `{right}`.`{name}`") for name in key)
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the non-null keys whose row count (``width``) exceeds the join fan-out limit."""
    key_counts = (
        df.dropna(subset=list(key)).groupBy(*key).agg(count(lit(1)).alias("width"))
    )
    return key_counts.where(col("width") > get_max_fan_out(df.sparkSession))


def has_hot_key(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether ``find_hot_keys`` finds any keys. Triggers a Spark job."""
    return not find_hot_keys(df, key).isEmpty()


def salted_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], *, wide: bool
) -> DataFrame:
    """Inner join on ``key``, for cases where every matching pair is needed.

    Set ``wide`` if ``right`` has a high-fan-out key. Both sides are then salted, so each key's
    matches are produced in blocks of bounded size, spread across the cluster.
    """
    if not wide:
        return lookup_join(left, right, key)
    spark = left.sparkSession
    bucket_size = 8 * get_max_fan_out(spark)
    left, right = materialize_all(left, right)

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*key).agg(ceil(count(lit(1)) / bucket_size).alias(name))

    bucket_counts = count_buckets(left, "_across").join(
        count_buckets(right, "_down"), list(key)
    )
    bucket_counts = materialize(bucket_counts.where("_across * _down > 1"))

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(bucket_counts, list(key), "left")
            .fillna(1, [salt_col, replica_col])
            .withColumn(salt_col, pmod(xxhash64(*df.columns), salt_col))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            .repartition(get_shuffle_partitions(spark), *key, "_across", "_down")
        )

    return (
        add_salt(left, "_across", "_down")
        .join(add_salt(right, "_down", "_across"), [*key, "_across", "_down"])
        .drop("_across", "_down")
    )


def triangle_join(
    left: DataFrame,
    right: DataFrame,
    edges: DataFrame,
    *,
    key: Sequence[str],
    left_end: Sequence[str],
    right_end: Sequence[str],
    wide: bool,
    once: bool = False,
) -> DataFrame:
    """Join ``left`` and ``right`` on ``key``, then join each pair to ``edges`` on its endpoints.

    For example: customers and plants that share an item, with the lanes between them. If ``right``
    has a high-fan-out key (``wide``), building all pairs first would be quadratic. Each left row is
    then joined first to whichever of ``right`` and ``edges`` has fewer matches, then to the other.

    With ``once``, ``edges`` must contain only the endpoint columns, and its duplicates are ignored.
    """
    edge_key = [*left_end, *right_end]
    if not wide:
        return lookup_join(
            lookup_join(left, right, key),
            edges,
            edge_key,
            "left_semi" if once else "inner",
        )
    right, edges = materialize_all(right, edges.distinct() if once else edges)
    right_counts = right.groupBy(*key).agg(count(lit(1)).alias("_partners"))
    edge_counts = edges.groupBy(*left_end).agg(count(lit(1)).alias("_links"))
    with_counts = materialize(
        lookup_join(lookup_join(left, right_counts, key), edge_counts, left_end)
    )

    def join_subset(
        condition: str, count_col: str, other: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        subset = with_counts.where(condition)
        needs_salt = not subset.where(
            col(count_col) > get_max_fan_out(left.sparkSession)
        ).isEmpty()
        return salted_join(
            subset.drop("_partners", "_links"), other, on, wide=needs_salt
        )

    via_right = join_subset("_partners <= _links", "_partners", right, key)
    via_edges = join_subset("_partners > _links", "_links", edges, left_end)
    return via_right.join(edges, edge_key).unionByName(
        via_edges.join(right, [*key, *right_end])
    )


def _distinct_keys(df: DataFrame, key: Sequence[str], hot: bool) -> DataFrame:
    """Return distinct keys. A join reuses their shuffle unless ``hot`` enables skew splitting."""
    keys = df.select(*key).distinct()
    return enable_skew_split(keys, key) if hot else keys
