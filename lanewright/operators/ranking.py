"""Skew-resistant top-N selection, row numbering and running totals within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
)

from lanewright.operators.joins import null_safe_join_condition
from lanewright.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def row_number_in_group(key: Sequence[str], order_by: SortOrder) -> Column:
    """Return the 1-based row number within each group. Use only for groups known to be small."""
    return row_number().over(Window.partitionBy(*key).orderBy(*order_by))


def top_n_per_group(
    rows: DataFrame,
    key: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str = "_number",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each partition before the shuffle, so the rows of a hot key are
    pruned map-side.
    """
    return rows.withColumn(rank_col, row_number_in_group(key, order_by)).where(
        col(rank_col) <= n
    )


def first_row_per_group(
    rows: DataFrame, key: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, key, order_by, 1).drop("_number")


def with_row_number(
    rows: DataFrame,
    key: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    *,
    wide: bool,
) -> DataFrame:
    """Add a 1-based row number within each group. Set ``wide`` if a group can be large."""
    if not wide:
        return rows.withColumn(output_col, row_number_in_group(key, order_by))
    numbered = running_totals(rows, key, order_by, **{output_col: lit(1)})
    return numbered.withColumn(output_col, col(output_col).cast("int"))


def with_cumulative_sum(
    rows: DataFrame,
    key: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
    *,
    wide: bool,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per group. Set ``wide`` if a group can be large."""
    if wide:
        return running_totals(rows, key, order_by, **{output_col: col(value_col)})
    window = (
        Window.partitionBy(*key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumn(output_col, F.sum(value_col).over(window))


def running_totals(
    rows: DataFrame, key: Sequence[str], order_by: SortOrder, **exprs: Column
) -> DataFrame:
    """Add a per-group running total, including the current row, for each named expression.

    A group may be as large as the table, and ``key`` may be empty. Rows are range-partitioned
    evenly. Each partition computes local totals and adds an offset from the preceding partitions.
    """
    repartitioned = rows.repartitionByRange(*key, *order_by)
    with_partition_id = materialize(
        repartitioned.withColumn("_slice", spark_partition_id())
    )
    partition_key = [*key, "_slice"]

    # This window sees one row of totals per partition, regardless of group size.
    offset_window = (
        Window.partitionBy(*key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_partition_id.groupBy(*partition_key)
        .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
        .select(
            *partition_key,
            *(F.sum(name).over(offset_window).alias(f"_{name}") for name in exprs),
        )
        .dropna(how="all", subset=[f"_{name}" for name in exprs])
    )
    # Only a partition's first group can have an offset, so at most one row per partition is broadcast.
    joined = with_partition_id.alias("row").join(
        broadcast(offsets).alias("carried"),
        null_safe_join_condition("row", "carried", partition_key),
        "left",
    )
    local_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined.select("row.*", *(f"_{name}" for name in exprs)).select(
        *rows.columns,
        *(
            (F.sum(expr).over(local_window) + coalesce(f"_{name}", lit(0))).alias(name)
            for name, expr in exprs.items()
        ),
    )
