"""Exact medians for groups that may be too large to sort in a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit


def lower_medians(
    rows: DataFrame, key: Sequence[str], value_col: str, bucket_width: int
) -> DataFrame:
    """Return each group's ``size`` and lower ``median``, the ceil(size / 2)-th smallest value.

    A coarse histogram locates the bucket containing the median, and only that bucket's distinct
    values are sorted. Neither window partition grows with the row count. Keys and values must
    not be null.
    """
    bucket_key = [*key, "_bucket"]
    value_counts = (
        rows.groupBy(*key, value_col)
        .agg(count(lit(1)).alias("_count"))
        .withColumn("_bucket", floor(col(value_col) / bucket_width))
    )
    group_window = Window.partitionBy(*key)
    median_buckets = (
        value_counts.groupBy(*bucket_key)
        .agg(F.sum("_count").alias("_inside"))
        .withColumns(
            {
                "size": F.sum("_inside").over(group_window),
                "_below": F.sum("_inside").over(group_window.orderBy("_bucket"))
                - col("_inside"),
            }
        )
        .where("2 * _below < size AND 2 * (_below + _inside) >= size")
    )
    cumulative_count = F.sum("_count").over(
        Window.partitionBy(*bucket_key).orderBy(value_col)
    )
    return (
        value_counts.join(median_buckets, bucket_key)
        .withColumn("_up_to", col("_below") + cumulative_count)
        .where("2 * (_up_to - _count) < size AND 2 * _up_to >= size")
        .select(*key, "size", col(value_col).alias("median"))
    )
