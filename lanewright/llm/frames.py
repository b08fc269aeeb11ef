"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log2,
    nvl,
    octet_length,
    size,
    struct,
    when,
    xxhash64,
)

from lanewright.session import configured
from lanewright.sources.scratch import IterationState, materialize

MAX_BROADCAST_WORD_BYTES = 48
# Spark orders NaN above infinity, so this comparison also rejects NaN.
FINITE_EMBEDDING = "forall(embedding, x -> abs(x) < double('inf')) IS TRUE"

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "nvl(string(text), '') AS text"
    )


def deduplicate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Keep the maximum ``embedding`` per non-null ``vec_id`` and add a 128-bit ``digest``."""
    hashes = (xxhash64(lit(seed), size("embedding"), "embedding") for seed in (1, 2))
    return (
        embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .where("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("digest", struct(*hashes))
    )


def in_fold(fold_index: int, num_folds: int = 5) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id``. Null ids belong to no fold."""
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold_index}")


def with_text_key(texts_df: DataFrame) -> DataFrame:
    """Add ``text_key``, the join key that links word-level results back to their source row.

    The key is never null and is only shared by rows with identical text, regardless of their ids.
    """
    key = struct(nvl("doc_id", lit(0)).alias("id"), xxhash64("text").alias("hash"))
    return texts_df.withColumn("text_key", key)


def checkpoint_to_storage(
    df: DataFrame, *steps: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and clean up its upstream shuffle files.

    Any ``steps`` are applied in order, with each result replacing the previous checkpoint.
    """
    with configured(df.sparkSession, _CHECKPOINT_CONF):
        if not steps:
            return materialize(df)
        state = IterationState(df)
        for step in steps:
            state.advance(step(state.rows))
        return state.rows


def is_frequent(df: DataFrame, limit: int) -> Column:
    """Build a predicate matching at most ``limit`` (``word``, ``count``) rows. Runs a Spark job.

    It selects the most frequent short words that occur more than once. These would be hot keys in
    a join and can be broadcast instead, leaving the rest to a regular shuffle join.
    """
    bucket = when(
        (col("count") > 1) & (octet_length("word") <= MAX_BROADCAST_WORD_BYTES),
        floor(8 * log2("count")),
    ).otherwise(0)
    # Safe to collect: 64-bit counts produce at most 512 buckets.
    histogram = df.select(bucket.alias("level")).groupBy("level").count().collect()
    for bucket_id, num_words in sorted(histogram, reverse=True):
        limit -= num_words
        if limit < 0:
            return bucket > bucket_id
    return bucket > 0


def split_by_frequency(df: DataFrame, limit: int) -> tuple[pa.Table, DataFrame]:
    """Collect ``is_frequent`` rows by descending count and return the rest as a DataFrame."""
    predicate = is_frequent(df, limit)
    sort_keys = [("count", "descending"), ("word", "ascending")]
    return df.where(predicate).toArrow().sort_by(sort_keys).combine_chunks(), df.where(
        ~predicate
    )
