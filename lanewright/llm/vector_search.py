"""Exact top-k search by inner product, with a vector-approximation file (Weber et al., VLDB 1998).

The VA-file quantizes each component to a one-byte grid cell index. Scanning it gives lower and
upper bounds on every score, which prunes nearly all vectors. The remaining candidates are scored
exactly, in descending order of upper bound, until none can reach a query's k-th best score.
"""

from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from lanewright.llm.batches import to_matrix, iter_sorted_groups
from lanewright.llm.frames import (
    FINITE_EMBEDDING,
    checkpoint_to_storage,
    deduplicate_embeddings,
)
from lanewright.operators.joins import lookup_join
from lanewright.operators.ranking import top_n_per_group
from lanewright.session import get_shuffle_partitions

CELLS = 256
MAX_PAGES_PER_TASK = 64
_QUERY_BATCH_SIZE = 128
# Capping the squared norm guarantees that scores fit in a 64-bit integer.
_MAX_SQUARED_NORM = 2.0**62


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component ``x`` to ``floor(scale * x)``.

    Drops rows with a null id, and vectors that are null, have a null or non-finite component, or
    are so large that a score could overflow 64 bits. Duplicate ids are deduplicated by keeping the
    greatest vector. Other columns are ignored.
    """
    squared_norm = (
        f"aggregate(embedding, 0D, (total, x) -> total + pow({scale}D * x, 2))"
    )
    return (
        deduplicate_embeddings(embeddings)
        .where(f"{FINITE_EMBEDDING} AND {squared_norm} <= {_MAX_SQUARED_NORM}")
        .selectExpr(
            "vec_id",
            f"transform(embedding, x -> floor({scale}D * double(x))) AS vector",
        )
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    page_vectors: int = 8192,
    block_queries: int = 4096,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, or all if there are fewer.

    Both inputs must be in the format returned by ``quantize_embeddings``. A query is compared with
    every vector of the same dimension, except the one with its own id. Ties go to the smaller id.
    Neither side is broadcast: each page of about ``page_vectors`` approximations is cogrouped with
    each block of about ``block_queries`` queries.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``; no rows if an input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = checkpoint_to_storage(
        queries.selectExpr("vec_id AS query_id", "vector AS query")
    )
    # Only k + 1 duplicates of a vector are needed: the first k, plus one in case of a self-match.
    vectors = checkpoint_to_storage(
        top_n_per_group(vectors, ["vector"], ["vec_id"], k + 1).select(
            "vec_id", "vector"
        )
    )
    candidates = _find_candidates(vectors, queries, k, page_vectors, block_queries)

    score_expr = "aggregate(zip_with(query, vector, (a, b) -> a * b), 0L, (total, x) -> total + x)"
    results = candidates.selectExpr(
        "query_id", "0 AS rank", "vec_id", "0L AS score"
    ).limit(0)
    for iteration in count(1):
        batch = top_n_per_group(
            candidates, ["query_id"], [desc("upper"), "vec_id"], k * 8**iteration
        )
        joined = lookup_join(
            lookup_join(batch, vectors, ["vec_id"]), queries, ["query_id"]
        )
        scored = joined.selectExpr("query_id", "vec_id", f"{score_expr} AS score")
        combined = scored.unionByName(results.drop("rank"))
        results = checkpoint_to_storage(
            top_n_per_group(
                combined, ["query_id"], [desc("score"), "vec_id"], k, "rank"
            )
        )
        thresholds = results.where(col("rank") == k).selectExpr(
            "query_id", "score AS bar"
        )
        candidates = _prune_candidates(
            candidates.join(batch, ["query_id", "vec_id"], "left_anti"), thresholds
        )
        if candidates.isEmpty():
            return results.select("query_id", "rank", "vec_id", "score")


def build_approximation_file(vectors: DataFrame, num_pages: int) -> DataFrame:
    """Build the VA-file, with one row of ``ids`` and ``cells`` per ``page`` and ``dimensions``.

    Each row has its own grid: in every dimension, cell ``c`` starts at ``origin + c * width``.
    """

    def quantize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in iter_sorted_groups(batches, "page", "dimensions"):
            matrix = to_matrix(page["vector"])
            origin = matrix.min(axis=0)
            width = (matrix.max(axis=0) - origin) // CELLS + 1
            cells = ((matrix - origin) // width).astype(np.uint8)
            arrays = {
                "ids": page["vec_id"].to_numpy(),
                "origin": origin,
                "width": width,
                "cells": cells,
            }
            key = page.select(["page", "dimensions"]).slice(0, 1).to_pydict()
            yield pa.record_batch(
                key | {name: [array.tobytes()] for name, array in arrays.items()}
            )

    return (
        vectors.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {num_pages}) AS page",
            "bigint(size(vector)) AS dimensions",
        )
        .repartition("page", "dimensions")
        .sortWithinPartitions("page", "dimensions")
        .mapInArrow(
            quantize_pages,
            "page bigint, dimensions bigint, ids binary, origin binary, width binary, cells binary",
        )
    )


def _find_candidates(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    page_vectors: int,
    block_queries: int,
) -> DataFrame:
    """Return the pairs whose ``upper`` bound is at least the query's k-th best ``lower`` bound."""
    num_pages = max(1, ceil(vectors.count() / page_vectors))
    num_blocks = max(1, ceil(queries.count() / block_queries))
    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    num_shards = max(
        ceil(num_pages / MAX_PAGES_PER_TASK),
        min(num_pages, num_partitions // num_blocks),
    )
    va_file = build_approximation_file(vectors, num_pages).selectExpr(
        "*",
        f"page % {num_shards} AS shard",
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
    )
    query_blocks = queries.selectExpr(
        "*",
        f"explode(sequence(0L, {num_shards - 1})) AS shard",
        f"pmod(xxhash64(query_id), {num_blocks}) AS block",
        "bigint(size(query)) AS dimensions",
    )
    tile_key = "shard", "block", "dimensions"
    va_file, query_blocks = (
        df.repartition(num_partitions, *tile_key).groupBy(*tile_key)
        for df in (va_file, query_blocks)
    )
    score_bounds = checkpoint_to_storage(
        va_file.cogroup(query_blocks).applyInArrow(
            lambda shard, block: _scan(k, shard, block),
            "query_id bigint, vec_id bigint, lower double, upper double",
        )
    )
    ranked = top_n_per_group(score_bounds, ["query_id"], [desc("lower")], k, "rank")
    return _prune_candidates(
        score_bounds,
        ranked.where(col("rank") == k).selectExpr("query_id", "lower AS bar"),
    )


def _prune_candidates(candidates: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Drop candidates whose upper bound is below their query's threshold (``bar``), if any."""
    joined = lookup_join(candidates, thresholds, ["query_id"], "left")
    return checkpoint_to_storage(
        joined.where("bar IS NULL OR upper >= bar").select(
            "query_id", "vec_id", "upper"
        )
    )


def _scan(k: int, shard: pa.Table, block: pa.Table) -> pa.Table:
    """Compute score bounds for a query block against a shard, and return the top-k candidates.

    ``top_lower`` tracks each query's ``k`` highest lower bounds so far, with the smallest first.
    """
    query_ids = block["query_id"].to_numpy()
    top_lower = np.full((len(block), k), -np.inf)
    candidates = [(np.empty(0, np.int64),) * 2 + (np.empty(0),) * 2]
    for page in shard.to_pylist():
        ids = np.frombuffer(page["ids"], np.int64)
        origin = np.frombuffer(page["origin"])
        width = np.frombuffer(page["width"])
        cells = np.frombuffer(page["cells"], np.uint8).reshape(
            len(ids), page["dimensions"]
        )
        radius = (width - 1) / 2
        centres = origin + cells * width + radius
        # The last term covers rounding error in scores too large for a double to represent exactly.
        component_error = radius + 1e-12 * np.abs(centres).max(axis=0)
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            query_matrix = to_matrix(block["query"][batch_slice])
            score_error = (np.abs(query_matrix) @ component_error)[:, None]
            lower = query_matrix @ centres.T - score_error
            not_self = query_ids[batch_slice, None] != ids
            lower[~not_self] = -np.inf
            top_lower[batch_slice] = np.partition(
                np.hstack([top_lower[batch_slice], lower]), -k, axis=1
            )[:, -k:]
            upper = lower + 2 * score_error
            rows, columns = indices = np.nonzero(
                not_self & (upper >= top_lower[batch_slice, :1])
            )
            candidates.append(
                (start + rows, ids[columns], lower[indices], upper[indices])
            )
    rows, ids, lower, upper = map(np.concatenate, zip(*candidates))
    bounds = pa.table(
        {"query_id": query_ids[rows], "vec_id": ids, "lower": lower, "upper": upper}
    )
    return bounds.filter(upper >= top_lower[rows, 0])
