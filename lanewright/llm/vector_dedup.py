"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, STOC 2002).

Each hash table buckets a vector by the signs of a few random projections. Only a 32-byte sketch of
additional sign bits is shuffled to the buckets. Full vectors are joined in only for candidates with
a similar sketch, and are compared exactly. The resulting links define the connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, batched
from math import acos, ceil, comb, log, log2, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, posexplode

from lanewright.llm.batches import (
    to_list_array,
    to_matrix,
    list_lengths,
    run_bounds,
    iter_sorted_groups,
)
from lanewright.llm.frames import (
    FINITE_EMBEDDING,
    checkpoint_to_storage,
    deduplicate_embeddings,
)
from lanewright.llm.links import LINK_SUMMARY_SCHEMA, summarize_links, with_components
from lanewright.operators.joins import lookup_join, union_all
from lanewright.session import get_shuffle_partitions

VECTORS_PER_BUCKET = 256
SKETCH_BITS = 256
# Limits the number of shuffle files that exist at one time.
TABLES_PER_PASS = 16

_TILE_KEY = ["table", "bucket", "low", "high"]


class Hashing(NamedTuple):
    """LSH parameters: ``tables`` hash tables with ``bits`` sign bits each.

    ``slack`` is the maximum Hamming distance between the sketches of a candidate pair.
    """

    tables: int
    bits: int
    slack: int

    @classmethod
    def sized_for(cls, num_vectors: int, threshold: float, recall: float) -> "Hashing":
        """Choose ``bits`` to keep buckets small, and ``tables`` and ``slack`` to meet ``recall``.

        The false-negative budget is split 99% to the hash tables and 1% to the sketch filter.
        """
        bits = max(4, ceil(log2(max(num_vectors, 1) / VECTORS_PER_BUCKET)))
        p_flip = acos(threshold) / pi
        p_miss = 1 - (1 - p_flip) ** bits
        tables = ceil(log(0.99 * (1 - recall)) / log(p_miss)) if p_miss else 1
        hamming_pmf = (
            comb(SKETCH_BITS, flips)
            * p_flip**flips
            * (1 - p_flip) ** (SKETCH_BITS - flips)
            for flips in range(SKETCH_BITS)
        )
        max_distance = sum(
            1 - cdf > 0.01 * (1 - recall) for cdf in accumulate(hamming_pmf)
        )
        return cls(tables, bits, max_distance)

    def planes(self, dimensions: int) -> np.ndarray:
        """Return a matrix with one hyperplane normal per column."""
        shape = dimensions, SKETCH_BITS + self.tables * self.bits
        return np.rint(np.random.default_rng(0).standard_normal(shape) * 2**10)

    def signs(
        self, unit_vectors: np.ndarray, planes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's sketch and its bucket in each hash table.

        Both matrices hold small integers, so the product is exact and all tasks get the same signs.
        """
        sketches, hash_bits = np.hsplit(
            np.rint(unit_vectors * 2**20) @ planes > 0, [SKETCH_BITS]
        )
        buckets = hash_bits.reshape(len(unit_vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )
        return np.packbits(sketches, axis=1), buckets


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.995,
    strip_vectors: int = 1024,
) -> DataFrame:
    """Cluster vectors by linking pairs whose cosine similarity is at least ``threshold``.

    Similarity is computed in double precision, and pairs below the threshold are never linked. A
    pair exactly at the threshold is found with probability ``recall``, more similar pairs with
    higher probability, and identical vectors always. Vectors that are null, empty or zero, or have
    a null or non-finite component, are never linked, nor are vectors of different dimensions. Rows
    with a null id are dropped, and duplicate ids are deduplicated by keeping the greatest vector.
    Other columns are ignored, and empty input returns no rows.

    To handle skew, a bucket with more than ``strip_vectors`` distinct vectors is salted into
    strips. Each pair of strips forms a tile, and the tiles are distributed across the cluster.

    Returns:
        ``vec_id``, ``n_links`` (the number of other vectors linked directly), ``component_id`` (the
        smallest id in the connected component) and ``kept`` (whether ``vec_id`` is that id).
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    vectors = checkpoint_to_storage(deduplicate_embeddings(embeddings))
    representatives = checkpoint_to_storage(
        vectors.where(f"{FINITE_EMBEDDING} AND exists(embedding, x -> x <> 0)")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("leader"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    hashing = Hashing.sized_for(representatives.count(), threshold, recall)
    hashed = checkpoint_to_storage(
        representatives.select("leader", "embedding").mapInArrow(
            partial(_hash_vectors, hashing),
            "leader bigint, sketch binary, buckets array<bigint>",
        )
    )
    entries = hashed.select(
        "leader", "sketch", posexplode("buckets").alias("table", "bucket")
    )

    def find_links(table_ids: tuple[int, ...]) -> DataFrame:
        tiled = _replicate_to_tiles(
            entries.where(col("table").isin(*table_ids)), strip_vectors
        )
        schema = tiled.drop("sketch").schema
        candidates = _partition_by_tile(tiled).mapInArrow(
            partial(_filter_by_sketch_similarity, hashing), schema
        )
        candidate_vectors = _partition_by_tile(
            candidates.join(representatives.drop("digest"), "leader")
        )
        return checkpoint_to_storage(
            candidate_vectors.mapInArrow(
                partial(_verify_tiles, hashing, threshold), LINK_SUMMARY_SCHEMA
            )
        )

    summaries = union_all(
        [*map(find_links, batched(range(hashing.tables), TABLES_PER_PASS))]
    )
    members = lookup_join(
        vectors, representatives.drop("embedding"), ["digest"], "left"
    ).selectExpr("vec_id", "nvl(leader, vec_id) AS leader", "nvl(copies, 1) AS copies")
    return with_components(members, summaries).withColumn(
        "kept", expr("vec_id = component_id")
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = to_matrix(vectors)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hash_vectors(
    hashing: Hashing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = list_lengths(batch["embedding"])
        for dimensions in np.unique(lengths).tolist():
            rows = batch.filter(lengths == dimensions)
            sketches, buckets = hashing.signs(
                _normalize_vectors(rows["embedding"]), hashing.planes(dimensions)
            )
            offsets = np.arange(len(rows) + 1) * hashing.tables
            yield pa.record_batch(
                {
                    "leader": rows["leader"],
                    "sketch": list(map(bytes, sketches)),
                    "buckets": to_list_array(
                        offsets, buckets.ravel() | dimensions << hashing.bits
                    ),
                }
            )


def _replicate_to_tiles(entries: DataFrame, strip_vectors: int) -> DataFrame:
    """Replicate each bucket entry to every (``low``, ``high``) tile that includes its ``strip``."""
    num_strips = F.ceil(count("*") / strip_vectors).cast("int").alias("strips")
    skewed_buckets = checkpoint_to_storage(
        entries.groupBy("table", "bucket").agg(num_strips).where("strips > 1")
    )
    return (
        lookup_join(entries, skewed_buckets, ["table", "bucket"], "left")
        .fillna(1, "strips")
        .selectExpr("*", "int(pmod(xxhash64(leader), strips)) AS strip")
        .selectExpr("*", "explode(sequence(0, strips - 1)) AS other")
        .selectExpr("*", "least(strip, other) AS low", "greatest(strip, other) AS high")
        .drop("strips", "other")
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *_TILE_KEY)
    return partitioned.sortWithinPartitions(*_TILE_KEY, "strip")


def _find_similar_pairs(
    tile: pa.RecordBatch, vectors: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the tile's unique row index pairs whose inner product is at least ``threshold``."""
    bounds = run_bounds(tile["strip"].to_numpy())
    right_start = bounds[-2]
    if not right_start and tile["low"][0] != tile["high"][0]:
        return np.empty((2, 0), np.int64)
    is_similar = vectors[: bounds[1]] @ vectors[right_start:].T >= threshold
    left, right = np.nonzero(is_similar if right_start else np.triu(is_similar, 1))
    return np.array([left, right + right_start])


def _filter_by_sketch_similarity(
    hashing: Hashing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in iter_sorted_groups(batches, *_TILE_KEY):
        bits = np.unpackbits(
            np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8)
        )
        signs = bits.reshape(len(tile), SKETCH_BITS).astype(np.float32) * 2 - 1
        is_candidate = np.zeros(len(tile), bool)
        is_candidate[
            _find_similar_pairs(tile, signs, SKETCH_BITS - 2 * hashing.slack)
        ] = True
        if is_candidate.any():
            yield tile.drop_columns("sketch").filter(is_candidate)


def _verify_tiles(
    hashing: Hashing, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield link summaries per tile, counting a pair only in the first table where it collides."""
    planes_by_dim = {}
    for tile in iter_sorted_groups(batches, *_TILE_KEY):
        unit_vectors = _normalize_vectors(tile["embedding"])
        left, right = _find_similar_pairs(tile, unit_vectors, threshold)
        if (dimensions := unit_vectors.shape[1]) not in planes_by_dim:
            planes_by_dim[dimensions] = hashing.planes(dimensions)
        _, buckets = hashing.signs(unit_vectors, planes_by_dim[dimensions])
        for prior_buckets in buckets.T[: tile["table"][0].as_py()]:
            no_collision = prior_buckets[left] != prior_buckets[right]
            left = left[no_collision]
            right = right[no_collision]
        if len(left):
            yield summarize_links(tile, left, right)
