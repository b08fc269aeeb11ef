"""Build word shingle sets and count the shingles that are unique to each document."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from lanewright.llm.batches import (
    to_list_array,
    hash_strings,
    split_lowercase_words,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    iter_sorted_groups,
    iter_text_chunks,
)
from lanewright.session import get_shuffle_partitions

SHINGLES_PER_BUCKET = 1_000_000

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``shingles``, the sorted 64-bit hashes of its distinct shingles."""
    passthrough_schema = texts.drop("text").schema.toDDL()

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, offsets = _hash_shingle_sets(chunk["text"], width)
            sets = to_list_array(offsets, shingles.view(np.int64))
            yield chunk.drop_columns("text").append_column("shingles", sets)

    return texts.mapInArrow(
        compute_shingles, f"{passthrough_schema}, shingles array<bigint>"
    )


def set_digests(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with the ``size`` and 128-bit ``digest`` of its shingle set."""
    passthrough_schema = texts.drop("text").schema.toDDL()

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, offsets = _hash_shingle_sets(chunk["text"], width)
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
            ]
            with_size = chunk.drop_columns("text").append_column(
                "size", pa.array(np.diff(offsets))
            )
            yield with_size.append_column("digest", pa.array(digests, pa.binary()))

    return texts.mapInArrow(
        compute_digests, f"{passthrough_schema}, size bigint, digest binary"
    )


def count_unshared_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return ``private``, a tight lower bound on the number of unshared shingles, per ``doc_id``.

    This is the only step that shuffles every shingle in the corpus, so shingles are truncated to
    32-bit fingerprints and packed into binary rows. A collision can only make a shingle look
    shared. ``total_shingles``, the sum of the set sizes, determines the number of buckets. Two
    occurrences prove that a shingle is shared, so each chunk emits at most two. This avoids bucket
    skew even when a shingle appears in every document.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    num_buckets = max(num_partitions, total_shingles // SHINGLES_PER_BUCKET)

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, offsets = _hash_shingle_sets(chunk["text"], width)
            order = np.argsort(shingles)
            sorted_shingles = shingles[order]
            redundant_indices = order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]
            ids = np.delete(
                np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets)),
                redundant_indices,
            )
            shingles = np.delete(shingles, redundant_indices)
            yield _serialize_buckets((shingles >> 32) % num_buckets, ids, shingles)

    def count_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, fingerprints in _opened(batches):
            order = np.argsort(fingerprints)
            bounds = run_bounds(fingerprints[order])
            singleton_indices = order[bounds[:-1][np.diff(bounds) == 1]]
            unique_ids, counts = np.unique(ids[singleton_indices], return_counts=True)
            id_hashes = (unique_ids.view(np.uint64) * _ODD_MULTIPLIER) >> 32
            yield _serialize_buckets(id_hashes % num_buckets, unique_ids, counts)

    def sum_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, counts in _opened(batches):
            unique_ids, codes = np.unique(ids, return_inverse=True)
            unshared_counts = np.bincount(codes, counts).astype(np.int64)
            yield pa.record_batch({"doc_id": unique_ids, "private": unshared_counts})

    def shuffle_by_bucket(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_partitions, "bucket").sortWithinPartitions(
            "bucket"
        )

    bucket_schema = "bucket int, ids binary, values binary"
    fingerprints = shuffle_by_bucket(
        texts.select("doc_id", "text").mapInArrow(emit_fingerprints, bucket_schema)
    )
    counts = shuffle_by_bucket(fingerprints.mapInArrow(count_singletons, bucket_schema))
    return counts.mapInArrow(sum_partial_counts, "doc_id bigint, private bigint")


def _hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a flat array with offsets."""
    words = split_lowercase_words(texts)
    lengths = np.diff(words.offsets)
    # Zero padding completes the single shingle of a text with fewer than ``width`` words.
    padded_offsets = lengths_to_offsets(lengths + width)
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[concat_ranges(padded_offsets[:-1], lengths)] = hash_strings(words.distinct)[
        words.codes
    ]
    window_hashes = np.zeros(len(hashes) - width, np.uint64)
    for step in range(width):
        window_hashes ^= window_hashes >> 29
        window_hashes *= _ODD_MULTIPLIER
        window_hashes += hashes[step : step + len(window_hashes)]

    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = window_hashes[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_duplicate = np.zeros(len(shingles) + 1, bool)
    is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
    is_duplicate[offsets] = False
    return shingles[~is_duplicate[:-1]], offsets - np.flatnonzero(
        is_duplicate
    ).searchsorted(offsets)


def _serialize_buckets(
    buckets: np.ndarray, ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Return one row per bucket, with its ids and the low 32 bits of its values as raw bytes."""
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    bounds = run_bounds(buckets[order])

    def serialize_column(column: np.ndarray) -> pa.Array:
        return pa.array(
            [column[order[a:b]].tobytes() for a, b in pairwise(bounds)], pa.binary()
        )

    bucket_ids = buckets[order[bounds[:-1]]].astype(np.int32)
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "ids": serialize_column(ids),
            "values": serialize_column(values.astype(np.uint32)),
        }
    )


def _opened(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the deserialized ids and values of each bucket."""
    for bucket_rows in iter_sorted_groups(batches, "bucket"):
        ids, values = (
            b"".join(bucket_rows[name].to_pylist()) for name in ("ids", "values")
        )
        yield np.frombuffer(ids, np.int64), np.frombuffer(values, np.uint32)
