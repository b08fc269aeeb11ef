"""Vectorised helpers for processing Arrow record batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 5_000_000


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_batch_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into balanced slices, each exceeding ``limit`` by less than a row's weight."""
    offsets = lengths_to_offsets(weights)
    num_slices = offsets[-1] // limit + 1
    for start, stop in pairwise(
        run_bounds(offsets[:-1] * num_slices // (offsets[-1] + 1))
    ):
        yield batch.slice(start, stop - start)
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about ``limit`` bytes of ``text`` each, without splitting any row."""
    for batch in batches:
        yield from split_batch_by_weight(
            batch, pc.binary_length(batch["text"]).to_numpy(), limit
        )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. The input must be sorted by the integer columns in ``keys``."""

    def iter_runs() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[name].to_numpy() for name in keys]
            for start, stop in pairwise(run_bounds(*columns)):
                yield [column[start] for column in columns], batch.slice(
                    start, stop - start
                )

    for _, runs in groupby(iter_runs(), itemgetter(0)):
        yield pa.concat_batches([run for _, run in runs])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(list_lengths(word_lists))
    empty_idx = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_idx),
        offsets - empty_idx.searchsorted(offsets),
    )


def split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split the texts into words."""
    return split_words(pc.ascii_lower(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    raw_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, raw_bytes), np.uint64, len(raw_bytes)
    )


def lookup_indices(values: pa.Array, table: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return each value's index in ``table``, or -1 if it is missing.

    The entries of ``table`` must be distinct. The hash table is built on the smaller side.
    """
    if len(table) <= len(values):
        return pc.index_in(values, value_set=table).fill_null(-1).to_numpy()
    encoded = values.dictionary_encode(null_encoding="encode")
    codes = lookup_indices(table, encoded.dictionary)
    table_indices = np.full(len(encoded.dictionary), -1, np.int32)
    table_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
    return table_indices[encoded.indices.to_numpy()]


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def interleave_by_mask(mask: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Take the next value from ``first`` where ``mask`` is true, and from ``second`` otherwise."""
    indices = np.where(mask, np.cumsum(mask), len(first) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([first, second.cast(first.type)]).take(indices)


def to_matrix(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a float64 matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy().astype(np.float64)
    return values.reshape(len(lists), len(values) // len(lists))
