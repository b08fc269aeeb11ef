"""Pack documents into training sequences by sum-of-squares bin packing (Csirik et al., JACM 2006).

Open sequences are counted by their remaining capacity, or *gap*. Each piece is placed to minimize
the sum of the squares of those counts. This keeps many gap sizes available, so most sequences end
up exactly full. Gaps left at the end are wasted space, so the emptier half of the sequences is
repacked recursively for as long as that reduces the number of sequences.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat,
    desc,
    lit,
    nvl,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from lanewright.llm.batches import iter_sorted_groups
from lanewright.llm.expressions import let
from lanewright.llm.frames import checkpoint_to_storage
from lanewright.session import get_shuffle_partitions

MAX_SEQUENCE_LENGTH = 2048
ID_BYTES = 4


def split_into_pieces(
    encoded: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, end_id: int = 0
) -> DataFrame:
    """Append ``end_id`` to each row's ``ids`` and split them into pieces of up to ``capacity`` ids.

    Token ids are stored as little-endian 32-bit integers, the format that training code reads. All
    pieces but a document's last are full. Null or empty ``ids`` produce just the end id. Duplicate
    rows and rows with a null ``doc_id`` are split like any other. Other columns are ignored.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids``.
    """
    terminated_ids = concat(
        nvl("ids", lit(b"")), lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    bytes_per_piece = lit(ID_BYTES * capacity)

    def split_ids(ids: Column) -> Column:
        starts = sequence(lit(1), F.length(ids), bytes_per_piece)
        return transform(starts, lambda start: substring(ids, start, bytes_per_piece))

    pieces = encoded.select(
        "doc_id", posexplode(let(terminated_ids, split_ids)).alias("piece", "ids")
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        f"bigint(piece) * {capacity} AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, shard_pieces: int = 10_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` within that sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Rows are hash-partitioned into shards
    of about ``shard_pieces``, so each shard reflects the overall length distribution. Shards are
    packed independently, longest piece first. Ties are broken by id, so task retries are
    deterministic. Duplicate rows are each packed. Other columns pass through, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Both are null for a piece whose length is
    null or outside the range 1 to ``capacity``.
    """
    pieces = checkpoint_to_storage(pieces.drop("sequence_id", "offset"))
    num_shards = max(1, round(pieces.count() / shard_pieces))
    sharded = pieces.select(
        pmod(xxhash64("doc_id", "piece"), num_shards).cast("int").alias("shard"),
        struct("*").alias("row"),
    )
    return (
        sharded.repartitionById(
            min(num_shards, get_shuffle_partitions(pieces.sparkSession)), "shard"
        )
        .sortWithinPartitions(
            "shard", desc("row.length"), "row.doc_id", xxhash64("row")
        )
        .mapInArrow(
            partial(_pack_shards, capacity, num_shards),
            f"{sharded.drop('shard').schema.toDDL()}, sequence_id bigint, offset bigint",
        )
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, listing the pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, piece) -> concat(joined, piece)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


class OpenSequences:
    """The partially filled sequences of one shard, indexed by gap size."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int32)
        self._by_gap: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset."""
        gap = self._best_gap(length)
        if gap == self._capacity:
            sequence_index, self._opened = self._opened, self._opened + 1
        else:
            sequence_index = self._by_gap[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._by_gap[gap - length].append(sequence_index)
            self._counts[gap - length] += 1
        return sequence_index, self._capacity - gap

    def _best_gap(self, length: int) -> int:
        """Return the gap that minimizes the resulting sum of squares, breaking ties by smallest.

        A gap equal to the capacity means a new sequence. Empty and full sequences are not counted.
        """
        source_counts = self._counts[length:]
        added_costs = 2 * self._counts[: len(source_counts)] + 1
        added_costs[0] = 0
        cost_deltas = np.where(
            source_counts > 0,
            added_costs - 2 * source_counts + 1,
            np.iinfo(np.int32).max,
        )
        cost_deltas[-1] = added_costs[-1]
        return length + int(cost_deltas.argmin())


def _try_pack(
    lengths: np.ndarray, capacity: int, sequence_limit: float = np.inf
) -> np.ndarray | None:
    """Return each piece's sequence index and offset, or None if ``sequence_limit`` is reached."""
    sequences = OpenSequences(capacity)
    placements = np.array([sequences.place(length) for length in lengths.tolist()]).T
    sequence_lengths = np.bincount(placements[0], lengths)
    if len(sequence_lengths) >= sequence_limit:
        return None
    underfilled = np.flatnonzero(sequence_lengths < np.median(sequence_lengths))
    repack_mask = np.isin(placements[0], underfilled)
    if (
        len(underfilled)
        and (repacked := _try_pack(lengths[repack_mask], capacity, len(underfilled)))
        is not None
    ):
        placements[:, repack_mask] = underfilled[repacked[0]], repacked[1]
    return placements


def _pack_shards(
    capacity: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in iter_sorted_groups(batches, "shard"):
        lengths = shard["row"].field("length").fill_null(0).to_numpy()
        is_valid = (lengths >= 1) & (lengths <= capacity)
        sequence_indices, offsets = placements = np.zeros((2, len(shard)), np.int64)
        if is_valid.any():
            placements[:, is_valid] = _try_pack(lengths[is_valid], capacity)
        sequence_ids = sequence_indices * shards + shard["shard"].to_numpy()
        columns = (
            pa.array(column, mask=~is_valid) for column in (sequence_ids, offsets)
        )
        yield pa.record_batch(
            [shard["row"], *columns], ["row", "sequence_id", "offset"]
        )
