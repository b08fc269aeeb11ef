"""A hashed maximum-entropy language model with a class-factored softmax.

    P(word | history) = P(class | history) * P(word | class, history)

Both factors are softmaxes over sums of weights (Mikolov et al., ASRU 2011). The unigram weight of
each word in the corpus is the logarithm of its smoothed count. The bigram, trigram and skip
features use whole words. Their weights are hashed into one table and learned by gradient descent.

A word's class is a hash of its prefix. Within a class, the most frequent words each get a dedicated
column of the table, and the rest are hashed into shared columns by suffix. The (class, column) pair
is the word's *cell*. Words in the same cell differ only in their unigram weight, so an exact
softmax over a vocabulary of any size costs two rows of ``WIDTH`` terms.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnull,
    lit,
    nvl,
    pmod,
    posexplode,
    xxhash64,
)

from lanewright.llm.batches import (
    TokenizedTexts,
    to_list_array,
    hash_strings,
    split_lowercase_words,
    lookup_indices,
    iter_text_chunks,
)
from lanewright.llm.frames import (
    split_by_frequency,
    checkpoint_to_storage,
    select_texts,
    with_text_key,
)
from lanewright.operators.joins import lookup_join
from lanewright.sources.scratch import scratch_scope

# Both the number of classes and the number of columns per class.
WIDTH = 32
SMOOTHING = 0.5
# Lookback distances for each feature: bigram, trigram and two skip features.
FEATURES = ((1,), (1, 2), (2,), (3,))
# Words are never empty, so the empty string is a safe end-of-text marker.
END_TOKEN = ""

_TOKENS_PER_STEP = 2048
_TOKENS_PER_ROW = 16
_SHARDS = 256
_MAX_EXPONENT = 25
# Quantization step for serialized weights and deltas, which compress to about one byte each.
_WEIGHT_UNIT = np.float32(2**-12)
# Header for compressed integers: bytes per value, then the number of values.
_HEADER_FORMAT = "<BI"
_ROW_DTYPE = np.dtype((np.void, WIDTH * _WEIGHT_UNIT.itemsize))
_PAIRS_PER_ROW = WIDTH // 2
_START_PADDING = WIDTH * WIDTH
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)


class Cells(NamedTuple):
    """The words that have a dedicated column, and their column indices."""

    words: pa.Array
    columns: np.ndarray

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the cell id, ``class * WIDTH + column``, of each word, including unknown ones."""
        columns = WIDTH // 2 + _affix_hashes(words, -2, None) % (WIDTH // 2)
        indices = lookup_indices(words, self.words)
        columns[indices >= 0] = self.columns[indices[indices >= 0]]
        return _word_classes(words) * WIDTH + columns


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Only ``rare`` is unbounded in size, and it stays distributed.

    Attributes:
        tokens, distinct: the total and distinct token counts of the training data.
        frequent, rare: the training ``count`` of every ``word``, split by frequency.
        masses: the smoothed count of each cell. Shared cells reserve mass for one unknown word.
        shards: the hashed feature table, compressed in blocks of rows.
    """

    tokens: int
    distinct: int
    frequent: pa.Table
    rare: DataFrame
    cells: Cells
    masses: np.ndarray
    shards: list[bytes]

    @property
    def weights(self) -> np.ndarray:
        """A decompressed copy of the feature table. Training and scoring make one only in tasks."""
        return _unpacked_table(self.shards)


def train_language_model(
    documents: DataFrame,
    *,
    table_bits: int | None = None,
    rounds: int = 3,
    epochs: int = 1,
    learning_rate: float = 0.5,
    broadcast_words: int = 500_000,
) -> LanguageModel:
    """Count tokens and train the feature weights on the full corpus.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text.
    Null text is treated as empty, duplicate rows are each counted, and other columns are ignored.
    With empty input, the model is uniform over its cells.

    Args:
        table_bits: the feature table has ``2**table_bits`` rows of ``WIDTH`` weights. Must be 8 to
            24. By default it scales with the token count, from 16 to 20 (8 to 128 MB per copy).
        rounds: the number of data splits per epoch. In each round, every task runs gradient descent
            on its own texts from the current weights, and the updates are averaged. The weights
            therefore depend slightly on how the input is partitioned.
        broadcast_words: the maximum number of word counts to broadcast to the executors.
    """
    if table_bits is not None and not 8 <= table_bits <= 24:
        raise ValueError("table_bits must be from 8 to 24")
    texts = select_texts(documents)
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "word string, count bigint"
    )
    vocabulary = checkpoint_to_storage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    frequent, rare = split_by_frequency(vocabulary, broadcast_words)
    cells = _choose_cells(frequent["word"].combine_chunks())
    token_counts, distinct_counts = _cell_totals(vocabulary, cells)
    masses = (token_counts + SMOOTHING * distinct_counts).reshape(WIDTH, WIDTH)
    masses[:, WIDTH // 2 :] += SMOOTHING

    num_rows = 2 ** (table_bits or _table_bits(int(token_counts.sum())))
    shards = [
        _compress_weights(np.zeros((num_rows // _SHARDS, WIDTH), np.float32))
    ] * _SHARDS
    uses = [_compress_integers(np.zeros(num_rows // _SHARDS, np.int64))] * _SHARDS
    sc = documents.sparkSession.sparkContext
    num_tasks = _choose_num_training_tasks(
        int(token_counts.sum()) // max(rounds, 1), num_rows, sc.defaultParallelism
    )
    for epoch in range(epochs):
        for round_index in range(rounds):
            round_texts = texts.where(
                pmod(xxhash64("doc_id", lit(epoch)), rounds) == round_index
            )
            broadcast_state = sc.broadcast((shards, uses))
            train_partition = partial(
                _descend, broadcast_state, cells, masses, learning_rate
            )
            _apply_mean_update(
                round_texts.coalesce(num_tasks), train_partition, shards, uses
            )
            broadcast_state.destroy()
    return LanguageModel(
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        frequent,
        rare,
        cells,
        masses,
        shards,
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of every row. A null or blank text consists of just the end token.

    Duplicate rows and rows with a null id are scored like any other. Other columns are ignored.

    Returns:
        ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and the log10 probability
        under the smoothed counts alone (``base_score``) and under the model (``score``).
    """
    sc = documents.sparkSession.sparkContext
    tables = sc.broadcast((_sort_by_hash(model.frequent), model.shards))
    partial_scores = checkpoint_to_storage(
        with_text_key(select_texts(documents)).mapInArrow(
            partial(_score_batches, tables, model.cells, model.masses),
            "doc_id bigint, text_key struct<id: bigint, hash: bigint>, n_tokens bigint, "
            "log_counts double, log_context double, rare array<string>",
        )
    )
    rare_tokens = partial_scores.select(
        "text_key", posexplode("rare").alias("at", "word")
    )
    # Duplicate rows share a key and emit the same words, so divide the totals by the row count.
    row_count = count_if("first")
    rare_scores = (
        lookup_join(
            rare_tokens.selectExpr("text_key", "word", "at = 0 AS first"),
            model.rare,
            ["word"],
            "left",
        )
        .groupBy("text_key")
        .agg(
            (count_if(isnull("count")) / row_count).cast("bigint").alias("unknown"),
            (F.sum(F.log10(nvl("count", lit(0)) + SMOOTHING)) / row_count).alias(
                "log_rare"
            ),
        )
    )
    log_counts = expr("log_counts + nvl(log_rare, 0)")
    log_total = log10(model.tokens + SMOOTHING * (model.distinct + 1))
    return lookup_join(
        partial_scores.drop("rare"), rare_scores, ["text_key"], "left"
    ).select(
        "doc_id",
        "n_tokens",
        expr("n_tokens - nvl(unknown, 0)").alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_context")).alias("score"),
    )


def _table_bits(num_tokens: int) -> int:
    """Choose the table's index bits, capped so that each task can hold a few copies in memory."""
    return min(max((num_tokens // _TOKENS_PER_ROW).bit_length(), 16), 20)


def _choose_num_training_tasks(num_tokens: int, rows: int, num_cores: int) -> int:
    """Choose the number of parallel gradient descent tasks for ``num_tokens`` tokens.

    Each task emits a delta for nearly the whole table, even on a small partition. Large tasks are
    therefore preferred, and idle cores are used only while each task still makes about as many row
    accesses as it emits weights. This bounds network traffic per token regardless of cluster size.
    """
    num_large_tasks = num_tokens // (_TOKENS_PER_ROW * rows)
    row_accesses = num_tokens * 2 * len(FEATURES)
    max_efficient_tasks = max(-(-row_accesses // (rows * WIDTH)), 2)
    return max(num_large_tasks, min(max_efficient_tasks, num_cores))


def _compress_integers(integers: np.ndarray) -> bytes:
    """Compress non-negative integers as byte planes, dropping high planes that are all zero."""
    byte_width = max(-(-int(integers.max()).bit_length() // 8), 1)
    planes = np.stack(
        [(integers.ravel() >> 8 * byte).astype(np.uint8) for byte in range(byte_width)]
    )
    header = struct.pack(_HEADER_FORMAT, *planes.shape)
    return header + pa.compress(planes.ravel(), "zstd", asbytes=True)


def _decompress_integers(compressed: bytes, dtype: type = np.int64) -> np.ndarray:
    byte_width, count = struct.unpack_from(_HEADER_FORMAT, compressed)
    planes = pa.decompress(
        compressed[struct.calcsize(_HEADER_FORMAT) :], byte_width * count, "zstd"
    )
    high_plane, *lower_planes = np.frombuffer(planes, np.uint8).reshape(
        byte_width, count
    )[::-1]
    integers = high_plane.astype(dtype)
    for plane in lower_planes:
        integers <<= 8
        integers |= plane
    return integers


def _compress_weights(weights: np.ndarray) -> bytes:
    """Quantize, zigzag-encode (sign in the lowest bit) and compress the weights."""
    quantized = np.rint(weights / _WEIGHT_UNIT).astype(np.int32)
    return _compress_integers(((quantized << 1) ^ (quantized >> 31)).view(np.uint32))


def _decompress_weights(compressed: bytes) -> np.ndarray:
    quantized = _decompress_integers(compressed, np.int32).reshape(-1, WIDTH)
    signs = -(quantized & 1)
    quantized >>= 1
    quantized ^= signs
    return np.multiply(quantized, _WEIGHT_UNIT, dtype=np.float32)


def _unpacked_table(shards: list[bytes]) -> np.ndarray:
    weights = _allocate_aligned_rows(len(shards) * len(_decompress_weights(shards[0])))
    for block, shard in zip(np.split(weights, len(shards)), shards):
        block[:] = _decompress_weights(shard)
    return weights


def _allocate_aligned_rows(count: int) -> np.ndarray:
    """Allocate weight rows, aligned so that each spans two cache lines instead of three."""
    buffer = np.empty((count + 1) * WIDTH, np.float32)
    start = -buffer.ctypes.data % _ROW_DTYPE.itemsize // buffer.itemsize
    return buffer[start : start + count * WIDTH].reshape(count, WIDTH)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    distinct, codes, offsets = split_lowercase_words(texts)
    return TokenizedTexts(
        pa.concat_arrays([distinct, pa.array([END_TOKEN], distinct.type)]),
        np.insert(codes, offsets[1:], len(distinct)),
        offsets + np.arange(len(offsets)),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        tokens = _tokenize(chunk["text"])
        counts = np.bincount(tokens.codes)
        yield pa.record_batch({"word": tokens.distinct, "count": counts}).filter(
            counts > 0
        )


def _affix_hashes(words: pa.Array, start: int, stop: int | None) -> np.ndarray:
    affixes = pc.utf8_slice_codeunits(words, start, stop).dictionary_encode()
    return hash_strings(affixes.dictionary).astype(np.uint32)[
        affixes.indices.to_numpy()
    ]


def _word_classes(words: pa.Array) -> np.ndarray:
    return _affix_hashes(words, 0, 2) % WIDTH


def _choose_cells(words_by_frequency: pa.Array) -> Cells:
    classes = _word_classes(words_by_frequency)
    top_indices = [
        np.flatnonzero(classes == class_id)[: WIDTH // 2] for class_id in range(WIDTH)
    ]
    columns = np.concatenate([np.arange(len(indices)) for indices in top_indices])
    return Cells(words_by_frequency.take(np.concatenate(top_indices)), columns)


def _cell_totals(vocabulary: DataFrame, cells: Cells) -> np.ndarray:
    """Count the tokens and distinct words in each of the ``WIDTH**2`` cells."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids = cells.of(batch["word"]).astype(np.int32)
            yield pa.record_batch({"cell": cell_ids, "count": batch["count"]})

    by_cell = vocabulary.mapInArrow(assign_cells, "cell int, count bigint").groupBy(
        "cell"
    )
    totals = np.zeros((2, WIDTH * WIDTH), np.int64)
    for cell, token_count, distinct_count in by_cell.agg(
        F.sum("count"), F.count("*")
    ).collect():
        totals[:, cell] = token_count, distinct_count
    return totals


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> 15)) + values) * _ODD_MULTIPLIER


def _hash_contexts(tokens: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of the preceding context words for each feature and token."""
    lagged_hashes = [hashes.astype(np.uint32)[tokens.codes]]
    for _ in range(max(map(max, FEATURES))):
        lagged_hashes.append(np.roll(lagged_hashes[-1], 1))
        lagged_hashes[-1][tokens.offsets[:-1]] = _START_PADDING
    contexts = np.empty((len(FEATURES), len(tokens.codes)), np.uint32)
    for feature, lags in enumerate(FEATURES):
        contexts[feature] = (feature + 1) << 12
        for lag in lags:
            contexts[feature] = _mix_hashes(contexts[feature], lagged_hashes[lag])
    return contexts


class _SoftmaxFactor(NamedTuple):
    """One softmax factor, evaluated for each token in a batch.

    Attributes:
        rows, weights: the table row index and its weights, for each feature and token.
        terms, totals: the unnormalized softmax terms and their sum per token.
        truth: the indices of the targets in the flattened terms.
    """

    rows: np.ndarray
    weights: np.ndarray
    terms: np.ndarray
    totals: np.ndarray
    truth: np.ndarray


class _FactoredSoftmax:
    """Computes a table's softmax factors for up to ``_TOKENS_PER_STEP`` tokens at a time."""

    def __init__(self, weights: np.ndarray, masses: np.ndarray) -> None:
        class_masses = masses.sum(axis=1)
        self._weights = weights
        self._class_prior = _allocate_aligned_rows(_TOKENS_PER_STEP)
        self._class_prior[:] = class_masses / class_masses.sum()
        self._column_priors = (masses / class_masses[:, None]).astype(np.float32)
        self._read = _allocate_aligned_rows(len(FEATURES) * _TOKENS_PER_STEP)
        self._terms = _allocate_aligned_rows(_TOKENS_PER_STEP)

    def of(self, contexts: np.ndarray, cells: np.ndarray) -> Iterator[_SoftmaxFactor]:
        """Yield the class factor, then the column factor. Each overwrites the shared buffers."""
        classes = cells // WIDTH
        yield self._factor(contexts, self._class_prior[: len(cells)], classes)
        prior = self._column_priors.take(classes, axis=0)
        yield self._factor(
            _mix_hashes(contexts, classes), prior, cells - classes * WIDTH
        )

    def _factor(
        self, hashes: np.ndarray, prior: np.ndarray, targets: np.ndarray
    ) -> _SoftmaxFactor:
        shift = 33 - len(self._weights).bit_length()
        rows = (hashes >> shift).astype(np.intp)
        row_weights = self._read[: rows.size].reshape(*rows.shape, WIDTH)
        terms = self._terms[: len(targets)]
        logits = row_weights[0]
        for feature, feature_rows in enumerate(rows):
            # Indices are always in range; mode="clip" avoids the slower bounds check.
            self._weights.take(
                feature_rows, axis=0, mode="clip", out=row_weights[feature]
            )
            if feature:
                logits = np.add(logits, row_weights[feature], out=terms)
        if terms.min() < -_MAX_EXPONENT or terms.max() > _MAX_EXPONENT:
            terms.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=terms)
        np.exp(terms, out=terms)
        terms *= prior
        target_indices = np.arange(0, terms.size, WIDTH) + targets
        return _SoftmaxFactor(
            rows, row_weights, terms, np.einsum("ij->i", terms), target_indices
        )


def _expand_to_rows(values: np.ndarray) -> np.ndarray:
    """Repeat each value across a row. Copying is faster than broadcasting over such short rows."""
    return values.repeat(WIDTH).reshape(-1, WIDTH)


def _build_minibatches(
    texts: pa.Array, cells: Cells
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split token contexts and cells round-robin into minibatches, eagerly while still in cache."""
    tokens = _tokenize(texts)
    cell_ids = cells.of(tokens.distinct)[tokens.codes]
    contexts = _hash_contexts(tokens, hash_strings(tokens.distinct))
    num_steps = -(-len(cell_ids) // _TOKENS_PER_STEP)
    return [
        (contexts[:, step::num_steps].copy(), cell_ids[step::num_steps].copy())
        for step in range(num_steps)
    ]


def _descend(
    current: Broadcast,
    cells: Cells,
    masses: np.ndarray,
    learning_rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run one pass of minibatch gradient descent over a partition and yield per-shard deltas."""
    initial_shards, initial_uses = current.value
    weights = _unpacked_table(initial_shards)
    uses = np.concatenate([_decompress_integers(shard) for shard in initial_uses])
    softmax = _FactoredSoftmax(weights, masses)
    for chunk in iter_text_chunks(batches):
        for batch in _build_minibatches(chunk["text"], cells):
            for rows, row_weights, gradient, totals, target_indices in softmax.of(
                *batch
            ):
                gradient /= _expand_to_rows(totals)
                gradient.ravel()[target_indices] -= 1
                _apply_gradient_step(
                    weights, uses, rows, gradient, learning_rate, row_weights
                )

    sharded_tables = (np.split(table, _SHARDS) for table in (weights, uses))
    for shard, (final_weights, final_uses) in enumerate(zip(*sharded_tables)):
        usage_delta = final_uses - _decompress_integers(initial_uses[shard])
        if usage_delta.any():
            yield _shard_row(
                shard,
                final_weights - _decompress_weights(initial_shards[shard]),
                usage_delta,
            )


def _apply_gradient_step(
    weights: np.ndarray,
    uses: np.ndarray,
    rows: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
    row_weights: np.ndarray | None = None,
) -> None:
    """Apply a gradient descent step to each token's weight ``rows`` and increment their ``uses``.

    Writing back whole rows is much faster than a scatter-add, but would keep only one update for a
    repeated row. Repeated rows are therefore left unchanged, and their updates scatter-added last.
    The table far exceeds any CPU cache, so pass ``weights[rows]`` as ``row_weights`` if available.
    """
    uses_before = uses.take(rows)
    np.add.at(uses, rows.ravel(), 1)
    uses_after = uses.take(rows)
    batch_counts = uses_after - uses_before
    # A row's step size decays with its usage count. The last term bounds its update per batch.
    rates = (
        -1 / (np.sqrt(uses_after + WIDTH) / learning_rate + batch_counts * 0.5)
    ).astype(np.float32)

    duplicate_indices = np.flatnonzero(batch_counts > 1)
    deferred_updates = gradient.take(duplicate_indices, axis=0, mode="wrap")
    deferred_updates *= _expand_to_rows(rates.take(duplicate_indices))
    rates.put(duplicate_indices, 0)

    row_weights = weights[rows] if row_weights is None else row_weights
    row_view = weights.view(_ROW_DTYPE).ravel()
    # Iterate in reverse: the most recently read rows are the most likely to still be in cache.
    for feature in reversed(range(len(rows))):
        updated_weights = _expand_to_rows(rates[feature])
        updated_weights *= gradient
        updated_weights += row_weights[feature]
        row_view[rows[feature]] = updated_weights.view(_ROW_DTYPE).ravel()
    _scatter_add(weights, rows.take(duplicate_indices), deferred_updates)


def _scatter_add(weights: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Add each update to its row, using a complex64 view to add two weights at a time."""
    indices = ((rows - np.arange(len(rows))) * _PAIRS_PER_ROW).repeat(_PAIRS_PER_ROW)
    indices += np.arange(len(indices))
    np.add.at(
        weights.view(np.complex64).ravel(), indices, updates.view(np.complex64).ravel()
    )


def _shard_row(shard: int, change: np.ndarray, used: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": [shard],
            "change": [_compress_weights(change)],
            "used": [_compress_integers(used)],
        }
    )


def _average_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the tasks' deltas for each row, weighted by how often each task used the row."""
    weighted_sums, uses = {}, {}
    for batch in batches:
        for shard, change, used in zip(*batch.to_pydict().values()):
            usage_counts = _decompress_integers(used)[:, None]
            weighted_delta = _decompress_weights(change) * usage_counts
            weighted_sums[shard], uses[shard] = (
                weighted_sums.get(shard, 0) + weighted_delta,
                uses.get(shard, 0) + usage_counts,
            )
    for shard, used in uses.items():
        yield _shard_row(shard, weighted_sums[shard] / np.maximum(used, 1), used)


def _apply_mean_update(
    texts: DataFrame, train_partition: partial, shards: list[bytes], uses: list[bytes]
) -> None:
    """Add the tasks' mean delta to ``shards`` and their row usage counts to ``uses``, in place.

    Deltas are streamed to the driver, and only one shard is decompressed at a time.
    """
    schema = "shard bigint, change binary, used binary"
    deltas = texts.select("text").mapInArrow(train_partition, schema)
    # Checkpointing the means frees the per-task deltas, so they don't fill the disk across rounds.
    with scratch_scope(texts.sparkSession):
        mean_deltas = checkpoint_to_storage(
            deltas.repartition("shard").mapInArrow(_average_shards, schema)
        )
        for shard, change, used in mean_deltas.toLocalIterator():
            updated_weights = _decompress_weights(shards[shard]) + _decompress_weights(
                change
            )
            shards[shard] = _compress_weights(updated_weights)
            uses[shard] = _compress_integers(
                _decompress_integers(uses[shard]) + _decompress_integers(used)
            )


def _sort_by_hash(words: pa.Table) -> pa.Table:
    hashes = hash_strings(words["word"].combine_chunks())
    return (
        words.append_column("hash", pa.array(hashes)).sort_by("hash").combine_chunks()
    )


def _lookup_indices_by_hash(
    words: pa.Array, hashes: np.ndarray, table: pa.Table
) -> np.ndarray:
    """Binary-search a hash-sorted table for each word's index, returning -1 for missing words.

    Matches are verified against the words, and a hash collision falls back to a lookup by string.
    """
    table_hashes = table["hash"].to_numpy()
    order = hashes.argsort()
    positions = table_hashes.searchsorted(hashes[order])
    in_bounds = np.flatnonzero(positions < len(table_hashes))
    hits = in_bounds[table_hashes[positions[in_bounds]] == hashes[order[in_bounds]]]
    if (
        not table["word"]
        .take(positions[hits])
        .equals(pa.chunked_array([words.take(order[hits])]))
    ):
        return lookup_indices(words, table["word"])
    indices = np.full(len(words), -1, np.int32)
    indices[order[hits]] = positions[hits]
    return indices


def _score_batches(
    tables: Broadcast,
    cells: Cells,
    masses: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial score, excluding its ``rare`` word counts, which need a join."""
    frequent, shards = tables.value
    softmax = _FactoredSoftmax(_unpacked_table(shards), masses)
    log_counts = np.append(np.log10(frequent["count"].to_numpy() + SMOOTHING), 0)
    for chunk in iter_text_chunks(batches):
        tokens = _tokenize(chunk["text"])
        cell_ids = cells.of(tokens.distinct)[tokens.codes]
        hashes = hash_strings(tokens.distinct)
        contexts = _hash_contexts(tokens, hashes)
        log_context = -np.log(masses.ravel()[cell_ids])
        for start in range(0, len(cell_ids), _TOKENS_PER_STEP):
            batch = slice(start, start + _TOKENS_PER_STEP)
            for factor in softmax.of(contexts[:, batch], cell_ids[batch]):
                log_context[batch] += np.log(
                    factor.terms.take(factor.truth) / factor.totals
                )

        word_indices = _lookup_indices_by_hash(tokens.distinct, hashes, frequent)[
            tokens.codes
        ]
        rare_positions = np.flatnonzero(word_indices < 0)
        rare_words = tokens.distinct.take(tokens.codes[rare_positions])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_key": chunk["text_key"],
                "n_tokens": np.diff(tokens.offsets),
                "log_counts": np.add.reduceat(
                    log_counts[word_indices], tokens.offsets[:-1]
                ),
                "log_context": np.add.reduceat(log_context, tokens.offsets[:-1])
                / log(10),
                "rare": to_list_array(
                    rare_positions.searchsorted(tokens.offsets), rare_words
                ),
            }
        )
