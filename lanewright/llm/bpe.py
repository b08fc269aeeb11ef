"""Byte-pair encoding (BPE) using a lookup table of distinct words, with join-based decoding.

BPE merges are expensive and words repeat, so texts are split within their partitions and each
distinct word is encoded once. Token ids are then joined back by position, using a broadcast join
for frequent words (which would be hot keys) and a shuffle join for the rest.

Intended for tokenizers that discard whitespace and use end-of-word markers instead.
"""

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, posexplode, sort_array, struct
from tokenizers import Tokenizer

from lanewright.llm.batches import (
    TokenizedTexts,
    to_list_array,
    interleave_by_mask,
    list_lengths,
    lengths_to_offsets,
    lookup_indices,
    split_batch_by_weight,
    split_words,
    iter_text_chunks,
)
from lanewright.llm.frames import (
    split_by_frequency,
    checkpoint_to_storage,
    select_texts,
    with_text_key,
)
from lanewright.llm.word_encoder import WordEncoder
from lanewright.operators.joins import lookup_join
from lanewright.session import get_shuffle_partitions

DEFAULT_TOKENIZER = "word_bpe_49k.json"
BROADCAST_WORDS = 1_000_000

_DECODED_SCHEMA = "doc_id bigint, ids array<int>, decoded string"
_CHUNK_WORDS = 200_000
_CHUNK_IDS = 500_000
_BATCHES_PER_ENCODE = 8


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer (from ``$TOKENIZER_DIR`` by default) and disable truncation and padding."""
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sample = " one  two\nthree"
    text_ids = tokenizer.encode(sample, add_special_tokens=False).ids
    word_ids = tokenizer.encode(
        sample.split(), is_pretokenized=True, add_special_tokens=False
    ).ids
    if text_ids != word_ids or tokenizer.decoder is not None:
        raise ValueError(f"{path} must drop white space and have no decoder of its own")
    return tokenizer


def encode_texts(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, identical to tokenizing its full text.

    No special tokens are added. Null or blank text yields an empty array. Duplicate rows and rows
    with a null id are encoded normally, other columns are ignored, and empty input produces empty
    output. ``broadcast_words`` caps the number of word table entries broadcast to executors.
    """
    joined_df, merge_ids = _join_word_table(documents, tokenizer_path, broadcast_words)
    return joined_df.mapInArrow(merge_ids, "doc_id bigint, ids array<int>")


def encode_and_decode(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_ids`` to use one Python worker per task instead of two."""
    joined_df, merge_ids = _join_word_table(documents, tokenizer_path, broadcast_words)
    pieces = _broadcast_vocabulary(documents.sparkSession, tokenizer_path)
    return joined_df.mapInArrow(
        lambda batches: _decode_batches(pieces, merge_ids(batches)), _DECODED_SCHEMA
    )


def encode_without_shuffle(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode like ``encode_texts``, but serialize ``ids`` as little-endian 32-bit integers.

    Each batch builds its own word table. A word is encoded once per batch that contains it, but
    the corpus is scanned only once and no shuffle is needed.
    """
    encoder = _broadcast_encoder(documents.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words in _iter_word_chunks(batches):
            ids_by_word = encoder.value.encode(words.distinct).take(words.codes)
            ids = _group_ids_by_document(ids_by_word, words.offsets)
            flat_ids = ids.values.to_numpy().astype("<u4")
            id_bytes = [
                flat_ids[start:stop].tobytes()
                for start, stop in pairwise(ids.offsets.to_numpy())
            ]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": pa.array(id_bytes, pa.binary())}
            )

    return select_texts(documents).mapInArrow(encode, "doc_id bigint, ids binary")


def decode_ids(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, the in-vocabulary ``ids`` and their space-joined tokens as ``decoded``.

    Special tokens are kept. Null and unknown token ids are skipped, and a null array decodes to an
    empty string. Duplicate rows and rows with a null ``doc_id`` are decoded normally, and other
    columns are ignored.
    """
    pieces = _broadcast_vocabulary(encoded_df.sparkSession, tokenizer_path)
    df = encoded_df.selectExpr(
        "bigint(doc_id) doc_id", "CAST(nvl(ids, array()) AS array<int>) ids"
    )
    return df.mapInArrow(partial(_decode_batches, pieces), _DECODED_SCHEMA)


def _join_word_table(
    documents: DataFrame, tokenizer_path: str | None, broadcast_words: int
) -> tuple[DataFrame, Callable]:
    """Return the documents joined to the word table and a function mapping batches to token ids."""
    spark = documents.sparkSession
    texts_df = select_texts(documents)
    words_df = checkpoint_to_storage(
        _with_token_ids(
            _count_words(texts_df), _broadcast_encoder(spark, tokenizer_path)
        )
    )
    frequent_table, rare_df = split_by_frequency(words_df, broadcast_words)
    frequent_words = spark.sparkContext.broadcast(frequent_table["word"])
    frequent_ids = spark.sparkContext.broadcast(frequent_table["ids"])

    keyed_df = with_text_key(texts_df)
    indexed_df = keyed_df.mapInArrow(
        partial(_index_words, frequent_words),
        f"{keyed_df.drop('text').schema.toDDL()}, words bigint, places binary, rare array<string>",
    )
    exploded_df = indexed_df.select(
        "text_key", posexplode("rare").alias("position", "word")
    )
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    rare_ids_df = checkpoint_to_storage(
        lookup_join(exploded_df, rare_df, ["word"]).select(
            "text_key", "position", "ids"
        ),
        lambda df: df.groupBy("text_key").agg(ordered_ids.alias("rare")),
    )
    joined_df = lookup_join(indexed_df.drop("rare"), rare_ids_df, ["text_key"], "left")
    return joined_df.drop("text_key"), partial(_merge_token_ids, frequent_ids)


def _broadcast_vocabulary(spark: SparkSession, tokenizer_path: str | None) -> Broadcast:
    """Broadcast the ``id`` to ``piece`` lookup table, whose size is fixed by the vocabulary."""
    vocabulary = load_tokenizer(tokenizer_path).get_vocab()
    table = pa.table(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
    )
    return spark.sparkContext.broadcast(table)


def _broadcast_encoder(spark: SparkSession, tokenizer_path: str | None) -> Broadcast:
    return spark.sparkContext.broadcast(WordEncoder(load_tokenizer(tokenizer_path)))


def _iter_word_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    return ((chunk, split_words(chunk["text"])) for chunk in iter_text_chunks(batches))


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _iter_word_chunks(batches):
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.record_batch({"word": words.distinct, "count": counts}).filter(
                counts > 0
            )

    counts_df = texts_df.select("text").mapInArrow(
        count_per_chunk, "word string, count bigint"
    )
    return counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _with_token_ids(words_df: DataFrame, encoder: Broadcast) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, batched(batches, _BATCHES_PER_ENCODE)):
            yield batch.append_column("ids", encoder.value.encode(batch["word"]))

    return words_df.mapInArrow(encode, f"{words_df.schema.toDDL()}, ids array<int>")


def _index_words(
    frequent_words: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map words to ``frequent_words`` indices (-1 if absent) and list ``rare`` words in order."""
    for chunk, words in _iter_word_chunks(batches):
        indices = lookup_indices(words.distinct, frequent_words.value)[words.codes]
        rare_idx = np.flatnonzero(indices < 0)
        rare_words = to_list_array(
            rare_idx.searchsorted(words.offsets),
            words.distinct.take(words.codes[rare_idx]),
        )
        packed = [
            _compress_indices(indices[start:stop])
            for start, stop in pairwise(words.offsets)
        ]
        yield pa.record_batch(
            [
                chunk["doc_id"],
                chunk["text_key"],
                np.diff(words.offsets),
                packed,
                rare_words,
            ],
            ["doc_id", "text_key", "words", "places", "rare"],
        )


def _compress_indices(indices: np.ndarray) -> bytes:
    """Compress the word indices, which make up most of the shuffle data.

    Bytes are grouped by significance first to improve the compression ratio.
    """
    return zlib.compress(
        indices.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_indices(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zlib.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view("<i4")
    )


def _merge_token_ids(
    frequent_ids: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_batch_by_weight(
            batch, batch["words"].to_numpy(), _CHUNK_WORDS
        ):
            indices = np.concatenate(
                [*map(_decompress_indices, chunk["places"].to_pylist())]
            )
            matched_ids = frequent_ids.value.take(
                indices[indices >= 0]
            ).combine_chunks()
            ids_by_word = interleave_by_mask(
                indices >= 0, matched_ids, chunk["rare"].flatten()
            )
            ids = _group_ids_by_document(
                ids_by_word, lengths_to_offsets(chunk["words"].to_numpy())
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})


def _group_ids_by_document(
    ids_by_word: pa.ListArray, word_offsets: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        lengths_to_offsets(list_lengths(ids_by_word))[word_offsets],
        ids_by_word.flatten(),
    )


def _decode_batches(
    pieces: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode token ids with an order-preserving broadcast hash join, so no regrouping is needed."""
    for batch in batches:
        for chunk in split_batch_by_weight(
            batch, list_lengths(batch["ids"]), _CHUNK_IDS
        ):
            indices = lookup_indices(chunk["ids"].flatten(), pieces.value["id"])
            joined = pieces.value.take(indices[indices >= 0])
            offsets = lengths_to_offsets(indices >= 0)[
                lengths_to_offsets(list_lengths(chunk["ids"]))
            ]
            ids, tokens = (
                to_list_array(offsets, column.combine_chunks())
                for column in joined.columns
            )
            decoded = pc.binary_join(tokens, " ")
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": ids, "decoded": decoded}
            )
