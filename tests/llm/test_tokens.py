"""Encoding must match the reference tokenizer, and packing must place every token exactly once."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from lanewright.llm.bpe import (
    decode_ids,
    encode_and_decode,
    encode_without_shuffle,
    encode_texts,
    load_tokenizer,
)
from lanewright.llm.packing import (
    OpenSequences,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from lanewright.llm.queries import packing_plan
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import random_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "It's 2025, isn't it?! WE'LL see",
    "é ́x J̌ ΟΔΟΣ İ ǅ 倉庫 🙂🙂",
    "a b c\x85d\x1ce\x00f    ",
    "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|> </w>",
    "z" * 20_000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 12_000),
        *(random_text(rng, 40) for _ in range(20)),
    ]
    return [
        *enumerate(texts),
        *enumerate(texts[:5]),
        (None, "no id"),
        (3, "another text"),
    ]


def get_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "round_trip",
    [
        lambda documents: decode_ids(encode_texts(documents, broadcast_words=0)),
        lambda documents: encode_and_decode(documents, broadcast_words=300),
    ],
    ids=["all words shuffled", "frequent words broadcast"],
)
def test_round_trip_matches_tokenizer(table, tokenizer, rows, round_trip):
    actual = [
        (n, tuple(ids), text) for n, ids, text in round_trip(table(rows)).collect()
    ]
    expected = [(doc_id, get_token_ids(tokenizer, text)) for doc_id, text in rows]
    assert_same_rows(
        actual, [(n, tuple(ids), tokenizer.decode(ids, False)) for n, ids in expected]
    )


def test_decoding_skips_invalid_ids(table):
    input_rows = [(1, None, "old"), (2, [None, 0, 10**6, 1], "old"), (3, [-1], None)]
    decoded_df = decode_ids(
        table(input_rows, "doc_id int, ids array<int>, piece string")
    )
    assert collect_sorted_rows(decoded_df) == [
        (1, [], ""),
        (2, [0, 1], '! "'),
        (3, [], ""),
    ]


def test_decodes_very_long_rows(table):
    sizes = [150_000, 3, 260_000, 0, 70_000] * 2
    decoded_df = decode_ids(
        table(
            [(n, [0] * size) for n, size in enumerate(sizes)],
            "doc_id int, ids array<int>",
        )
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (n, " ".join("!" * size)) for n, size in enumerate(sizes)
    ]


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        load_tokenizer(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packing_plan_contains_every_piece_without_gaps(table, tokenizer, rows):
    plan = packing_plan(table(rows)).collect()
    expected = []
    for doc_id, text in rows:
        ids = [*get_token_ids(tokenizer, text), 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append(
                (doc_id, piece, start, len(chunk), zlib.crc32(ids_to_bytes(chunk)))
            )
    assert_same_rows([row[:5] for row in plan], expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(plan, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048


def test_packing_preserves_tokens_with_high_utilization(table):
    rng = random.Random(2)
    documents = {n: [n] * int(rng.lognormvariate(3, 1)) for n in range(1, 3000)}
    encoded_df = table(
        [(n, ids_to_bytes(ids) or None) for n, ids in documents.items()],
        "doc_id long, ids binary",
    )
    sequences = assemble_sequences(
        pack_pieces(split_into_pieces(encoded_df, 64), 64, shard_pieces=1000)
    )
    packed = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences.collect()]
    expected_counts = Counter(
        {n: len(ids) for n, ids in documents.items()} | {0: len(documents)}
    )
    assert Counter(token_id for ids in packed for token_id in ids) == expected_counts
    assert (
        max(map(len, packed)) == 64
        and len(packed) < 1.005 * expected_counts.total() / 64
    )


def test_each_placement_minimizes_sum_of_squares():
    rng, capacity = random.Random(3), 12
    sequences, gaps = OpenSequences(capacity), {}

    def sum_of_squares(new_gaps: dict) -> int:
        return sum(count**2 for gap, count in Counter(new_gaps.values()).items() if gap)

    for length in rng.choices(range(2, capacity + 1), k=400):
        candidates = gaps | {len(gaps): capacity}
        min_cost = min(
            sum_of_squares(gaps | {n: gap - length})
            for n, gap in candidates.items()
            if gap >= length
        )
        sequence_id, offset = sequences.place(length)
        assert offset == capacity - candidates[sequence_id]
        gaps[sequence_id] = candidates[sequence_id] - length
        assert sum_of_squares(gaps) == min_cost


def test_oversized_or_null_length_piece_gets_null_offset(table):
    pieces = [(1, 0, 9, 7), (2, 0, None, 7), (None, None, 8, 7)]
    packed_df = pack_pieces(
        table(pieces, "doc_id int, piece int, length int, offset int"), capacity=8
    )
    assert collect_sorted_rows(packed_df, "doc_id", "offset") == [
        (None, 0),
        (1, None),
        (2, None),
    ]


def test_empty_tables(table):
    assert decode_ids(encode_texts(table([]))).isEmpty()
    assert pack_pieces(split_into_pieces(encode_without_shuffle(table([])))).isEmpty()
