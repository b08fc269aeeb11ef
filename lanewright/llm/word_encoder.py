"""Vectorized byte-pair encoding (BPE) for batches of words.

The ``tokenizers`` library spends most of its time tracking offsets, which a corpus job does not
need. *Plain* words, whose normalization is just lowercasing, therefore take a vectorized fast path.
All other words fall back to the library. Both paths produce the same token ids as the library.
"""

import json
import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lanewright.llm.batches import (
    to_list_array,
    interleave_by_mask,
    lengths_to_offsets,
    concat_ranges,
)

# Printable ASCII, except the characters that start contractions and special tokens, plus the Latin
# and Cyrillic letters that lowercase to a single letter.
PLAIN_CHARACTER = "[!-&(-;=-~À-ÖØ-öø-įı-ſЀ-џ]"
# Vectorized merging is quadratic in word length.
MAX_PLAIN_BYTES = 48

# The tokenizer pipeline steps and settings that the vectorized path supports.
_SUPPORTED_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    {
        "type": "BPE",
        "dropout": None,
        "continuing_subword_prefix": None,
        "ignore_merges": False,
    },
]
_WORDS_PER_CALL = 1000


class WordEncoder:
    """A broadcastable tokenizer, so that executors do not need access to the tokenizer file."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._source = tokenizer.to_str()
        config = json.loads(self._source)
        self._merges = (
            _MergeTable(config["model"])
            if _supports_vectorized_encoding(config)
            else None
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, without adding special tokens. Words must not be null."""
        if self._merges is None:
            return self._by_library(words)
        is_plain = pc.and_(
            pc.match_substring_regex(words, f"^{PLAIN_CHARACTER}+$"),
            pc.less_equal(pc.binary_length(words), MAX_PLAIN_BYTES),
        ).to_numpy(zero_copy_only=False)
        plain_ids = self._merges.encode(words.filter(is_plain))
        return interleave_by_mask(
            is_plain, plain_ids, self._by_library(words.filter(~is_plain))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_str(self._source)

    def _by_library(self, words: pa.Array) -> pa.ListArray:
        ids = [np.empty(0, np.int32)]
        lengths = [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int32), minlength=len(chunk))
            )
        return to_list_array(
            lengths_to_offsets(np.concatenate(lengths)), np.concatenate(ids)
        )


class _MergeTable:
    """A byte-level BPE model as arrays: each byte's token id, and the merge pairs in rank order."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        self._inner, self._final = (
            np.array([vocab[token] for token in tokens], np.int32)
            for tokens in _byte_pieces(model)
        )
        self._pairs = pa.array(
            [vocab[a] << 32 | vocab[b] for a, b in model["merges"]], pa.int64()
        )
        self._merged = np.array([vocab[a + b] for a, b in model["merges"]], np.int32)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of plain words."""
        lowercased = pc.utf8_lower(words)
        offsets = lengths_to_offsets(pc.binary_length(lowercased).to_numpy())
        text_bytes = np.frombuffer(
            lowercased.buffers()[2] or b"", np.uint8, offsets[-1]
        )
        bounds = _run_bounds(text_bytes, offsets)
        starts, ends = bounds[:-1], bounds[1:] - 1
        symbols = self._inner[text_bytes]
        symbols[ends] = self._final[text_bytes[ends]]
        lengths = self._merge(symbols, starts, np.diff(bounds))
        word_offsets = lengths_to_offsets(lengths)[bounds.searchsorted(offsets)]
        return to_list_array(word_offsets, symbols[concat_ranges(starts, lengths)])

    def _merge(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge each run of ``symbols`` in place, left-aligned, and return the new lengths.

        Runs of equal length form the rows of a matrix. Each pass merges the lowest-rank pair in
        every row (the leftmost on ties), then batches those rows with the runs one symbol shorter.
        """
        max_length = lengths.max(initial=1)
        new_lengths = np.ones_like(lengths)
        runs, matrix = np.empty(0, np.int64), np.empty((0, max_length), np.int32)
        for width in range(max_length, 1, -1):
            columns = np.arange(width)
            new_runs = np.flatnonzero(lengths == width)
            runs = np.concatenate([runs, new_runs])
            matrix = np.concatenate([matrix, symbols[starts[new_runs, None] + columns]])
            ranks = self._ranks(matrix)
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(runs)), merge_pos]

            done = min_ranks == len(self._pairs)
            symbols[starts[runs[done], None] + columns] = matrix[done]
            new_lengths[runs[done]] = width

            runs, matrix, merge_pos, min_ranks = (
                values[~done] for values in (runs, matrix, merge_pos, min_ranks)
            )
            matrix = np.where(
                columns[:-1] < merge_pos[:, None], matrix[:, :-1], matrix[:, 1:]
            )
            matrix[np.arange(len(runs)), merge_pos] = self._merged[min_ranks]
        symbols[starts[runs]] = matrix[:, 0]
        return new_lengths

    def _ranks(self, matrix: np.ndarray) -> np.ndarray:
        """Return each adjacent pair's merge rank, or the number of merges if it has no rank."""
        pairs = matrix[:, :-1].astype(np.int64) << 32 | matrix[:, 1:]
        ranks = pc.index_in(pairs.ravel(), value_set=self._pairs).fill_null(
            len(self._pairs)
        )
        return ranks.to_numpy().reshape(pairs.shape)


def _run_bounds(text_bytes: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Return the pre-token boundaries in the bytes of lowercased plain words.

    A pre-token is a run of letters, a single digit or a run of other characters.
    """
    is_letter = (text_bytes >= ord("a")) & (text_bytes <= ord("z")) | (
        text_bytes >= 0x80
    )
    is_digit = (text_bytes >= ord("0")) & (text_bytes <= ord("9"))
    is_boundary = np.ones(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = (is_letter[1:] != is_letter[:-1]) | is_digit[1:] | is_digit[:-1]
    is_boundary[word_offsets] = True
    return np.flatnonzero(is_boundary)


def _byte_pieces(model: dict) -> tuple[list[str], list[str]]:
    """Return the token for each byte, without and with the end-of-word suffix.

    Visible Latin-1 bytes map to their own character, and the rest to code points starting at 256.
    """
    remapped = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    tokens = [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]
    return tokens, [token + (model["end_of_word_suffix"] or "") for token in tokens]


def _supports_vectorized_encoding(config: dict) -> bool:
    """Return whether the tokenizer encodes plain words exactly as ``_MergeTable`` does."""
    model = config["model"]
    steps = [
        *(config["normalizer"] or {}).get("normalizers", ()),
        *(config["pre_tokenizer"] or {}).get("pretokenizers", ()),
        model,
    ]
    return (
        len(steps) == len(_SUPPORTED_STEPS)
        and all(
            step | expected == step for step, expected in zip(steps, _SUPPORTED_STEPS)
        )
        and all(model["vocab"].keys() >= set(tokens) for tokens in _byte_pieces(model))
        and not any(
            token["normalized"] or re.fullmatch(f"{PLAIN_CHARACTER}+", token["content"])
            for token in config["added_tokens"]
        )
    )
