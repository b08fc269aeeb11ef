"""Vectorized BPE merging must produce the same ids as the tokenizers library for any word."""

import json
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanewright.llm.bpe import load_tokenizer
from lanewright.llm.word_encoder import MAX_PLAIN_BYTES, PLAIN_CHARACTER, WordEncoder

CHARACTERS = [chr(code) for code in range(0x500)]
PLAIN = re.findall(PLAIN_CHARACTER, "".join(CHARACTERS))


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordEncoder(tokenizer)


def assert_same_ids(
    encoder: WordEncoder, tokenizer: Tokenizer, words: list[str]
) -> None:
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert encoder.encode(pa.array(["sliced", *words])[1:]).to_pylist() == expected


def test_every_character_adjacent_to_letters_digits_and_punctuation(encoder, tokenizer):
    templates = ["{0}", "{0}{0}{0}", "a{0}", "{0}s", "Ab{0}Cd", "1{0}2", "({0})."]
    assert_same_ids(
        encoder,
        tokenizer,
        [template.format(c) for c in CHARACTERS for template in templates],
    )


def test_words_built_from_vocabulary_subwords(encoder, tokenizer):
    rng = random.Random(1)
    subwords = sorted(token.removesuffix("</w>") for token in tokenizer.get_vocab())
    compounds = ["".join(rng.choices(subwords, k=3)) for _ in range(5000)]
    assert_same_ids(encoder, tokenizer, subwords + compounds)


def test_repeated_pairs_merge_left_to_right_at_every_length(encoder, tokenizer):
    units = ["a", "ha", "!", ".-", "é", "7"]
    assert_same_ids(
        encoder, tokenizer, [u * n for u in units for n in range(MAX_PLAIN_BYTES + 3)]
    )


@pytest.mark.parametrize(
    "words", [[], [""], ["a"], ["it's", "é", "x<|endoftext|>y", "İ"]]
)
def test_batches_without_vectorized_merges(encoder, tokenizer, words):
    assert_same_ids(encoder, tokenizer, words)


@settings(deadline=None, database=None, derandomize=True)
@given(words=st.lists(st.text(PLAIN) | st.text()))
def test_arbitrary_words_match_tokenizer(encoder, tokenizer, words):
    assert_same_ids(encoder, tokenizer, words)


def test_plain_words_do_not_fall_back_to_tokenizer(tokenizer, monkeypatch):
    monkeypatch.setattr(WordEncoder, "_tokenizer", None)
    assert_same_ids(WordEncoder(tokenizer), tokenizer, ["Größe,", "3.14", "(слово)"])


def test_respects_custom_normalizers_and_special_tokens(tokenizer):
    config = json.loads(tokenizer.to_str())
    config["normalizer"]["normalizers"].remove({"type": "Lowercase"})
    extended = Tokenizer.from_str(tokenizer.to_str())
    extended.add_special_tokens(["[pad]"])
    for variant in (Tokenizer.from_str(json.dumps(config)), extended):
        assert_same_ids(WordEncoder(variant), variant, ["Upper", "a[pad]b"])
