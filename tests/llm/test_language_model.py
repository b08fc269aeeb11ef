"""Test that language model counts are exact and scores form a context-dependent distribution."""

import pickle
import random
import tracemalloc
from collections import Counter
from itertools import product
from math import log10
from string import ascii_lowercase
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from lanewright.llm import language_model
from lanewright.llm.language_model import (
    WIDTH,
    _table_bits,
    score_texts,
    train_language_model,
)
from lanewright.llm.queries import language_model_scores
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.texts import random_text, split_words


def test_counts_match_brute_force_for_broadcast_and_joined_words(table):
    rng = random.Random(1)
    train_texts = [
        None,
        "",
        "Ünï ÜNÏ\x0bA a",
        "x" * 5000,
        *(random_text(rng, 80) for _ in range(30)),
    ]
    eval_rows = [
        *enumerate(train_texts),
        (50, random_text(rng, 60_000)),
        (None, "ba new"),
        (4, "other text"),
    ]
    eval_rows += [(60, "never seen never ba babace")] * 3
    model = train_language_model(
        table(enumerate(train_texts)), broadcast_words=10, rounds=1
    )
    assert 0 < len(model.frequent) <= 10

    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + (len(counts) + 1) / 2
    expected = []
    for doc_id, text in eval_rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    assert model.tokens == counts.total()
    assert_same_rows(
        collect_sorted_rows(score_texts(table(eval_rows), model).drop("score")),
        expected,
    )


def test_one_word_text_probabilities_sum_to_expected_mass(table):
    """Without context weights, P(a text has one word) is exactly P(end) * (1 - P(end))."""
    train_texts = ["ba ce ba", "ce di", "", "ba"]
    model = train_language_model(table(enumerate(train_texts)), epochs=0)
    oov_words = [
        "".join(letters) for letters in product(ascii_lowercase[:16], repeat=4)
    ]
    oov_word_by_cell = dict(zip(model.cells.of(pa.array(oov_words)), oov_words))
    assert len(oov_word_by_cell) == WIDTH * WIDTH // 2
    texts = ["", "ba", "ce", "di", *oov_word_by_cell.values()]
    scores_df = score_texts(table(enumerate(texts)), model)
    end_prob, *one_word_probs = (
        10**score for _, score in collect_sorted_rows(scores_df, "doc_id", "score")
    )
    assert sum(one_word_probs) == pytest.approx(end_prob * (1 - end_prob), rel=1e-5)


def test_skip_gram_features_capture_non_adjacent_context(table):
    rng = random.Random(2)
    word_pairs = {"open": "shut", "rise": "fall", "give": "take", "come": "went"}

    def make_text(get_paired_word) -> str:
        return " ".join(
            f"{w} {random_text(rng, 2)} {get_paired_word(w)}"
            for w in rng.choices([*word_pairs], k=40)
        )

    model = train_language_model(
        table((doc_id, make_text(word_pairs.get)) for doc_id in range(300))
    )
    eval_texts = [
        make_text(word_pairs.get),
        make_text(lambda _: rng.choice([*word_pairs.values()])),
    ]
    paired, randomized = (
        score_texts(table(enumerate(eval_texts)), model).sort("doc_id").collect()
    )
    assert (
        paired.score - paired.base_score > randomized.score - randomized.base_score + 10
    )


def test_context_features_distinguish_words_in_same_cell(table):
    # Synthetic words. The frequent ones fill all the columns of their word class.
    frequent_text = " ".join(f"ba{letter}" for letter in ascii_lowercase)
    train_texts = [frequent_text, frequent_text, "bakoto left", "bamito right"] * 200
    model = train_language_model(table(enumerate(train_texts)))
    assert len(set(model.cells.of(pa.array(["bakoto", "bamito"])))) == 1
    eval_df = table(enumerate(["bakoto left", "bamito left"]))
    seen_bigram, unseen_bigram = score_texts(eval_df, model).sort("doc_id").collect()
    assert seen_bigram.score > unseen_bigram.score + 1


def test_feature_table_grows_with_training_token_count():
    assert [
        _table_bits(num_tokens) for num_tokens in (0, 3 * 10**6, 10**7, 10**12)
    ] == [16, 18, 20, 20]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_tables):
    scores = language_model_scores(spark, small_tables).toPandas()
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {scores[~scores.held_out].n_tokens.sum()}
    assert (held_out.score - held_out.base_score).sum() > 0.1 * held_out.n_tokens.sum()


def test_empty_tables(table):
    model = train_language_model(table([]), rounds=1)
    assert score_texts(table([]), model).isEmpty()
    ((_, num_tokens, num_known, base_score, score),) = collect_sorted_rows(
        score_texts(table([(1, "a b")]), model)
    )
    assert (num_tokens, num_known, base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and -20 < score < 0


def test_feature_table_is_compressed_for_broadcast(spark, table, monkeypatch):
    rng = random.Random(3)
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    documents_df = table((doc_id, random_text(rng, 200)) for doc_id in range(100))
    model = train_language_model(documents_df, table_bits=16, rounds=2)
    score_texts(documents_df, model)
    assert model.weights.any() and len(broadcast_sizes) == 3
    assert max(broadcast_sizes) < model.weights.nbytes / 3


def test_feature_table_is_not_decompressed_on_driver(table):
    rng = random.Random(4)
    table_bytes = 2**20 * WIDTH * 4
    documents_df = table(
        (doc_id, random_text(rng, 50)) for doc_id in range(10)
    ).coalesce(1)
    tracemalloc.start()
    try:
        score_texts(
            documents_df, train_language_model(documents_df, table_bits=20, rounds=1)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < table_bytes / 2


def test_update_size_scales_with_corpus_at_high_parallelism(spark, table, monkeypatch):
    rng = random.Random(5)
    sc = spark.sparkContext
    original_descend = language_model._descend
    update_bytes = sc.accumulator(0)
    usage_count = sc.accumulator(0)

    def descend_spy(*args):
        for update in original_descend(*args):
            update_bytes.add(update.nbytes)
            usage_count.add(
                int(
                    language_model._decompress_integers(update["used"][0].as_py()).sum()
                )
            )
            yield update

    def measure_update_bytes(num_docs: int) -> int:
        update_bytes.value = usage_count.value = 0
        documents_df = table(
            (doc_id, random_text(rng, 100)) for doc_id in range(num_docs)
        ).repartition(12)
        model = train_language_model(documents_df, table_bits=12, rounds=1)
        assert usage_count.value == model.tokens * 2 * len(language_model.FEATURES)
        return update_bytes.value

    monkeypatch.setattr(type(sc), "defaultParallelism", 100)
    monkeypatch.setattr(language_model, "_descend", descend_spy)
    assert 4 < measure_update_bytes(1500) / measure_update_bytes(300) < 6


@pytest.mark.parametrize("spread", ["all different", "skewed", "all equal"])
def test_gradient_step_matches_sequential_updates(spread):
    rng = np.random.default_rng(6)
    row_indices = {
        "all different": rng.permutation(512)[:400],
        "skewed": rng.zipf(1.3, 400) % 512,
        "all equal": np.full(400, 511),
    }[spread].reshape(4, 100)
    weights, gradient = (
        rng.standard_normal((n, WIDTH), np.float32) for n in (512, 100)
    )
    usage_counts = rng.integers(1000, size=512)
    batch_counts = np.bincount(row_indices.ravel(), minlength=512)
    expected_weights = weights.copy()
    expected_counts = usage_counts + batch_counts
    learning_rates = (
        1 / (np.sqrt(expected_counts + WIDTH) / 0.5 + batch_counts / 2)
    ).astype(np.float32)
    for (_, token_index), row_index in np.ndenumerate(row_indices):
        expected_weights[row_index] -= learning_rates[row_index] * gradient[token_index]

    language_model._apply_gradient_step(
        weights, usage_counts, row_indices, gradient, 0.5
    )
    assert np.array_equal(weights, expected_weights) and np.array_equal(
        usage_counts, expected_counts
    )


def test_gradient_descent_fetches_each_row_once_per_use(monkeypatch):
    fetch_sizes = []
    original_unpacked_table = language_model._unpacked_table

    class SpyArray(np.ndarray):
        def take(self, indices, **kwargs):
            fetch_sizes.append(indices.size)
            return np.asarray(self).take(indices, **kwargs)

    monkeypatch.setattr(
        language_model,
        "_unpacked_table",
        lambda shards: original_unpacked_table(shards).view(SpyArray),
    )
    weight_shards = [
        language_model._compress_weights(np.zeros((4, WIDTH), np.float32))
    ] * 256
    usage_shards = [language_model._compress_integers(np.full(4, 7))] * 256
    updates = language_model._descend(
        SimpleNamespace(value=(weight_shards, usage_shards)),
        language_model._choose_cells(pa.array(["ba"])),
        np.ones((WIDTH, WIDTH)),
        0.5,
        [pa.record_batch({"text": [random_text(random.Random(7), 5000)]})],
    )
    usage_count = sum(
        language_model._decompress_integers(update["used"][0].as_py()).sum()
        for update in updates
    )
    assert sum(fetch_sizes) == usage_count == 5001 * 2 * len(language_model.FEATURES)


def test_feature_table_rows_are_cache_line_aligned():
    for num_rows in (1, 16, 256, 4096):
        shard = (
            np.arange(-num_rows * WIDTH, num_rows * WIDTH, 2, np.float32).reshape(
                num_rows, WIDTH
            )
            / 4096
        )
        weights = language_model._unpacked_table(
            [language_model._compress_weights(shard)] * 256
        )
        assert weights.ctypes.data % 128 == 0
        assert (weights.reshape(256, num_rows, WIDTH) == shard).all()


@pytest.mark.parametrize("largest", [0, 255, 256, 2**24, 2**63 - 1])
def test_integer_compression_round_trips_at_any_magnitude(largest):
    integers = np.array([largest, 0, largest // 3])
    assert np.array_equal(
        language_model._decompress_integers(
            language_model._compress_integers(integers)
        ),
        integers,
    )


@pytest.mark.parametrize("known", [[], ["ccc", "a"], ["xx", "a"], ["xx", "bb", "ccc"]])
def test_vocabulary_lookup_handles_hash_collisions(known, monkeypatch):
    def hash_by_length(strings: pa.Array) -> np.ndarray:
        return np.array([len(string) for string in strings.to_pylist()], np.uint64)

    monkeypatch.setattr(language_model, "hash_strings", hash_by_length)
    words = pa.array(["dddd", "a", "", "ccc", "bb"])
    vocabulary = language_model._sort_by_hash(
        pa.table({"word": pa.array(known, pa.string())})
    )
    indices = language_model._lookup_indices_by_hash(
        words, hash_by_length(words), vocabulary
    )
    expected = {
        word: index for index, word in enumerate(vocabulary["word"].to_pylist())
    }
    assert indices.tolist() == [expected.get(word, -1) for word in words.to_pylist()]
