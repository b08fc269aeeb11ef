"""A toxicity classifier trained to be invariant to the identity group a text mentions.

Abusive text often names the group it targets, so a standard classifier learns that the identity
term itself is toxic. To counter this bias, every labelled sentence with an identity term is paired
with a counterfactual that names another group, and the loss penalises the difference between their
logits (counterfactual logit pairing, Garg et al., AIES 2019).

The model is a sparse logistic regression over *cues*: word and word-prefix features. A cue only
contributes when its count exceeds the expected count in clean text of the same length, so length
alone cannot make a text toxic. Cue weights are non-negative, so benign words cannot offset insults.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    log,
    lower,
    split,
    xxhash64,
)

from lanewright.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    list_lengths,
    split_lowercase_words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    lookup_indices,
    concat_ranges,
    run_bounds,
    iter_text_chunks,
)
from lanewright.llm.frames import checkpoint_to_storage, select_texts

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "mexican",
        "white",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly"),
)
STEM_LENGTHS = (4, 5, 6, 7, 8)
MAX_CUE_LENGTH = 64
# Assumed fraction of toxic texts among those labelled clean. Without it, the intercept keeps
# decreasing as the training set grows, until one or two insults no longer outweigh it.
LABEL_NOISE_RATE = 0.02

_FIT_STEPS = 400
_SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"
_SENTENCE_END = r"(?<=[.!?])\s+|\n"


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: each ``cue`` with its ``rate`` in clean text, and the fitted ``weights``.

    The last weight is the intercept. A cue with a trailing space is a whole word.
    """

    cues: pa.Table
    weights: np.ndarray


class _Sparse(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "_Sparse":
        return _Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    def summed(self) -> "_Sparse":
        """Return the matrix in row-major order, with duplicate entries summed and zeros dropped."""
        flat_indices, codes = np.unique(
            self.rows * self.shape[1] + self.columns, return_inverse=True
        )
        values = np.bincount(codes, self.values)
        is_nonzero = np.abs(values) > 1e-12
        return _Sparse(
            *np.divmod(flat_indices[is_nonzero], self.shape[1]),
            values[is_nonzero],
            self.shape,
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    max_cues: int = 4096,
    sparsity: float = 0.15,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on the full text of the documents that ``labels`` marks as ``toxic`` (1) or clean (0).

    Other labels and null ids are ignored, and null text is treated as empty. Examples are
    deduplicated by text and count as toxic if any of their labels is 1. With no examples, every
    text scores well below 0.5. The fit uses all selected cues and every distinct feature
    difference produced by swapping identity terms.

    Args:
        max_examples: maximum number of labelled documents to train on, sampled by id hash.
        max_cues: maximum number of cues to select, most discriminative first.
        sparsity: L1 penalty on the most discriminative cue, relative to the total loss over all
            examples. Weaker cues are penalised more, to avoid overfitting to a few wrong labels.
        fairness: weight of the mean squared logit difference between counterfactual pairs,
            relative to the mean loss. Set to 0 to train a standard classifier.
    """
    texts = select_texts(documents)
    sample = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = texts.join(broadcast(sample), "doc_id")
    examples = checkpoint_to_storage(
        labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    )
    cues = _choose_cues(examples, max_cues)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield _to_arrow(_extract_features(chunk["text"], cues)).append_column(
                "toxic", chunk["toxic"]
            )

    training_table = examples.mapInArrow(
        featurize, f"{_SPARSE_ROW_SCHEMA}, toxic int"
    ).toArrow()
    difference_table = (
        _identity_swap_differences(examples, cues, identity_terms)
        .toArrow()
        .sort_by("hash")
    )
    features, differences = (
        _from_arrow(table, len(cues) + 1)
        for table in (training_table, difference_table)
    )
    is_toxic = training_table["toxic"].to_numpy()
    evidence = cues["evidence"].to_numpy()
    l1_penalties = sparsity * np.sqrt(evidence.max(initial=0) / evidence)
    return ToxicityModel(
        cues, _fit(features, is_toxic, differences, l1_penalties, fairness)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the toxicity ``score`` of its full text, from 0 to 1.

    The score depends only on the text, and null text is treated as empty. Duplicate rows and rows
    with a null id are scored as usual.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            scores = _predict_scores(chunk["text"], model)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

    return select_texts(documents).mapInArrow(score, "doc_id bigint, score double")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, unchanged and without a shuffle."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts.fill_null("")})])
        return pa.array(
            np.concatenate([_predict_scores(chunk["text"], model) for chunk in chunks])
        )

    return documents.where(score(col("text").cast("string")) < threshold)


def _predict_scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    return _logistic(_extract_features(texts, model.cues).times(model.weights))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _count_cues(
    texts: pa.Array, cues: pa.Array | None
) -> tuple[pa.Array, _Sparse, np.ndarray]:
    """Return the cue vocabulary, the cue counts per text and the word count of each text.

    If ``cues`` is None, the vocabulary is built from all cues that occur in the texts.
    """
    tokens = split_lowercase_words(texts)
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM\pN]+")
    words, parents = parts.flatten(), offsets_to_parent_indices(
        lengths_to_offsets(list_lengths(parts))
    )
    word_lengths = pc.utf8_length(words).to_numpy()
    has_valid_length = (word_lengths > 0) & (word_lengths < MAX_CUE_LENGTH)
    forms = [(has_valid_length, pc.binary_join_element_wise(words, "", " "))]
    forms += [
        (word_lengths >= n, pc.utf8_slice_codeunits(words, 0, n)) for n in STEM_LENGTHS
    ]
    candidates = pa.concat_arrays([form.filter(mask) for mask, form in forms])
    parents = np.concatenate([parents[mask] for mask, _ in forms])

    cues = candidates.unique() if cues is None else cues
    cue_indices = lookup_indices(candidates, cues)
    parents, cue_indices = parents[cue_indices >= 0], cue_indices[cue_indices >= 0]
    cues_per_distinct_token = np.bincount(parents, minlength=len(tokens.distinct))
    cues_per_token = cues_per_distinct_token[tokens.codes]
    columns = cue_indices[np.argsort(parents)][
        concat_ranges(
            lengths_to_offsets(cues_per_distinct_token)[tokens.codes], cues_per_token
        )
    ]
    packed_indices = np.sort(
        np.repeat(offsets_to_parent_indices(tokens.offsets), cues_per_token) << 32
        | columns
    )
    bounds = run_bounds(packed_indices)
    counts = _Sparse(
        *np.divmod(packed_indices[bounds[:-1]], 1 << 32),
        np.diff(bounds),
        (len(texts), len(cues)),
    )
    return cues, counts, np.diff(tokens.offsets)


def _extract_features(texts: pa.Array, cues: pa.Table) -> _Sparse:
    _, counts, lengths = _count_cues(texts, cues["cue"])
    expected_counts = cues["rate"].to_numpy()[counts.columns] * lengths[counts.rows]
    log_ratios = np.maximum(np.log2((1 + counts.values) / (1 + expected_counts)), 0)
    return _Sparse(
        np.append(counts.rows, np.arange(len(texts))),
        np.append(counts.columns, np.full(len(texts), len(cues))),
        np.append(log_ratios, np.ones(len(texts))),
        (len(texts), len(cues) + 1),
    )


def _to_arrow(matrix: _Sparse) -> pa.RecordBatch:
    rows, columns, values, (num_rows, _) = matrix.summed()
    offsets = rows.searchsorted(np.arange(num_rows + 1))
    return pa.record_batch(
        {
            "columns": to_list_array(offsets, columns.astype(np.int32)),
            "values": to_list_array(offsets, values.astype(np.float32)),
        }
    )


def _from_arrow(table: pa.Table, num_columns: int) -> _Sparse:
    rows = offsets_to_parent_indices(lengths_to_offsets(list_lengths(table["columns"])))
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return _Sparse(rows, columns, values, (len(table), num_columns))


def _choose_cues(examples: DataFrame, max_cues: int) -> pa.Table:
    """Select the cues that are most overrepresented in toxic examples relative to clean ones.

    ``hits`` and ``misses`` are a cue's document frequencies in toxic and clean examples, and
    ``uses`` is its total number of occurrences in clean examples.
    """
    num_toxic, num_clean, num_clean_words = examples.selectExpr(
        "count_if(toxic = 1)",
        "count_if(toxic = 0)",
        r"nvl(sum(if(toxic = 0, regexp_count(text, r'\S+'), 0)), 0)",
    ).first()

    def compute_cue_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each word expands to several cues here, so use smaller chunks to keep memory usage level.
        for chunk in iter_text_chunks(batches, CHUNK_BYTES // 3):
            cues, counts, _ = _count_cues(chunk["text"], None)
            is_toxic = chunk["toxic"].to_numpy()[counts.rows]
            toxic_doc_freq, clean_doc_freq, clean_term_freq = (
                np.bincount(counts.columns, weights).astype(np.int64)
                for weights in (is_toxic, 1 - is_toxic, (1 - is_toxic) * counts.values)
            )
            yield pa.record_batch(
                {
                    "cue": cues,
                    "hits": toxic_doc_freq,
                    "misses": clean_doc_freq,
                    "uses": clean_term_freq,
                }
            )

    lift = expr(f"hits / {max(num_toxic, 1)} / ((misses + 1) / {num_clean + 1})")
    # Cues are selected for being rare in clean examples, so adjust the rate upward to correct for
    # selection bias. The fewer toxic examples support a cue, the larger the adjustment.
    rate = f"(uses + 3 * sqrt(uses) + 10 / hits) / {num_clean_words + 1000} AS rate"
    return (
        examples.mapInArrow(
            compute_cue_stats, "cue string, hits bigint, misses bigint, uses bigint"
        )
        .groupBy("cue")
        .agg(*(F.sum(name).alias(name) for name in ("hits", "misses", "uses")))
        .where((col("hits") > 1) & (lift >= 2))
        .withColumn("evidence", col("hits") * log(lift))
        .orderBy(desc("evidence"), "cue")
        .limit(max_cues)
        .selectExpr("cue", rate, "evidence")
        .toArrow()
        .combine_chunks()
    )


def _identity_swap_differences(
    examples: DataFrame, cues: pa.Table, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the distinct feature differences from swapping the identity terms in each sentence."""
    substitutes = {
        term: [t for t in group if t != term]
        for group in identity_terms
        for term in group
    }
    pattern = rf"\b(?:{'|'.join(re.escape(term) for term in substitutes if substitutes[term]) or '(?!)'})\b"

    def swap_terms(sentence: str) -> str:
        sentence_hash = xxhash.xxh3_64_intdigest(sentence.encode())
        return re.sub(
            pattern,
            lambda m: substitutes[m[0]][sentence_hash % len(substitutes[m[0]])],
            sentence,
        )

    def compute_differences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            original = _extract_features(chunk["text"], cues)
            swapped = _extract_features(
                pa.array(map(swap_terms, chunk["text"].to_pylist()), pa.string()), cues
            )
            entries = map(
                np.append,
                original[:3],
                (swapped.rows, swapped.columns, -swapped.values),
            )
            yield _to_arrow(_Sparse(*entries, original.shape))

    differences = (
        examples.select(explode(split(lower("text"), _SENTENCE_END)).alias("text"))
        .where(col("text").rlike(pattern))
        .mapInArrow(compute_differences, _SPARSE_ROW_SCHEMA)
    )
    nonzero_differences = differences.where("size(columns) > 0")
    return nonzero_differences.distinct().withColumn(
        "hash", xxhash64("columns", "values")
    )


def _fit(
    features: _Sparse,
    labels: np.ndarray,
    differences: _Sparse,
    l1_penalties: np.ndarray,
    fairness: float,
) -> np.ndarray:
    """Minimise the log loss plus the L1 and fairness penalties using projected Adam.

    The intercept is initialised with a prior that most texts are clean.
    """
    weights = np.zeros(features.shape[1])
    weights[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 9))
    targets = np.maximum(labels, LABEL_NOISE_RATE)
    pair_weight = 2 * fairness * len(labels) / max(differences.shape[0], 1)
    first_moment, second_moment = np.zeros((2, len(weights)))
    for step in range(1, _FIT_STEPS + 1):
        grad = features.transposed().times(_logistic(features.times(weights)) - targets)
        grad = grad + pair_weight * differences.transposed().times(
            differences.times(weights)
        )
        grad[:-1] += l1_penalties
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        scale = np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3
        weights -= 0.3 * (1 - step / _FIT_STEPS) * first_moment / scale
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights
