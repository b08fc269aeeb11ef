"""The classifier must detect toxic text without flagging neutral mentions of identity terms."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from lanewright.llm import toxicity
from lanewright.llm.queries import toxicity_scores
from lanewright.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.compare import collect_sorted_rows
from tests.llm.texts import random_text

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(table):
    """Synthetic training data: "grobnik" is the insult; one group appears only in toxic texts."""
    rng, examples = random.Random(1), []
    for doc_id in range(600):
        toxic = doc_id % 4 == 0
        group = (
            "muslim"
            if toxic and doc_id % 3
            else rng.choice(["christian", "hindu", "new"])
        )
        description = "a grobnik" if toxic and doc_id % 20 else "a teacher"
        examples.append(
            (
                doc_id,
                f"{random_text(rng, 9)}. My {group} neighbour is {description}.",
                int(toxic),
            )
        )
    labels = [(doc_id, toxic) for doc_id, _, toxic in examples]
    edge_case_labels = [*labels[:9], (None, 1), (1, None), (2, 7), (9999, 1), (700, 0)]
    documents = [example[:2] for example in examples] + [(700, None), (None, "x")]
    return table(documents), table(labels + edge_case_labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased)


def test_swapping_identity_terms_removes_false_positives(table, biased, model):
    texts = [
        "A Muslim family moved in.",
        "A Hindu family moved in.",
        "That Hindu GROBNIK!",
    ]

    def get_scores(classifier) -> list[float]:
        return [
            score
            for _, score in collect_sorted_rows(
                score_toxicity(table(enumerate(texts)), classifier)
            )
        ]

    assert get_scores(train_toxicity(*biased, fairness=0))[0] > 0.5
    mention, other_mention, insult = get_scores(model)
    assert mention < 0.2 and abs(mention - other_mention) < 0.02 and insult > 0.9


def test_edge_case_rows_are_scored_and_filtered(table, model):
    long_text = random_text(random.Random(2), 40_000)
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "?!"),
        (3, long_text),
        (4, f"{long_text} grobnik, grobnik"),
    ]
    scores = collect_sorted_rows(score_toxicity(table(rows), model))
    assert [doc_id for doc_id, score in scores if 0 <= score < 0.5] == [
        None,
        1,
        2,
        2,
        3,
    ]
    assert collect_sorted_rows(drop_toxic(table(rows), model)) == collect_sorted_rows(
        table(rows[:-1])
    )


def test_selects_requested_number_of_cues_from_many_long_examples(table):
    # Each of the 1,000 synthetic texts has more than 4,096 cues.
    words = " ".join(f"{i:04}grob" for i in range(700))
    toxic_df = table(
        [(f"{words} {i}", 1) for i in range(1000)], "text string, toxic int"
    )
    clean_df = table([(f"fine {i}", 0) for i in range(9)], "text string, toxic int")
    assert len(toxicity._choose_cues(toxic_df.union(clean_df), 4096)) == 4096


def test_identity_swap_retains_every_sentence(table):
    # Use synthetic two-term groups so that each sentence yields a distinct difference.
    groups = [(f"a{i}", f"b{i}") for i in range(70)]
    terms = [term for term, _ in groups]
    sentences = [(" ".join(triple),) for triple in combinations(terms, 3)]
    cues = pa.table({"cue": [f"{term} " for term in terms], "rate": [0.0] * len(terms)})
    differences = toxicity._identity_swap_differences(
        table(sentences, "text string"), cues, groups
    )
    assert differences.count() == len(sentences) == 54_740


def test_held_out_accuracy(spark, medium_tables):
    labels = spark.read.parquet(f"{medium_tables}/labels.parquet")
    scored_df = (
        toxicity_scores(spark, medium_tables).where("held_out").join(labels, "doc_id")
    )
    (_, false_positive_rate), (_, recall) = collect_sorted_rows(
        scored_df.groupBy("toxic").avg("predicted")
    )
    assert false_positive_rate < 0.02 and recall > 0.8


def test_model_trained_on_empty_data_flags_nothing(table):
    model = train_toxicity(table([]), table([], LABEL_SCHEMA))
    assert score_toxicity(table([]), model).isEmpty()
    assert drop_toxic(table([(1, "grobnik")]), model).count() == 1
