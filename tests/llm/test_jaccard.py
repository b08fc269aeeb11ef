"""Test that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
import time
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from lanewright.llm.jaccard import choose_size_boundary, cluster_by_jaccard
from lanewright.llm.queries import near_copy_classes
from lanewright.llm.shingles import count_unshared_shingles
from tests.compare import collect_sorted_rows, get_shuffle_bytes
from tests.llm.texts import (
    find_connected_components,
    apply_random_edits,
    random_text,
    run_reference_query,
    split_words,
)


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(
    texts: list[str | None], width: int, threshold: str
) -> list[tuple]:
    shingle_sets = [get_shingles(text, width) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap
        >= Fraction(threshold) * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return [
        (i, len(shingle_sets[i]), *component)
        for i, component in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    duplicated_text, shared_prefix, long_text, chained_text = (
        random_text(rng, size) for size in (120, 90, 30_000, 100)
    )
    texts = [
        None,
        "",
        " \t\n",
        None,
        "one",
        "ONE ",
        "Ü",
        "ü",
        "a b",
        "a b",
        "a a a a a a",
        "a a a a a",
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 40), *[duplicated_text] * 5]
    texts += [
        apply_random_edits(rng, duplicated_text, rng.randint(1, 5)) for _ in range(60)
    ]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.choice([1, 3, 5, 10, 60]))}"
        for _ in range(30)
    ]
    texts += [" ".join(rng.choices("xy", k=rng.randint(1, 14))) for _ in range(60)]
    texts += [
        chained_text := apply_random_edits(rng, chained_text, 1) for _ in range(12)
    ]
    # Sharing nine of ten shingles puts a pair exactly at the 0.9 threshold.
    texts += [" ".join(f"w{n}" for n in range(count)) for count in (10, 11, 12)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "boundary", "strip"),
    [(3, "0.9", 0, 2), (5, "0.8", 200, 1), (2, "0.5", 96, 16)],
    ids=["lists", "subsets", "both"],
)
def test_clusters_match_brute_force(table, width, threshold, boundary, strip):
    texts = make_edge_case_texts()
    longest_id = max(range(len(texts)), key=lambda i: len(texts[i] or ""))
    duplicate_rows = [
        *enumerate(texts[:20]),
        (longest_id, random_text(random.Random(2), 9000)),
        (None, "one"),
    ]
    documents_df = table([*enumerate(texts), *duplicate_rows])
    clusters_df = cluster_by_jaccard(
        documents_df, width, float(threshold), boundary=boundary, strip_documents=strip
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(
        texts, width, threshold
    )


def test_clusters_match_reference_sql_on_realistic_documents(spark, small_tables):
    clusters_df = near_copy_classes(spark, small_tables)
    assert collect_sorted_rows(clusters_df) == run_reference_query(
        small_tables, "near_copy_classes"
    )


def test_unshared_shingles_are_counted_across_partitions(table):
    texts = [text or "" for text in make_edge_case_texts()]
    shingle_sets = [get_shingles(text, 3) for text in texts]
    doc_freqs = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    unshared_counts = dict(
        collect_sorted_rows(
            count_unshared_shingles(table(enumerate(texts)), 3, doc_freqs.total())
        )
    )
    for doc_id, shingles in enumerate(shingle_sets):
        assert (
            0
            <= sum(doc_freqs[shingle] == 1 for shingle in shingles)
            - unshared_counts.get(doc_id, 0)
            <= 1
        )


def test_non_candidate_texts_are_not_shuffled(spark, table, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": False,
        }
    )
    rng = random.Random(4)
    texts = [" ".join(rng.randbytes(500).hex() for _ in range(10)) for _ in range(200)]
    documents_df = table(enumerate(texts))
    start_time = time.time()
    assert cluster_by_jaccard(documents_df).where("n_links = 0").count() == len(texts)
    assert 0 < get_shuffle_bytes(spark, since=start_time) < sum(map(len, texts)) / 10


def test_size_boundary_is_chosen_by_cost(table):
    shared_prefix_rows = [(4, [1, 2, 3], strip) for strip in range(50)]
    disjoint_prefix_rows = [
        (500, list(range(100 * strip, 100 * strip + 50)), strip)
        for strip in range(1, 4)
    ]
    schema = "size long, prefix array<long>, strip long"
    assert (
        choose_size_boundary(table(shared_prefix_rows + disjoint_prefix_rows, schema))
        == 4
    )
    assert choose_size_boundary(table(disjoint_prefix_rows, schema)) == 0


def test_rejects_invalid_threshold(table):
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_jaccard(table([]), threshold=0)
