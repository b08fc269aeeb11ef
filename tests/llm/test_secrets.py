"""The trigram index must have no false negatives. All credentials here are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewright.llm.secrets import RULES, SecretRule, find_secrets, redact_secrets
from lanewright.llm.trigrams import (
    MATCH_ALL,
    matching_documents,
    trigram_postings,
    trigram_query,
)
from tests.compare import assert_same_rows, collect_sorted_rows

FRAGMENTS = [
    *"password PassWd secret TOKEN api_key ApiKey toKen = : = \" ' abc abcdef AKIA é 🙂".split(),
    *["ABCDEFGH01234567", "0123456789ab", "0123456789abcdef01234567", " ", " ", "\n"],
    *[
        "ghp_" + "x" * 36,
        "xoxb-" + "0" * 20,
        "eyJ00000000.eyJ00000000.00000000",
        "db://me:madeup@",
    ],
    "-----BEGIN TEST PRIVATE KEY-----\nAAAA\n-----END TEST PRIVATE KEY-----",
]


def brute_force_secret_spans(text: str | None) -> tuple:
    spans = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(spans))


def test_spans_match_full_scan(table, capsys):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "token=token=abcdef",
        "token=token abcdef",
        "é token: abcdef " * 20_000,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(400)]
    rows = [*enumerate(texts), *enumerate(texts[5:20]), (None, "secret = abcdef")]
    secrets_df = find_secrets(table(rows))
    expected = [(doc_id, brute_force_secret_spans(text)) for doc_id, text in rows]
    assert_same_rows(
        [(n, tuple(map(tuple, spans))) for n, spans in secrets_df.collect()], expected
    )
    assert {span[0] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    secrets_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize(
    ("pattern", "alternatives"),
    [
        ("AKIA[A-Z]+", ["aki kia"]),
        ("api_?key", ["api pik ike key", "api pi_ i_k _ke key"]),
        ("ab(cde)*fg|(xyz)+", None),
        ("abc.*|abcd", ["abc"]),
        ("[0-9a-f]{24,}", None),
        (r"\p{Lu}abc", None),
    ],
)
def test_builds_trigram_query_from_pattern(pattern, alternatives):
    expected = (
        {frozenset(clause.split()) for clause in alternatives}
        if alternatives
        else MATCH_ALL
    )
    assert trigram_query(pattern) == expected


@settings(deadline=None, database=None)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(data):
    parts = [
        "abc",
        "d",
        "[ef]",
        "(gh|ijk)",
        "l?",
        "(mn)+",
        "o*",
        ".",
        "(pq){2,3}",
        "[^r]",
        "S",
    ]
    pattern = "".join(
        data.draw(st.lists(st.sampled_from(parts), min_size=1, max_size=8))
    )
    text = data.draw(
        st.from_regex(pattern, alphabet=st.characters(codec="ascii"))
    ).lower()
    assert any(
        all(trigram in text for trigram in clause) for clause in trigram_query(pattern)
    )


def test_prebuilt_index_returns_candidates_and_supports_new_rules(table):
    documents = table([(1, "my PIN 1234"), (2, "pin in "), (3, "nothing")])
    index = trigram_postings(documents)
    rule = SecretRule("pin", r"(?i)pin \d+")
    assert collect_sorted_rows(
        matching_documents(index, {"pin": trigram_query(rule.pattern)}), "doc_id"
    ) == [(1,), (2,)]
    secrets_df = find_secrets(documents, [rule], index).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert collect_sorted_rows(secrets_df) == [(1, "pin", 3, 11)]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(table):
    schema = "doc_id long, text string, n_chars long"
    secret_text = f"﻿🙂 token={'a' * 30}-{'b' * 30}x, then {'0' * 24}"
    clean_rows = [
        (2, None, None),
        (3, "", 7),
        (4, "token=short", 11),
        (4, "token=short", 11),
    ]
    redacted_df = redact_secrets(table([(1, secret_text, 0), *clean_rows], schema))
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        table([(1, "﻿🙂 [SECRET], then [SECRET]", 26), *clean_rows], schema)
    )


def test_empty_table(table):
    assert find_secrets(table([])).isEmpty()
