"""Test the counts and digests returned by the full-table queries. All credentials are synthetic."""

from hashlib import sha256

import pytest

from lanewright.llm import queries
from lanewright.llm.bpe import load_tokenizer
from tests.compare import collect_sorted_rows

TEXTS = [None, "Hello, wörld", f"é token = '{'a1' * 12}' AKIA{'X' * 16} ghp_{'z' * 36}"]


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    pages = [
        (1, "http://example.org", "<nav>Home</nav><p>🙂 &amp; more<p>last"),
        (2, None, None),
    ]
    table(enumerate(TEXTS)).write.parquet(f"{folder}/documents.parquet")
    table(pages, "page_id long, url string, html string").write.parquet(
        f"{folder}/pages.parquet"
    )
    return str(folder)


def test_token_digests(spark, folder):
    tokenizer, expected = load_tokenizer(), []
    for doc_id, text in enumerate(TEXTS):
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        joined_ids = " ".join(map(str, token_ids))
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(token_ids), sha256_hex(joined_ids), sha256_hex(decoded))
        )
    assert collect_sorted_rows(queries.token_round_trip(spark, folder)) == expected


def test_secret_digest_covers_only_base_rules(spark, folder):
    base_findings = "assign:2:35,hex:11:35,access:37:57"
    assert collect_sorted_rows(queries.secret_findings(spark, folder)) == [
        (0, 0, 0, 0, sha256_hex(""), ""),
        (1, 0, 0, 0, sha256_hex(""), ""),
        (2, 1, 1, 1, sha256_hex(base_findings), f"{base_findings},github_token:58:98"),
    ]


def test_article_length_counts_code_points(spark, folder):
    assert collect_sorted_rows(queries.page_articles(spark, folder)) == [
        (1, "http://example.org", "🙂 & more\nlast", 13),
        (2, None, "", 0),
    ]
