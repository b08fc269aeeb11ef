"""Synthetic text generators and reference implementations for the operator tests."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb

from lanewright.llm.plain_sql import load_statement

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü".split()


def random_text(
    rng: random.Random, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "swap", "one more"])
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )


def find_connected_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to its component id (the smallest id in the component) and its degree."""
    labels = {node: node for node in ids}
    degree = dict.fromkeys(labels, 0)
    for edge in edges:
        for endpoint in edge:
            degree[endpoint] += 1
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: (labels[node], degree[node]) for node in labels}


def run_reference_query(data_dir: str, name: str) -> list[tuple]:
    """Run the named SQL statement from the package in DuckDB and return its sorted rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return sorted(connection.sql(load_statement(name)).fetchall())
