"""Build a trigram index over texts and translate regular expressions into index queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012): a text can match
``pass(word|wd)`` only if it contains ``pas``, ``ass`` and ``ssw``, and either ``swd`` or all of
``swo``, ``wor`` and ``ord``. The index is case-insensitive and covers printable ASCII only.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from itertools import groupby
from operator import and_, itemgetter, or_
from re import _constants as nodes
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

# Disjunctive normal form: an OR of clauses, each a set of trigrams that must all occur.
Query = frozenset[frozenset[str]]

MATCH_ALL: Query = frozenset({frozenset()})
MAX_ALTERNATIVES = 16

# Wildcard that stands for arbitrary text in a match template.
_GAP = "\0"
# Each bitmask uses bits 1 to 62 of a signed 64-bit integer.
_WORD_BITS = 62


def trigram_query(pattern: str) -> Query:
    """Return a query that all matching texts satisfy, or ``MATCH_ALL`` if no trigram is required."""
    try:
        templates = _extract_templates(parser.parse(pattern))
    except re.error:
        # The pattern may use syntax that Spark's regex engine supports but Python's does not.
        return MATCH_ALL
    clauses = {
        frozenset(re.findall(r"(?=([ -~]{3}))", template)) for template in templates
    }
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )


def trigram_postings(
    texts: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index of (``trigram``, ``doc_id``) pairs from each row's ``text``.

    If the queries are known in advance, pass their trigrams as ``only`` for a much smaller index.
    """
    pattern = "[ -~]{3}" if only is None else _trie_pattern(only)
    matches = regexp_extract_all("text", lit(f"(?i)(?=({pattern}))"), 1)
    trigrams = array_distinct(transform(array_distinct(matches), lambda x: lower(x)))
    return texts.select(explode(trigrams).alias("trigram"), "doc_id")


def matching_documents(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``doc_id`` whose postings satisfy any query, with those queries' ``names``."""
    query_trigrams = sorted(get_query_trigrams(queries.values()))
    # Partial aggregation reduces each task's postings to one bit per trigram before the shuffle.
    groups = [
        query_trigrams[start : start + _WORD_BITS]
        for start in range(0, len(query_trigrams), _WORD_BITS)
    ]

    def aggregate_bitmask(group: list[str]) -> Column:
        position = array_position(lit(group), col("trigram")).cast("int")
        return bit_or(call_function("shiftleft", lit(1).cast("bigint"), position))

    def has_all(trigrams: frozenset[str]) -> Column:
        masks = [
            sum(2 << i for i, trigram in enumerate(group) if trigram in trigrams)
            for group in groups
        ]
        return reduce(
            and_, (col(f"bits{n}").bitwiseAND(m) == m for n, m in enumerate(masks))
        )

    matched_names = (
        when(reduce(or_, map(has_all, query)), name) for name, query in queries.items()
    )
    return (
        postings.where(col("trigram").isin(query_trigrams))
        .groupBy("doc_id")
        .agg(
            *(
                aggregate_bitmask(group).alias(f"bits{n}")
                for n, group in enumerate(groups)
            )
        )
        .select("doc_id", array_compact(array(*matched_names)).alias("names"))
        .where("size(names) > 0")
    )


def get_query_trigrams(queries: Iterable[Query]) -> set[str]:
    """Return all trigrams referenced by the queries."""
    return {trigram for query in queries for clause in query for trigram in clause}


def _extract_templates(sequence: Iterable[tuple]) -> set[str]:
    """Return a bounded set of lowercase wildcard templates covering every match of the sequence."""
    templates = {""}
    for opcode, argument in sequence:
        suffixes = _extract_node_templates(opcode, argument)
        if len(templates) * len(suffixes) > MAX_ALTERNATIVES:
            suffixes = {_GAP}
        templates = {template + suffix for template in templates for suffix in suffixes}
    return templates


def _extract_node_templates(opcode: object, argument) -> set[str]:
    match opcode, argument:
        case nodes.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case nodes.IN, members if all(member is nodes.LITERAL for member, _ in members):
            return set().union(
                *(_extract_node_templates(*member) for member in members)
            )
        case nodes.BRANCH, (_, branches):
            return set().union(*map(_extract_templates, branches))
        case nodes.SUBPATTERN, (*_, inner):
            return _extract_templates(inner)
        case nodes.MAX_REPEAT | nodes.MIN_REPEAT | nodes.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            inner,
        ):
            if min_count:
                return {
                    template + _GAP * (max_count > 1)
                    for template in _extract_templates(inner)
                }
            if max_count == 1:
                return _extract_templates(inner) | {""}
        case nodes.AT | nodes.ASSERT | nodes.ASSERT_NOT, _:
            return {""}
    return {_GAP}


def _trie_pattern(strings: Collection[str]) -> str:
    """Build a trie regex for equal-length strings that fails at the first mismatched character."""
    if not any(strings):
        return "" if strings else "(?!)"
    groups = {
        re.escape(k): [s[1:] for s in g]
        for k, g in groupby(sorted(strings), itemgetter(0))
    }
    branches = "|".join(
        prefix + _trie_pattern(suffixes) for prefix, suffixes in groups.items()
    )
    return branches if len(groups) == 1 else f"(?=[{''.join(groups)}])(?:{branches})"
