"""Detect and redact credentials using only native Spark expressions.

A trigram index prefilters the candidate documents for each rule, so its regex runs only on those.
A rule with no required trigram falls back to a full scan.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    col,
    flatten,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lanewright.llm.expressions import let, prefix_scan, substrings
from lanewright.llm.frames import checkpoint_to_storage, select_texts
from lanewright.llm.trigrams import (
    MATCH_ALL,
    matching_documents,
    trigram_postings,
    trigram_query,
    get_query_trigrams,
)
from lanewright.operators.joins import lookup_join


class SecretRule(NamedTuple):
    """A rule that detects one ``kind`` of secret by leftmost, non-overlapping ``pattern`` matches.

    The pattern must not match the empty string. A match is reported only if its capture ``group``
    (0 for the whole match) has at least ``min_length`` characters. The span covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the documented formats of some widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\w+/=\s]++-----END [A-Z ]{1,31}-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{6,}+@"),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of the secrets found in its full text.

    A span has ``kind``, ``start`` and exclusive ``end``, in code points. Spans are sorted by start,
    then by rule order, and spans from different rules may overlap. Null text is treated as empty.
    Duplicate rows are each scanned, rows with a null id are scanned with every rule, and other
    columns are ignored.

    Args:
        postings: precomputed ``trigram_postings`` for these documents. If omitted, the postings
            that the rules need are built first.
    """
    return _with_spans(select_texts(documents), rules, postings).select(
        "doc_id", "spans"
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Replace the secrets in each row's ``text`` with ``replacement``, merging overlapping spans.

    ``n_chars``, if present, is recomputed for redacted rows. Everything else, including null text,
    is left unchanged.
    """
    df = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text", "struct(*) row"
    )
    text, spans = col("text"), col("spans")

    def find_gaps(running_max_ends: Column) -> Column:
        starts = array_prepend(running_max_ends, 0)
        ends = array_append(spans["start"], length(text))
        gaps = zip_with(
            starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )
        return F.filter(gaps, lambda gap: gap["start"] <= gap["end"])

    def with_text(redacted_text: Column) -> Column:
        row = col("row").withField("text", redacted_text)
        if "n_chars" not in documents.columns:
            return row
        return row.withField(
            "n_chars", length(redacted_text).cast(documents.schema["n_chars"].dataType)
        )

    non_secret_parts = substrings(
        text, let(prefix_scan(spans["end"], greatest), find_gaps)
    )
    redacted_row = let(array_join(non_secret_parts, replacement), with_text)
    result = when(size(spans) > 0, redacted_row).otherwise(col("row"))
    return _with_spans(df, rules, None).select(inline(array(result)))


def _with_spans(
    df: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("give at least one rule, and each a kind of its own")
    index_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    if index_queries:
        if postings is None:
            postings = trigram_postings(
                df, only=get_query_trigrams(index_queries.values())
            )
        df = lookup_join(
            df,
            checkpoint_to_storage(matching_documents(postings, index_queries)),
            ["doc_id"],
            "left",
        )

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        spans = _find_rule_spans(col("text"), rule_index, rule)
        if rule.kind not in index_queries:
            return spans
        return when(array_contains("names", rule.kind) | isnull("doc_id"), spans)

    all_spans = flatten(
        array_compact(array(*(apply_rule(*entry) for entry in enumerate(rules))))
    )
    kinds = lit(list(queries))
    spans = transform(
        sort_array(all_spans),
        lambda span: struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return df.withColumn("spans", spans)


def _find_rule_spans(text: Column, rule_index: int, rule: SecretRule) -> Column:
    """Return the spans for one rule, or null if its pattern does not match.

    Offsets are cumulative sums of the lengths of the matches and the text between them.
    """
    pattern = lit(rule.pattern)

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        return struct(
            start.alias("start"), lit(rule_index).alias("rule"), end.alias("end")
        )

    def locate_matches(matches: Column) -> Column:
        preceding_texts = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(preceding_texts, matches, lambda a, b: length(a) + length(b))
        )
        spans = zip_with(matches, ends, build_span)
        if rule.min_length:
            values = regexp_extract_all(text, pattern, rule.group)
            valid_spans = zip_with(
                spans, values, lambda s, v: when(length(v) >= rule.min_length, s)
            )
            spans = array_compact(valid_spans)
        return when(size(matches) > 0, spans)

    return let(regexp_extract_all(text, pattern, 0), locate_matches)
