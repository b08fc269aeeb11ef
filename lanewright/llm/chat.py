"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <s>[SYS]be brief[/SYS][INST]hello[SEP]anyone there?[/INST][ANS]yes</s>

Consecutive turns with the same role are merged into one block, delimited by ``[SEP]``. Custom roles
are rendered as ``[ROLE]name[TEXT]...[/ROLE]``. Control strings in the text are escaped with a
backslash after their first character, even if they already have backslashes there. This prevents
turn injection and lets ``parse_turns`` recover the original text exactly.
"""

import re
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lanewright.llm.expressions import let, prefix_scan, substrings

BEGIN, SEPARATOR = "<s>", "[SEP]"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
OTHER_OPEN = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_CLOSE = "[/ROLE]"
CONTROL_STRINGS = (
    BEGIN,
    SEPARATOR,
    *chain(*ROLE_MARKERS.values()),
    OTHER_OPEN,
    OTHER_TEXT,
    OTHER_CLOSE,
)

_CONTROL_SUFFIX_PATTERN = "|".join(re.escape(marker[1:]) for marker in CONTROL_STRINGS)


def format_conversations(turns_df: DataFrame, segment_turns: int = 4096) -> DataFrame:
    """Render the rows (``conv_id``, ``turn``, ``role``, ``text``) of each conversation in order.

    Conversations are split into segments of ``segment_turns`` turn numbers so that each fits in a
    task. Nearly all have a single segment. Concatenating the segments in order gives the full text.

    Null text and roles are treated as empty strings. Null turn numbers sort last, and ties are
    broken by role, then text. Duplicate rows are kept as separate turns. Rows with a null id form
    one conversation. Other columns are ignored, and empty input produces empty output.

    Returns:
        ``conv_id``, ``segment``, the ``formatted`` text, and its ``loss_spans``: ``start`` and
        exclusive ``end``, in code points, of each assistant message.
    """
    null_turn = 2**63 - 1
    normalized_df = turns_df.select(
        "conv_id",
        expr(f"nvl(bigint(turn), {null_turn})").alias("turn"),
        expr("nvl(string(role), '')").alias("role"),
        expr("nvl(string(text), '')").alias("text"),
    )
    segments_df = normalized_df.groupBy(
        "conv_id",
        expr(f"if(turn = {null_turn}, turn, turn DIV {segment_turns})").alias(
            "segment"
        ),
    ).agg(sort_array(collect_list(struct("turn", "role", "text"))).alias("turns"))

    blocks = transform(_merge_adjacent(col("turns")), _block_parts)
    parts = concat(array(_part(lit(BEGIN))), flatten(blocks))
    rendered = let(
        parts,
        lambda p: struct(
            array_join(p["text"], "").alias("formatted"),
            _loss_spans(p).alias("loss_spans"),
        ),
    )
    return segments_df.select("conv_id", "segment", inline(array(rendered)))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""
    close_tags = [close_tag for _, close_tag in ROLE_MARKERS.values()] + [OTHER_CLOSE]
    blocks = split(replace(formatted, lit(BEGIN)), "|".join(map(re.escape, close_tags)))

    def parse_block(block: Column) -> Column:
        for role, (open_tag, _) in ROLE_MARKERS.items():
            block = replace(block, lit(open_tag), lit(role + OTHER_TEXT))
        fields = split(
            replace(block, lit(OTHER_OPEN)),
            f"{re.escape(OTHER_TEXT)}|{re.escape(SEPARATOR)}",
        )
        return let(
            transform(fields, unescape),
            lambda unescaped: transform(
                F.slice(unescaped, 2, size(unescaped)),
                lambda text: struct(unescaped[0].alias("role"), text.alias("text")),
            ),
        )

    return flatten(transform(blocks, parse_block))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text of each loss span."""
    return transform(substrings(formatted, loss_spans), unescape)


def escape(text: Column) -> Column:
    """Escape control strings by inserting a backslash after their first character."""
    return regexp_replace(text, rf"[<\[](?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(
        text, rf"([<\[])\\(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", "$1"
    )


def _merge_adjacent(turns: Column) -> Column:
    """Merge consecutive turns with the same ``role`` into one block of ``texts``."""

    def append_boundary(acc: Column, i: Column) -> Column:
        is_same_role = get(turns, i)["role"] == get(turns, i - 1)["role"]
        return when(is_same_role, acc).otherwise(array_append(acc, i))

    def build_block(start: Column, stop: Column) -> Column:
        texts = F.slice(turns, start + 1, stop - start)["text"]
        return struct(turns[start]["role"].alias("role"), texts.alias("texts"))

    indices = sequence(lit(0), size(turns))
    return let(
        aggregate(indices, array().cast("array<int>"), append_boundary),
        lambda bounds: transform(
            F.slice(bounds, 2, size(bounds)),
            lambda stop, i: build_block(bounds[i], stop),
        ),
    )


def _part(text: Column, include_in_loss: Column | bool = False) -> Column:
    return struct(text.alias("text"), lit(include_in_loss).alias("trained"))


def _block_parts(block: Column) -> Column:
    role = block["role"]
    open_tag = concat(lit(OTHER_OPEN), escape(role), lit(OTHER_TEXT))
    close_tag = lit(OTHER_CLOSE)
    for name, (role_open, role_close) in ROLE_MARKERS.items():
        open_tag = when(role == name, role_open).otherwise(open_tag)
        close_tag = when(role == name, role_close).otherwise(close_tag)

    def render_turn(text: Column, i: Column) -> Column:
        prefix = when(i == 0, open_tag).otherwise(SEPARATOR)
        return array(_part(prefix), _part(escape(text), role == "assistant"))

    return concat(
        flatten(transform(block["texts"], render_turn)), array(_part(close_tag))
    )


def _loss_spans(parts: Column) -> Column:
    def build_span(part: Column, end: Column) -> Column:
        start = end - length(part["text"])
        return when(part["trained"], struct(start.alias("start"), end.alias("end")))

    end_offsets = prefix_scan(transform(parts, lambda part: length(part["text"])))
    return array_compact(zip_with(parts, end_offsets, build_span))
