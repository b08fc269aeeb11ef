"""Test that formatted conversations round-trip exactly. All turns are synthetic test data."""

import random
from hashlib import sha256

from pyspark.sql.functions import col, inline

from lanewright.llm.chat import CONTROL_STRINGS, format_conversations, parse_turns
from lanewright.llm.queries import conversation_digests
from tests.compare import collect_sorted_rows

CHAT_SCHEMA = "conv_id long, turn long, role string, text string"


def test_template_merges_adjacent_turns_and_limits_loss_to_assistant_text(table):
    turns = [
        (1, 4, "assistant", "🙂 </s>"),
        (1, 0, "system", "be brief"),
        (1, 2, "user", "there?"),
        (1, 1, "user", "hello"),
        (1, 3, "assistant", "yes"),
        (1, 9, "tool", "42"),
    ]
    (row,) = format_conversations(table(turns, CHAT_SCHEMA)).collect()
    assert row.formatted == (
        "<s>[SYS]be brief[/SYS][INST]hello[SEP]there?[/INST]"
        r"[ANS]yes[SEP]🙂 <\/s></s>[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "yes",
        r"🙂 <\/s>",
    ]


def test_nulls_ties_and_duplicates_are_ordered_deterministically(table):
    turns = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    turns += [(None, 1, "user", "a"), (None, 0, None, None)]
    segments_df = format_conversations(table(turns, CHAT_SCHEMA)).sort("segment")
    parsed_turns = segments_df.select(inline(parse_turns(col("formatted")))).collect()
    assert parsed_turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]


def test_adversarial_and_long_conversations_round_trip(table):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        *(marker[1:] for marker in CONTROL_STRINGS),
        *"<[\\\\$\n﻿🙂a",
    ]
    roles = ["user", "assistant", "assistant", "system", "[TEXT]", "<"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(8))))
            for _ in range(num_turns)
        ]
        for conv_id, num_turns in enumerate([5000, *rng.choices(range(1, 9), k=200)])
    }
    conversations[1].append(("assistant", "<" + "\\" * 300_000 + "s>"))
    turns = [
        (conv_id, i, *turn)
        for conv_id, conv_turns in conversations.items()
        for i, turn in enumerate(conv_turns)
    ]
    rng.shuffle(turns)

    expected = []
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )
    assert (
        collect_sorted_rows(
            conversation_digests(table(turns, CHAT_SCHEMA)).drop("formatted_chars")
        )
        == expected
    )


def test_handles_empty_input_with_no_python_udf_and_at_most_one_shuffle(table, capsys):
    digests_df = conversation_digests(table([], CHAT_SCHEMA))
    digests_df.explain()
    plan = capsys.readouterr().out
    assert digests_df.isEmpty() and "Python" not in plan and plan.count("Exchange") <= 1
