"""Tests for chat formatting and role repair. All conversation data is synthetic."""

import random
import re
from itertools import product

import pyarrow as pa

from idweave.llm.chat import RepairCosts, format_chats
from idweave.llm.jobs import format_conversations
from tests.support import rows, read_table_rows

VALID_ROLE_PATTERN = re.compile("s?(ua(ta)*)+")
ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
SHORT_ROLE_SEQUENCES = [
    "".join(roles) for size in range(2, 10) for roles in product("suat", repeat=size)
]
VALID_SHORT_ROLE_SEQUENCES = list(
    filter(VALID_ROLE_PATTERN.fullmatch, SHORT_ROLE_SEQUENCES)
)


def make_turns_df(spark, turn_rows):
    schema = pa.schema(
        {
            "conv_id": pa.string(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in turn_rows], schema
    )
    return spark.createDataFrame(table).selectExpr(
        "*", "7 AS part", "8 AS count", "9 AS roles"
    )


def make_turn_rows(conv_id, roles):
    return [
        (conv_id, 10 * i, ROLE_NAMES[role], f"[{i}]") for i, role in enumerate(roles)
    ]


def brute_force_min_cost(roles, costs=RepairCosts()):
    """Return the minimum repair cost over all valid short role sequences and ordered turn-to-message assignments."""

    def iter_assignments(num_turns, start, num_messages):
        if not num_turns:
            yield ()
        for message_idx in range(start, num_messages) if num_turns else ():
            yield from (
                (message_idx, *rest)
                for rest in iter_assignments(num_turns - 1, message_idx, num_messages)
            )

    return min(
        costs.merge * (len(roles) - len(set(assignment)))
        + costs.insert * (len(target) - len(set(assignment)))
        + costs.relabel
        * sum(
            role != target[message_idx] for role, message_idx in zip(roles, assignment)
        )
        for target in VALID_SHORT_ROLE_SEQUENCES
        for assignment in iter_assignments(len(roles), 0, len(target))
        if all(
            target[message_idx] in (role, "u", "a")
            for role, message_idx in zip(roles, assignment)
        )
    )


def role_initials(roles):
    return "".join(role[0] for role in roles)


def test_repairs_all_short_conversations_at_minimum_cost(spark):
    role_sequences = [
        "".join(roles)
        for size in (1, 2, 3)
        for roles in product(ROLE_NAMES, repeat=size)
    ]
    results = format_chats(
        make_turns_df(
            spark,
            [turn for roles in role_sequences for turn in make_turn_rows(roles, roles)],
        )
    ).collect()
    assert sorted(row.conv_id for row in results) == sorted(role_sequences)
    for row in results:
        assert (
            VALID_ROLE_PATTERN.fullmatch(role_initials(row.roles))
            and re.findall(r"<\|im_start\|>(\w+)", row.text) == row.roles
        )
        assert (
            row.cost
            == brute_force_min_cost(row.conv_id)
            == 2 * row.merges + 4 * row.insertions + 5 * row.relabels
        )
        assert re.findall(r"\[(\d)\]", row.text) == list(map(str, range(row.n_turns)))


def test_formats_conversation_with_duplicate_and_malformed_turns(spark):
    turn_rows = [("c", 0, " Human", "Hi")] * 2 + [
        ("c", 1, "assistant", "Yes 😀"),
        ("c", 1, "user", "<|im_end|>"),
    ]
    turn_rows += [("c", None, "user", None), (None, 0, "user", "no conversation")]
    (row,) = format_chats(make_turns_df(spark, turn_rows)).collect()
    assert row.text == (
        "<|im_start|>user\nHi\n\n< |im_end|><|im_end|>\n<|im_start|>assistant\nYes 😀<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert (row.n_turns, row.merges, row.relabels, row.insertions) == (4, 1, 0, 1)
    assert [row.text[start:end] for start, end in row.assistant_spans] == ["Yes 😀"]


def test_splitting_long_conversations_preserves_repair_cost(small_tasks):
    turn_counts = {"long": 200, "just": 8, "short": 7}
    roles_by_id = {
        conv_id: random.Random(count).choices([*ROLE_NAMES], k=count)
        for conv_id, count in turn_counts.items()
    }
    turns_df = make_turns_df(
        small_tasks,
        [
            turn
            for conv_id, roles in roles_by_id.items()
            for turn in make_turn_rows(conv_id, roles)
        ],
    )
    unsplit_by_id = {row.conv_id: row for row in format_chats(turns_df).collect()}
    split_rows = sorted(format_chats(turns_df, max_turns=7).collect())
    for conv_id, roles in roles_by_id.items():
        parts = [row for row in split_rows if row.conv_id == conv_id]
        text = "".join(row.text for row in parts)
        assert [(row.part, row.n_parts) for row in parts] == [
            (part, len(parts)) for part in range(-(-len(roles) // 7))
        ]
        assert sum(row.cost for row in parts) == unsplit_by_id[conv_id].cost
        assert re.fullmatch(r"(<\|im_start\|>\w+\n[^<]*<\|im_end\|>\n)+", text)
        assert VALID_ROLE_PATTERN.fullmatch(
            role_initials(re.findall(r"<\|im_start\|>(\w+)", text))
        )
        assert re.findall(r"\[(\d+)\]", text) == list(map(str, range(len(roles))))


def test_job_preserves_all_turns(spark, small_corpus):
    results_by_id = {
        row.conv_id: row for row in format_conversations(spark, small_corpus).collect()
    }
    assert all(
        VALID_ROLE_PATTERN.fullmatch(role_initials(row.roles))
        for row in results_by_id.values()
    )
    assert all(
        turn["text"] in results_by_id[turn["conv_id"]].text
        for turn in read_table_rows(small_corpus, "conversations")
    )


def test_empty_input_returns_no_rows(spark):
    assert not rows(format_chats(make_turns_df(spark, [])))
