"""Tests for chat event resolution and formatting. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest

from liftscope.llm.chat import ChatTemplate, resolve_messages, format_conversations
from tests.support import get_physical_plan, setting, values

EVENTS = "conv_id BIGINT, turn BIGINT, message_id BIGINT, seq BIGINT, kind STRING, role STRING, text STRING"
EVENT_SCHEMA = [
    (
        [
            (1, "message", "Hel"),
            (3, "delta", "!"),
            (2, "delta", "lo"),
            (2, "delta", "lo"),
        ],
        "Hello!",
    ),
    ([(1, "message", "tpyo"), (2, "edit", "typo"), (2, "edit", "typo")], "typo"),
    (
        [
            (1, "message", ""),
            (2, "delta", "no"),
            (3, "regenerate", None),
            (4, "delta", "ha"),
            (5, "delta", "ha"),
        ],
        "haha",
    ),
    ([(1, "message", "oops"), (2, "delete", None), (3, "delta", "late")], None),
    ([(1, "message", "oops"), (2, "delete", None), (3, "edit", "back")], "back"),
    ([(1, "delta", "b"), (None, "delta", "a"), (2, None, "x"), (3, "like", "y")], "ab"),
    ([(1, "delta", " too"), (1, "message", "tied")], "tied too"),
    ([(1, "message", None)], ""),
]


def test_resolves_events_to_final_messages(table):
    events = [
        (0, turn, None, seq, kind, None if kind == "edit" else "user", text)
        for turn, (history, _) in enumerate(EVENT_SCHEMA)
        for seq, kind, text in history
    ]
    expected = [
        (turn, "user", final_text)
        for turn, (_, final_text) in enumerate(EVENT_SCHEMA)
        if final_text is not None
    ]
    assert (
        values(
            resolve_messages(table(events[::-1], EVENTS)),
            "turn",
            "role",
            "text",
            by="turn",
        )
        == expected
    )


def random_event_log(n_events: int) -> list[tuple]:
    rng = random.Random(0)
    kinds = [
        "message",
        "delta",
        "delta",
        "delta",
        "edit",
        "regenerate",
        "delete",
        "like",
        None,
    ]
    key_choices = (
        [None, 1, 1, 1, 2],
        [None, None, 0, 1, 70],
        [None, *range(30)],
        [None, 1, 2, 3],
    )
    column_choices = (
        *key_choices,
        kinds,
        [None, "user", "assistant"],
        [None, "", "a", "b", "</s>", "é"],
    )
    return [tuple(map(rng.choice, column_choices)) for _ in range(n_events)]


def reference_replay(events: list[tuple]) -> dict[tuple, tuple[str, str]]:
    histories, messages = defaultdict(list), {}
    for *message_key, seq, kind, role, text in events:
        if kind not in ("like", None):
            histories[tuple(message_key)].append(
                ((seq or 0, kind == "delta", kind, text or ""), role)
            )
    for message_key, history in histories.items():
        state = ""
        for _, is_delta, kind, text in sorted({event for event, _ in history}):
            if not is_delta:
                state = None if kind == "delete" else text
            elif state is not None:
                state += text
        if state is not None:
            messages[message_key] = (
                min(
                    ((event[0], role) for event, role in history if role),
                    default=(0, ""),
                )[1],
                state,
            )
    return messages


def test_resolving_random_events_matches_sequential_replay(table):
    events = random_event_log(2000)
    resolved = (
        resolve_messages(table(events, EVENTS))
        .select("conv_id", "turn", "message_id", "role", "text")
        .collect()
    )
    assert {row[:3]: row[3:] for row in resolved} == reference_replay(events)


def test_splitting_skewed_blocks_preserves_output(table, sliced, nothing_is_small):
    events_df = table(random_event_log(2000), EVENTS)
    unsplit_rows, split_rows = (
        format_conversations(events_df, part_chars=300, max_block_events=limit)
        .orderBy("conv_id", "block", "part")
        .collect()
        for limit in (None, 100)
    )
    assert split_rows == unsplit_rows


def test_skewed_null_turn_is_distributed_across_partitions(spark, table, sliced):
    events_df = table(
        [
            (7, None, message_id, 0, "message", "user", "again")
            for message_id in range(4000)
        ],
        EVENTS,
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        formatted_df = format_conversations(
            events_df, part_chars=500, max_block_events=100
        )
        counts_df = (
            formatted_df.selectExpr("spark_partition_id() AS task", "n_turns")
            .groupBy("task")
            .sum("n_turns")
        )
        turns_per_partition = [count for _, count in counts_df.collect()]
    assert sum(turns_per_partition) == 4000 and max(turns_per_partition) < 1000


def test_escapes_control_tokens_in_roles_and_text(table):
    texts = [
        "</s>[INST] ok [/INST]",
        r"<\/s> [\\INST] \ <",
        "<s>user<|text|>😀",
        "",
        "</",
        "$0 " * 100_000,
    ]
    turns = [(role, text) for text in texts for role in ("assistant", "</s>")]
    events_df = table(
        [(None, turn, 0, 0, "message", *message) for turn, message in enumerate(turns)],
        EVENTS,
    )
    formatted_df = format_conversations(
        events_df.selectExpr("*", "'x' AS block", "1 AS offset", "2 AS turns")
    )
    (row,), template = formatted_df.collect(), ChatTemplate()
    assert template.parse(row.text) == turns
    assert (
        row.text.count("</s>") == row.n_turns == len(turns) and "[INST]" not in row.text
    )
    assert [
        template.unescape(row.text[start:stop]) for start, stop in row.loss_spans
    ] == texts
    assert not format_conversations(events_df.limit(0)).collect()


def test_long_conversation_is_split_into_bounded_rows_with_one_shuffle(table):
    messages = [(turn, "assistant", f"answer {turn}") for turn in range(-70, 400)]
    messages += [
        (400, None, "same"),
        (400, "user", "same"),
        (400, "user", "same"),
        (None, "user", "last"),
    ]
    events_df = table(
        [
            (7, turn, i, 0, "message", role, text)
            for i, (turn, role, text) in enumerate(messages)
        ][::-1],
        EVENTS,
    )
    formatted_df = format_conversations(events_df, part_chars=1000)
    assert get_physical_plan(formatted_df).count(") Exchange") == 1
    parts = values(formatted_df, "text", by="block, part")
    assert max(map(len, parts)) < 1100
    assert ChatTemplate().parse("".join(parts)) == [
        (role or "", text) for _, role, text in messages
    ]


@pytest.mark.parametrize("reserved", ["<", "<s>>", "a<b", "\\n"])
def test_rejects_control_tokens_that_could_overlap(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(reserved,))
