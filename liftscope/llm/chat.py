"""Convert a chat service's event log into training text with a loss mask.

The log is shuffled once, by conversation and block of turns, to spread very long conversations across
tasks. Message resolution and rendering both reuse that partitioning. Skewed blocks that are too large for
one task are resolved per message instead, with turn offsets computed by a distributed running sum.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from liftscope.functions.sql import derive, aliased_columns, over, cumulative_over, text
from liftscope.operators.ordering import running_totals
from liftscope.runtime import (
    hold,
    join_materialized,
    materialize,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TURNS_PER_BLOCK = 64
BLOCK = f"coalesce(turn DIV {TURNS_PER_BLOCK}, {2**63 - 1}L)"
TURN_ORDER = ["turn", "role", "text"]
MAX_BLOCK_EVENTS = 100_000

# Null-safe join key: structs compare equal even when conv_id is null.
BLOCK_KEY = "struct(conv_id, block)"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``begin``, role, ``separator``, text and ``end``.

    Within roles and texts, these markers and the ``reserved`` strings are escaped by inserting a backslash
    after their first character, even if they are already escaped. Nothing else changes, so escaping is
    reversible and message content cannot inject a marker.
    """

    begin: str = "<s>"
    separator: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<unk>",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        controls = self.controls
        start_chars = {control[:1] for control in controls} | {"\\"}
        has_prefix_conflict = any(
            control != other and control.startswith(other)
            for control in controls
            for other in controls
        )
        if has_prefix_conflict or any(
            len(s) < 2 or s[0] == "\\" or start_chars & set(s[1:]) for s in controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and must be unable to overlap"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.begin, self.separator, self.end, *self.reserved)

    @property
    def opener_pattern(self) -> str:
        """Regex matching the first character of a control string that has been escaped zero or more times."""
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )

    def unescape(self, escaped: str) -> str:
        return (
            re.sub(rf"({self.opener_pattern})\\", r"\1", escaped)
            if "\\" in escaped
            else escaped
        )

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into the unescaped role and text of each turn."""
        turns, position = [], 0
        while position < len(formatted):
            role_start = formatted.index(
                self.begin, position, position + len(self.begin)
            ) + len(self.begin)
            role_stop = formatted.index(self.separator, role_start)
            start = role_stop + len(self.separator)
            stop = formatted.index(self.end, start)
            turns.append(
                (
                    self.unescape(formatted[role_start:role_stop]),
                    self.unescape(formatted[start:stop]),
                )
            )
            position = stop + len(self.end)
        return turns


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    part_chars: int = 1 << 22,
    max_block_events: int | None = MAX_BLOCK_EVENTS,
) -> DataFrame:
    """Render the messages from :func:`resolve_messages`, ordered by turn (nulls last), role and text.

    Returns ``conv_id``, ``block``, ``part``, ``n_turns``, ``text`` and ``loss_spans``. Each span gives the
    ``start`` and exclusive ``stop`` of a ``loss_role`` message, as code point offsets into the row's text.
    A typical conversation fits in one row; longer ones span rows ordered by ``block`` and ``part``. Each row
    holds whole turns from a single block, and no turn starts beyond ``part_chars``.

    Blocks with more than ``max_block_events`` events, e.g. due to null or tied turn numbers, are spread across
    tasks without changing the result. Pass ``None`` to skip skew detection if the log has no such blocks.
    """
    header_expr = f"concat({text(template.begin)}, {_escape_markers('role', template)}, {text(template.separator)})"
    size = f"length(head) + length(body) + {len(template.end)}"

    def apply_template(messages: DataFrame) -> DataFrame:
        return derive(
            messages, head=header_expr, body=_escape_markers("text", template)
        )

    def render_parts(turns: DataFrame, offset_expr: str) -> DataFrame:
        turn = f"struct(offset, head, body, role = {text(loss_role)} AS learned)"
        parts = derive(turns, offset=offset_expr).groupBy(
            "conv_id", "block", F.expr(f"offset DIV {part_chars} AS part")
        )
        start = "t.offset - turns[0].offset + length(t.head)"
        span = f"named_struct('start', {start}, 'stop', {start} + length(t.body))"
        return parts.agg(
            *aliased_columns(turns=f"sort_array(collect_list({turn}))")
        ).selectExpr(
            "conv_id",
            "block",
            "part",
            "size(turns) AS n_turns",
            f"array_join(transform(turns, t -> concat(t.head, t.body, {text(template.end)})), '') AS text",
            f"transform(filter(turns, t -> t.learned), t -> {span}) AS loss_spans",
        )

    regular, skewed = _split_skewed_blocks(_normalize_events(events), max_block_events)
    window = cumulative_over(["conv_id", "block"], TURN_ORDER)
    parts = render_parts(
        apply_template(_apply_events(regular.repartition("conv_id", "block"))),
        f"sum({size}) {window} - ({size})",
    )
    if skewed is None:
        return parts
    with_sizes = derive(
        apply_template(resolve_messages(skewed)), size=size, crowd=BLOCK_KEY
    ).drop("head", "body")
    with_offsets = running_totals(
        materialize(with_sizes),
        ["crowd"],
        [*TURN_ORDER, "message_id"],
        {"stop": "size"},
    )
    return parts.unionByName(render_parts(apply_template(with_offsets), "stop - size"))


def resolve_messages(events: DataFrame) -> DataFrame:
    """Return the final ``role`` and ``text`` of each message, keyed by ``conv_id``, ``turn`` and ``message_id``.

    Events are replayed in ``seq`` order. Depending on ``kind``, an event's ``text`` starts the
    message (``message``), is appended to it (``delta``), or overwrites it (``edit``, ``regenerate``);
    ``delete`` removes the message until it is overwritten. The earliest non-null role is used.

    Duplicate events are applied once. Other ties on ``seq`` are ordered with deltas last, then by kind
    and text; a null ``seq`` sorts first. Null texts and roles become empty strings, null keys are grouped
    like any other value, and events with a null or unknown kind are ignored. Text length is unlimited,
    and an empty log returns an empty DataFrame.
    """
    return _apply_events(_normalize_events(events).distinct())


def _normalize_events(events: DataFrame) -> DataFrame:
    return events.filter(col("kind").isin(*EVENT_KINDS)).selectExpr(
        "conv_id",
        f"{BLOCK} AS block",
        "turn",
        "message_id",
        "seq",
        "kind",
        "role",
        "coalesce(text, '') AS text",
    )


def _split_skewed_blocks(
    events: DataFrame, max_block_events: int | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split events into regular and skewed blocks. The second result is ``None`` if no skew is detected."""
    if max_block_events is None:
        return events, None
    counts = events.groupBy("conv_id", "block").count()
    skewed_keys = hold(
        counts.filter(col("count") > max_block_events).selectExpr(
            f"{BLOCK_KEY} AS crowd", "true AS crowded"
        )
    )
    if skewed_keys.isEmpty():
        return events, None
    flagged = join_materialized(
        derive(events, crowd=BLOCK_KEY), skewed_keys, ["crowd"], "left"
    )
    return flagged.filter("crowded IS NULL").select(events.columns), flagged.filter(
        "crowded"
    ).select(events.columns)


def _apply_events(events: DataFrame) -> DataFrame:
    message_keys = ["conv_id", "block", "turn", "message_id"]
    latest_first = ["seq DESC", "kind = 'delta' DESC", "kind DESC", "text DESC"]
    later_events_window = over(
        message_keys, latest_first, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    flagged = derive(
        events, replaced=f"count_if(kind != 'delta') {later_events_window} > 0"
    )
    messages = flagged.groupBy(*message_keys).agg(
        *aliased_columns(
            role="coalesce(min(IF(role IS NULL, NULL, struct(seq, role))).role, '')",
            live="sort_array(collect_set(IF(replaced, NULL, struct(seq, kind = 'delta' AS appends, kind, text))))",
        )
    )
    return messages.filter("live[0].kind != 'delete'").selectExpr(
        *message_keys, "role", "array_join(live.text, '') AS text"
    )


def _escape_markers(expr: str, template: ChatTemplate) -> str:
    replacement = text(r"$0\\")
    return f"regexp_replace({expr}, {text(template.opener_pattern)}, {replacement})"
