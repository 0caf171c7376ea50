"""Formats conversations for training, with a loss flag for every piece of text.

A template declares the roles, who may follow whom, and which roles a model is
trained on. Each conversation is a fold over its turns: a finite-state machine
checks their order while text segments are emitted, each with a flag that says
whether it counts for the loss. Only Spark expressions are used.

Inside texts and role names, the characters that marks are made of are
escaped, so no text can look like a mark and :func:`parse_turns` gives back
every turn.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The state before the first turn.
START = ""

# Escapes: the escape character first, then those that open and close marks.
_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


@dataclass(frozen=True)
class ChatTemplate:
    """``<turn ROLE>``, a line end, the text, ``</turn>`` and a line end for each
    turn. ``follows`` gives the roles that may follow each role (``START``: may
    open a conversation); ``ends`` those that may close one; ``trained`` those
    whose texts count for the loss."""

    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    ends: tuple[str, ...] = ("assistant",)
    trained: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``segments`` (``text`` and ``loss``, in
    order; their texts joined are the formatted conversation) and ``valid``.

    Turns are ordered by turn number, then role, then text; repeated rows are
    repeated turns. A null role or text counts as empty, a null turn number comes
    first, and turns without a conversation id form one conversation. A
    conversation whose roles break the template's order is formatted all the
    same, with ``valid`` false.
    """
    template = template or ChatTemplate()
    allowed = F.array(*[F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after])
    trained = F.array(*[F.lit(r) for r in template.trained])
    ends = F.array(*[F.lit(r) for r in template.ends])
    rows = turns.select(
        F.col(conversation),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(role, F.lit("")).alias("role"),
            F.coalesce(text, F.lit("")).alias("text"),
        ).alias("_turn"),
    )
    grouped = rows.groupBy(conversation).agg(F.array_sort(F.collect_list("_turn")).alias("_turns"))
    state = F.aggregate(
        "_turns",
        F.struct(F.lit(START).alias("role"), F.lit(True).alias("valid")),
        lambda s, t: F.struct(
            t["role"].alias("role"),
            (s["valid"] & F.array_contains(allowed, F.concat(s["role"], F.lit(">"), t["role"]))).alias(
                "valid"
            ),
        ),
    )
    segments = F.flatten(
        F.transform(
            "_turns",
            lambda t: F.array(
                _segment(F.concat(F.lit("<turn "), escape(t["role"]), F.lit(">\n")), F.lit(False)),
                _segment(escape(t["text"]), F.array_contains(trained, t["role"])),
                _segment(F.lit("</turn>\n"), F.lit(False)),
            ),
        )
    )
    return grouped.select(
        conversation,
        segments.alias("segments"),
        (state["valid"] & F.array_contains(ends, state["role"])).alias("valid"),
    )


def formatted(segments: str | Column) -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str | Column) -> Column:
    """The plain text that counts for the loss."""
    counted = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(counted, lambda s: unescape(s["text"])), "")


def parse_turns(text: str | Column) -> Column:
    """The turns (``role`` and ``text``) of a formatted conversation."""
    parts = F.split(text, "</turn>\n")
    parts = F.slice(parts, 1, F.size(parts) - 1)
    head = len("<turn ")
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring(F.substring_index(p, ">", 1), head + 1, 1 << 30)).alias("role"),
            unescape(F.substring(p, F.instr(p, ">") + 2, F.lit(2147483647))).alias("text"),
        ),
    )
