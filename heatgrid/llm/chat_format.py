"""Conversations as training text: checked turn order, reversible markup, loss only where it is due."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """What a conversation looks like, as data.

    A turn is ``opening``, the role, a line break, the text and ``closing``.
    ``turns`` is the state machine of turn order: in each state, the roles that
    may speak and the state that follows.  Markers start with ``<|``; inside a
    text that pair is written with a backslash between, and a text that has
    backslashes there already gets one more, so reading back is exact.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    start: str = "start"
    complete: tuple[str, ...] = ("answered",)
    turns: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "instructed", "user": "asked"},
            "instructed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _checked(turns: Column, template: ChatTemplate) -> Column:
    """Run the state machine: its last state, and the first turn that it doesn't allow (1-based)."""
    moves = {f"{state} {role}": after for state, roles in template.turns.items() for role, after in roles.items()}
    table = F.create_map(*[F.lit(x) for move in moves.items() for x in move])

    def step(at: Column, turn: Column) -> Column:
        move = F.concat_ws(" ", at.state, F.coalesce(turn.role, F.lit("")))
        after = F.coalesce(F.try_element_at(table, move), F.lit(""))
        wrong = F.when(at.wrong.isNull() & (after == ""), at.seen + 1).otherwise(at.wrong)
        return F.struct(after.alias("state"), (at.seen + 1).alias("seen"), wrong.alias("wrong"))

    first = F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("seen"), F.lit(None).cast("int").alias("wrong"))
    return F.aggregate(turns, first, step)


def format_conversations(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One formatted text per conversation, from one row per turn (conv_id, turn, role, text).

    Returns conv_id, segments (text and whether it counts for the loss, in
    order), formatted (all segments joined), complete (the turn order is
    allowed and ends in a complete state) and wrong_turn (number of the first
    turn out of order, null if none).  Every conversation is formatted, also one
    out of order.  Null role or text counts as empty; turns with equal numbers
    stand in order of role and text; repeated rows are turns of their own; rows
    without conv_id form one conversation.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    grouped = rows.select("conv_id", "turn", "role", "text").groupBy("conv_id").agg(turns)

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def of(turn: Column) -> Column:
        role = F.coalesce(turn.role, F.lit(""))
        heading = F.concat(F.lit(template.opening), F.url_encode(role), F.lit("\n"))
        return F.array(
            segment(heading, F.lit(False)),
            segment(_escaped(F.coalesce(turn.text, F.lit(""))), role.isin(*template.trained)),
            segment(F.lit(template.closing), F.lit(False)),
        )

    end = _checked(F.col("turns"), template)
    made = grouped.select("conv_id", F.flatten(F.transform("turns", of)).alias("segments"), end.alias("end"))
    return made.select(
        "conv_id",
        "segments",
        F.array_join(F.col("segments.text"), "").alias("formatted"),
        F.coalesce(F.col("end.wrong").isNull() & F.col("end.state").isin(*template.complete), F.lit(False)).alias("complete"),
        F.col("end.wrong").alias("wrong_turn"),
    )


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Add ``turns`` (role and text, read from ``formatted``) and ``trained`` (all text under the loss)."""
    quoted = F.split("formatted", "\\Q" + template.opening + "\\E")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        size = F.char_length(part) - F.char_length(role) - 1 - len(template.closing)
        text = F.substring(part, F.char_length(role) + 2, size)
        return F.struct(F.url_decode(role).alias("role"), _unescaped(text).alias("text"))

    trained = F.transform(F.filter("segments", lambda s: s.loss), lambda s: _unescaped(s.text))
    return formatted.withColumns(
        {"turns": F.transform(F.slice(quoted, 2, F.size(quoted)), turn), "trained": F.array_join(trained, "")}
    )


def conversation_digests(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Sizes and digests of formatted conversations, all taken from the formatted text itself."""
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read_back(format_conversations(rows, template), template).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "complete",
        "wrong_turn",
    )
