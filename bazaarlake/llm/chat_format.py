"""Conversations as training text with a loss mask, after a declarative template.

The template names the roles that may follow each other and the strings around
a turn. A finite-state machine over the roles tells whether a conversation
keeps to that order. The output is a list of text segments, each with a flag:
true where the model is trained on the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and ordered.

    ``follows`` maps each state of the machine (the role before, or ``start``)
    to the roles that may come next; a conversation may stop after the roles in
    ``last``. Texts of the roles in ``trained`` are under the loss mask.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    last: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column) -> Column:
    """Make control strings harmless: ``<|`` with any number of bars gets one bar more."""
    return F.regexp_replace(text, r"<(\|+)", r"<|$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\|+)", r"<$1")


def _final_state(turns: Column, template: ChatTemplate) -> Column:
    steps = [F.lit(x) for state, roles in template.follows.items() for role in roles for x in (f"{state}>{role}", role)]
    table = F.create_map(*steps)
    return F.aggregate(turns, F.lit("start"), lambda state, turn: F.coalesce(F.get(F.map_values(F.map_filter(table, lambda k, _: k == F.concat(state, F.lit(">"), turn["role"]))), F.lit(0)), F.lit("error")))


def format_chats(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, n_turns, segments, in_order.

    ``conversations`` needs conv_id, turn, role and text; other columns are
    ignored. Turns are ordered by turn, equal ones by role and text; repeated
    rows stay. A null role or text counts as empty. ``segments`` is an array of
    (text, loss); joined, the texts give the training text. ``in_order`` tells
    whether the roles follow the template; conversations that don't are formatted
    all the same.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        role = F.replace(escape(t["role"]), F.lit("\n"), F.lit("<|n|>"))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(template.turn_start), role, F.lit("\n")), F.lit(False)),
            part(escape(t["text"]), t["role"].isin(*template.trained)),
            part(F.lit(template.turn_end), F.lit(False)),
        )

    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
        _final_state(F.col("turns"), template).isin(*template.last).alias("in_order"),
    )


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a training text, as an array of (role, text)."""
    turns = F.filter(F.split(text, re.escape(template.turn_end), -1), lambda t: t != "")

    def turn(t: Column) -> Column:
        body = F.substr(t, F.lit(len(template.turn_start) + 1))
        role = F.regexp_extract(body, r"^[^\n]*", 0)
        return F.struct(unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n"))).alias("role"), unescape(F.substr(body, F.length(role) + 2)).alias("text"))

    return F.transform(turns, turn)


def chat_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of formatted conversations, read back from the output.

    Columns: conv_id, n_turns, turns_sha256 (over role, line feed, text and line
    feed of each turn), loss_chars and loss_sha256 (of the text under the loss
    mask), formatted_chars and in_order.
    """
    chats = format_chats(conversations, template).withColumn("formatted", training_text(F.col("segments"))).withColumn("loss", trained_text(F.col("segments")))
    turns = read_turns(F.col("formatted"), template)
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
