"""Turn conversations into training texts with a loss mask.

A template declares which role may follow which, the marks around each role's
turns and the roles that the model learns to write.  Everything runs as column
expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """``follows`` is the state machine: the roles allowed after each role.
    ``marks`` are the texts before and after a turn; ``other`` serves roles
    without marks of their own, which are never in turn order."""

    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user",)})
    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("<s>[INST]", "[/INST]"),
        "assistant": ("", "</s>")})
    other: tuple[str, str] = ("<<TURN>>", "<</TURN>>")
    learned: tuple[str, ...] = ("assistant",)

    def control_strings(self) -> list[str]:
        pairs = [*self.marks.values(), self.other]
        found = {s for pair in pairs for text in pair
                 for s in re.findall(r"<<[^<>]+>>|<[^<>]+>|\[[^\[\]]+\]", text)}
        return sorted(found, key=lambda s: (-len(s), s))


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double backslashes, and put one behind the first character of every
    control string, so that no text can imitate a mark."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, s: F.replace(t, F.lit(s), F.lit(f"{s[0]}\\{s[1:]}")),
                  template.control_strings(), doubled)


def unescape(text: Column) -> Column:
    """Undo ``escape``: every backslash stands before the character it protects."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _by_role(role: Column, values: dict[str, Column], default: Column) -> Column:
    return reduce(lambda rest, item: F.when(role == item[0], item[1]).otherwise(rest),
                  values.items(), default)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conv_id: formatted text, its segments and whether turn order holds.

    ``segments`` lists (role, kind, text, loss) in order; kind is "open", "text"
    or "close", and joining their texts gives ``formatted``.  Only the texts of
    learned roles are under the loss.  Turns are ordered by turn, then role and
    text, so ties have one result; repeated rows are repeated turns.  Null roles
    and texts count as empty; a null conv_id is a conversation of its own.
    Conversations out of turn order are formatted too, with ``valid`` false and
    the position of their first wrong turn.
    """
    rows = turns.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def allowed(turn: Column, position: Column) -> Column:
        before = F.when(position == 0, F.lit(START)).otherwise(
            F.get(F.col("turns.role"), position - 1))
        return _by_role(before, {state: turn["role"].isin(*roles)
                                 for state, roles in template.follows.items()}, F.lit(False))

    def segments(turn: Column) -> Column:
        role = turn["role"]
        mark = [_by_role(role, {r: F.lit(m[i]) for r, m in template.marks.items()},
                         F.lit(template.other[i])) for i in (0, 1)]

        def part(kind: str, text: Column, loss: Column) -> Column:
            return F.struct(role.alias("role"), F.lit(kind).alias("kind"), text.alias("text"),
                            loss.alias("loss"))

        return F.array(part("open", mark[0], F.lit(False)),
                       part("text", escape(turn["text"], template), role.isin(*template.learned)),
                       part("close", mark[1], F.lit(False)))

    return (grouped
            .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                    F.array_position(F.transform("turns", allowed), False).alias("wrong"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments",
                    (F.col("wrong") == 0).alias("valid"),
                    F.nullif("wrong", F.lit(0)).alias("first_wrong_turn")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from its formatted segments."""
    def joined(condition, text) -> Column:
        return F.array_join(F.transform(F.filter("segments", condition), text), "")

    spoken = joined(lambda s: s["kind"] == "text",
                    lambda s: F.concat(s["role"], F.lit("\n"), unescape(s["text"]), F.lit("\n")))
    learned = joined(lambda s: s["loss"], lambda s: unescape(s["text"]))
    return format_conversations(turns).select(
        "conv_id",
        F.size(F.filter("segments", lambda s: s["kind"] == "text")).cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid", "first_wrong_turn")
