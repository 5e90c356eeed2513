"""Conversations as training text with a loss flag on every segment.

A template names, for each role, the marks around its turns and whether a model
learns from their text. A finite-state machine over the roles says which turn may
follow which. Marks that occur inside a text are escaped, so that no text can
open or close a turn, and the formatted text can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """The marks around a role's turns, and whether their text counts for the loss."""

    open: str
    close: str
    learn: bool = False


@dataclass(frozen=True)
class Template:
    """How conversations are written.

    Every mark starts with a character that occurs nowhere else in any mark.
    ``other_role`` and ``other`` mark the name and the text of a role without
    turns of its own. ``order`` maps a state to the roles that may follow it and
    the states they lead to; ``last`` lists the states to end in.
    """

    turns: dict[str, Turn]
    other_role: str
    other: Turn
    order: dict[str, dict[str, str]]
    last: tuple[str, ...]
    marks: list[str] = field(init=False)

    def __post_init__(self) -> None:
        turns = [*self.turns.values(), self.other]
        marks = [self.other_role, *(m for t in turns for m in (t.open, t.close))]
        first = {m[0] for m in marks}
        if len(set(marks)) < len(marks) or any(c in first for m in marks for c in m[1:]):
            raise ValueError("marks must differ, and their first characters must not occur later in a mark")
        object.__setattr__(self, "marks", marks)

    @property
    def _guarded(self) -> str:
        first = "".join(sorted({re.escape(m[0]) for m in self.marks}))
        rest = "|".join(re.escape(m[1:]) for m in self.marks)
        return rf"([{first}])(\\*)({rest})"

    def escape(self, text: Column) -> Column:
        """Put one more backslash after the first character of anything like a mark."""
        return F.regexp_replace(text, self._guarded, "$1$2\\\\$3")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._guarded.replace(r"(\\*)", r"(\\*)\\"), "$1$2$3")

    @property
    def turn_pattern(self) -> str:
        """Matches one written turn."""
        return "(?s)" + "|".join(f"{re.escape(t.open)}.*?{re.escape(t.close)}" for t in [*self.turns.values(), self.other])


INSTRUCTIONS = Template(
    turns={"system": Turn("<SYS>", "</SYS>"), "user": Turn("[INST]", "[/INST]"),
           "assistant": Turn("<s>", "</s>", learn=True)},
    other_role="[SAYS]", other=Turn("[TURN]", "[/TURN]"),
    order={"start": {"system": "told", "user": "asked"}, "told": {"user": "asked"},
           "asked": {"assistant": "answered"}, "answered": {"user": "asked"}},
    last=("answered", "asked"),
)


def format_chats(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (``text``, ``learn``), ``valid``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, a row per turn.
    Turns are ordered by number (null first), then by role and text; a null text
    is empty and a null role is the empty role. Repeated rows are repeated turns,
    and turns with a null ``conv_id`` form one conversation. ``valid`` tells
    whether the roles follow the template's order; other conversations are
    formatted too. Joining the segments' texts gives the training text.
    """
    chats = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def piece(text: Column, learn: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(learn).alias("learn"))

    def written(turn: Column) -> Column:
        text, other = template.escape(turn["text"]), template.other
        out = F.array(piece(F.concat(F.lit(other.open), template.escape(turn["role"]), F.lit(template.other_role)), False),
                      piece(text, other.learn), piece(F.lit(other.close), False))
        for role, marks in template.turns.items():
            out = F.when(turn["role"] == role, F.array(
                piece(F.lit(marks.open), False), piece(text, marks.learn), piece(F.lit(marks.close), False))).otherwise(out)
        return out

    moves = F.create_map(*(F.lit(x) for state, after in template.order.items() for role, to in after.items()
                           for x in (f"{state} {role}", to)))
    state = F.aggregate("turns", F.lit("start"), lambda state, turn: F.coalesce(
        F.try_element_at(moves, F.concat(state, F.lit(" "), turn["role"])), F.lit("wrong")))
    return chats.select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"),
                        state.isin(*template.last).alias("valid"))


def read_chats(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """``format_chats`` undone: adds ``formatted`` (the text), ``turns`` and ``learned``.

    ``turns`` (``role``, ``text``) is parsed from the joined text alone;
    ``learned`` is all text with the loss flag, unescaped.
    """
    def parsed(turn: Column) -> Column:
        def inside(marks: Turn) -> Column:
            return F.substring(turn, F.lit(len(marks.open) + 1),
                               F.char_length(turn) - len(marks.open) - len(marks.close))
        named = F.split(inside(template.other), re.escape(template.other_role), 2)
        out = F.struct(template.unescape(named[0]).alias("role"), template.unescape(named[1]).alias("text"))
        for role, marks in template.turns.items():
            out = F.when(turn.startswith(marks.open), F.struct(
                F.lit(role).alias("role"), template.unescape(inside(marks)).alias("text"))).otherwise(out)
        return out
    return (formatted.withColumn("formatted", F.array_join("segments.text", ""))
            .withColumn("turns", F.transform(F.regexp_extract_all("formatted", F.lit(template.turn_pattern), F.lit(0)), parsed))
            .withColumn("learned", F.array_join(F.transform(
                F.filter("segments", lambda s: s["learn"]), lambda s: template.unescape(s["text"])), "")))


def chat_digests(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Lengths and digests of every conversation, as read back from its training text."""
    back = read_chats(format_chats(turns, template), template)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
