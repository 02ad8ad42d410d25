"""Formatting conversations from a declarative template, with a loss flag for each piece of text.

The template names the markers around a turn, the roles whose words are learnt
and the role that may follow each role. Everything is made of DataFrame
functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening role says text closing``; all three markers begin with ``guard``."""

    guard: str = "<|"
    opening: str = "<|turn|>"
    says: str = "<|says|>"
    closing: str = "<|done|>"
    learnt: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)

    def escape(self, text: Column) -> Column:
        r"""Text in which ``guard`` cannot occur: a backslash goes between its characters, others are doubled."""
        doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.replace(doubled, F.lit(self.guard), F.lit(self._split_guard))

    def unescape(self, text: Column) -> Column:
        """The text that ``escape`` was given."""
        whole = F.replace(text, F.lit(self._split_guard), F.lit(self.guard))
        return F.replace(whole, F.lit("\\\\"), F.lit("\\"))

    @property
    def _split_guard(self) -> str:
        return self.guard[0] + "\\" + self.guard[1:]


TEMPLATE = ChatTemplate()


def format_chats(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """``(conv_id, segments, well_ordered)`` for each conversation of ``(conv_id, turn, role, text)``.

    ``segments`` is an array of ``(text, loss)``; joined, the texts are the
    formatted conversation. Only words of learnt roles have ``loss``. A state
    machine walks over the roles: ``well_ordered`` says whether each may follow
    the one before and the last one may end a conversation. Others are formatted
    all the same. Turns are ordered by number, then role and text, so repeated
    rows stay next to each other. A null role or text counts as empty, a null
    turn comes first, and rows without ``conv_id`` are one conversation.
    """
    def text_of(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    rows = turns.select("conv_id", F.struct("turn", text_of("role").alias("role"), text_of("text").alias("text")).alias("said"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    never = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.opening), template.escape(t.role), F.lit(template.says)), never),
        segment(template.escape(t.text), t.role.isin(*template.learnt)),
        segment(F.lit(template.closing), never))))
    steps = [F.lit(f"{state}\n{role}") for state, roles in template.follows.items() for role in roles]
    state = F.aggregate("turns", F.lit(START), lambda at, t: F.when(
        F.array_contains(F.array(*steps), F.concat(at, F.lit("\n"), t.role)), t.role).otherwise("stuck"))
    return chats.select("conv_id", segments.alias("segments"), state.isin(*template.last).alias("well_ordered"))


def read_chats(formatted: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Add to ``format_chats`` what its output says: ``formatted``, ``turns`` of ``(role, text)`` and ``learnt``."""
    text = F.array_join(F.transform("segments", lambda s: s.text), "")
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: template.unescape(s.text)), "")
    whole = formatted.withColumns({"formatted": text, "learnt": learnt})

    def between(value: Column, marker: str) -> Column:
        return F.split(value, "\\Q" + marker + "\\E", -1)

    parts = F.filter(between(F.col("formatted"), template.closing), lambda p: p != "")
    turns = F.transform(parts, lambda p: between(F.substring(p, len(template.opening) + 1, 1 << 30), template.says))
    return whole.withColumn("turns", F.transform(turns, lambda t: F.struct(
        template.unescape(t[0]).alias("role"), template.unescape(t[1]).alias("text"))))


def chat_digests(turns: DataFrame, template: ChatTemplate = TEMPLATE) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the formatted text and its loss flags."""
    read = read_chats(format_chats(turns, template), template)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "well_ordered")
