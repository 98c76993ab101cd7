"""Conversations rebuilt from messages that quote each other.

Quoted lines start with one ``>`` per level.  Each line, and all lines of a level
together, are matched, without their marks and with white space and case evened
out, to the first and the latest earlier message of the same mailbox that wrote
them itself.  Of these, a message answers the one that wrote most of what it quotes
at the shallowest level, and the latest of several.  Following the answers gives
each message its conversation and its place there; quotes are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.llm.prefix_sums import with_running_sum

QUOTE_MARKS = r"^[ \t]*((?:>[ \t]*)*)"
# Turns of one level that are numbered together by one task.
NUMBERED_TURNS = 10_000


def quote_level(line: Column) -> Column:
    """How many quote marks a line starts with."""
    marks = F.regexp_extract(line, QUOTE_MARKS, 1)
    return F.length(F.regexp_replace(marks, "[^>]", ""))


def without_quotes(text: Column) -> Column:
    """The lines that are not quoted, without blank lines around them; NULL for NULL."""
    own = F.filter(F.split(text, "\r?\n"), lambda line: quote_level(line) == 0)
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def _lines(messages: DataFrame) -> DataFrame:
    """The lines of each message and, as ``whole``, all lines of each level together."""

    def parsed(line: Column) -> Column:
        content = F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, QUOTE_MARKS, ""), r"\s+", " ")))
        return F.struct(quote_level(line).alias("level"), content.alias("content"))

    def together(level: Column) -> Column:
        contents = F.filter("lines", lambda line: line["level"] == level)["content"]
        return F.struct(level.alias("level"), F.xxhash64(contents).alias("hash"), F.lit(0).alias("chars"), F.lit(True).alias("whole"))

    def alone(line: Column) -> Column:
        content = line["content"]
        return F.struct(line["level"].alias("level"), F.xxhash64(content).alias("hash"), F.length(content).alias("chars"), F.lit(False).alias("whole"))

    return (
        messages.where("mailbox IS NOT NULL AND text IS NOT NULL")
        .select("mailbox", "message", F.transform(F.split("text", "\r?\n"), parsed).alias("lines"))
        .select("mailbox", "message", F.filter("lines", lambda line: line["content"] != "").alias("lines"))
        .select("mailbox", "message", F.inline(F.concat(F.transform("lines", alone), F.transform(F.array_distinct("lines.level"), together))))
    )


def _earlier_writers(lines: DataFrame) -> DataFrame:
    """``writer``: the first and the latest earlier message that wrote a quoted line."""
    key = ["mailbox", "hash", "part"]
    part = F.floor(F.coalesce("message.turn", F.lit(-1)) / NUMBERED_TURNS)
    rows = lines.withColumns({"part": part, "own": F.when(F.col("level") == 0, F.col("message"))}).repartition(*key)
    # A message's quotes come before its own lines, so it never answers itself.
    inside = Window.partitionBy(*key).orderBy("message", F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("mailbox", "hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*key).agg(F.min("own").alias("first"), F.max("own").alias("last"))
    known = parts.select(*key, F.min("first").over(before).alias("_first"), F.max("last").over(before).alias("_last"))
    return (
        rows.withColumns({"first": F.min("own").over(inside), "last": F.max("own").over(inside)})
        .where("level > 0")
        .join(known.where("_last IS NOT NULL").checkpoint(), key, "left")
        .select("mailbox", "message", "level", F.explode(F.array(F.coalesce("_first", "first"), F.coalesce("last", "_last"))).alias("writer"), "whole")
        .where("writer IS NOT NULL")
        .groupBy("mailbox", "message", "level", "writer")
        .agg(F.max("whole").alias("whole"))
    )


def answered_messages(messages: DataFrame) -> DataFrame:
    """``mailbox``, ``message`` and ``parent`` of the messages that quote an earlier one."""
    lines = _lines(messages).checkpoint()
    single = lines.where("NOT whole")
    written = single.where("level = 0").select("mailbox", F.col("message").alias("writer"), "hash").distinct()
    quoted = single.where("level > 0").select("mailbox", "message", "level", "hash", "chars")
    shared = (
        _earlier_writers(lines)
        .join(written, ["mailbox", "writer"])
        .join(quoted, ["mailbox", "message", "level", "hash"])
        .groupBy("mailbox", "message", "level", "writer", "whole")
        .agg(F.sum("chars").alias("chars"))
    )
    best = F.max_by("writer", F.struct(-F.col("level"), "chars", "whole", "writer"))
    return shared.groupBy("mailbox", "message").agg(best.alias("parent"))


def reply_conversations(messages: DataFrame) -> DataFrame:
    """One row per row of ``messages`` (``conv_id`` names the mailbox, ``turn`` the
    order of sending, ``role``, ``text``): these columns with the quotes taken out of
    ``text``, ``parent_turn``, ``first_turn`` of its conversation, ``reply_level``
    below it and ``position`` in it, from 0, answers after what they answer.

    A message that quotes nothing known starts a conversation.  Rows with a NULL
    ``conv_id`` or ``text`` quote nothing; a NULL ``turn`` sorts first.  Repeated rows
    are the same message and get a position each.
    """
    keyed = messages.select(
        "conv_id", "turn", "role", "text", F.col("conv_id").alias("mailbox"),
        F.struct(F.col("turn").alias("turn"), F.xxhash64("role", "text").alias("hash")).alias("message"),
    )
    answers = answered_messages(keyed).checkpoint()
    # Each round doubles how far up a message sees.
    tops = answers.select("mailbox", "message", F.col("parent").alias("top"), F.lit(1).alias("level"))
    while True:
        tops = tops.checkpoint()
        above = tops.select(
            F.col("mailbox").alias("_mailbox"), F.col("message").alias("_message"),
            F.col("top").alias("_top"), F.col("level").alias("_level"),
        )
        climbed = tops.join(above, (F.col("mailbox") == F.col("_mailbox")) & (F.col("top") == F.col("_message")), "left")
        if climbed.where("_top IS NOT NULL").isEmpty():
            break
        tops = climbed.select(
            "mailbox", "message", F.coalesce("_top", "top").alias("top"),
            (F.col("level") + F.coalesce("_level", F.lit(0))).alias("level"),
        )
    places = tops.join(answers, ["mailbox", "message"]).checkpoint()
    placed = keyed.join(places, ["mailbox", "message"], "left").select(
        "conv_id", "turn", "role", without_quotes(F.col("text")).alias("text"), "message",
        F.col("parent.turn").alias("parent_turn"),
        F.coalesce("top", "message").alias("_top"),
        F.coalesce("level", F.lit(0)).alias("reply_level"),
    )
    grouped = placed.withColumns(
        {
            "_conversation": F.struct("conv_id", "_top"),
            "_part": F.struct("reply_level", F.floor(F.coalesce("turn", F.lit(-1)) / NUMBERED_TURNS).alias("turns")),
            "_order": F.struct("message", F.monotonically_increasing_id().alias("row")),
        }
    )
    return with_running_sum(grouped, "_conversation", "_part", "_order", F.lit(1), "position").select(
        "conv_id", F.col("_top.turn").alias("first_turn"), (F.col("position") - 1).alias("position"), "reply_level",
        "turn", "parent_turn", "role", "text",
    )
