"""Conversations from messages that quote each other.

Lines that start with ``>`` quote another message, and each further ``>`` goes one
level deeper. A reply's first-level quote is the text its parent wrote, its
second-level quote is what the parent quoted, and so on up the conversation.
Normalised passages of every level are hashed, the hashes are joined to the messages that wrote them, and following the links
upward gives each message's conversation and its depth in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.session import materialize

QUOTE = r"^[ \t]*(?:>[ \t]?)+"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), r"[^>]", ""))


def passages(text: Column) -> Column:
    """The lines of each quote level in ``text``, without quote marks, by level (0: written by its author)."""
    lines = F.split(text, r"\r?\n")
    levels = F.array_distinct(F.concat(F.array(F.lit(0)), F.transform(lines, _level)))
    return F.map_from_arrays(levels, F.transform(levels, lambda level: F.array_join(F.transform(
        F.filter(lines, lambda line: _level(line) == level),
        lambda line: F.regexp_replace(line, QUOTE, "")), "\n")))


def normalised(text: Column) -> Column:
    """Lower case, with every run of white space as one space: quoting rewraps lines."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _longest_line(text: Column) -> Column:
    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(
        F.length(line).alias("n"), normalised(line).alias("line")))
    return F.array_max(lines)["line"]


def _hash(strength: int, *parts: Column) -> Column:
    """A key for passages, by how much it says: 3 text and what it quotes, 2 text, 1 a single line."""
    told = F.length(F.concat(*parts)) > 0
    return F.when(told, F.struct(F.lit(strength).alias("strength"), F.unhex(F.sha2(
        F.concat_ws("\x00", *parts), 256)).alias("hash")))


def link_replies(messages: DataFrame, key: str = "message_id", text: str = "text",
                 within: str | None = None) -> DataFrame:
    """One row per message: key, ``parent_id``, ``conversation_id``, ``depth`` and ``body`` without quotes.

    Keys are integers that rise with time; a parent always has a smaller key than
    its reply. The parent is the first message that wrote what the reply quotes: the
    same text and the same quote in it, or else the same text, or else the longest
    quoted line. If no message wrote the first-level quote, because the parent is
    missing, ``parent_id`` is the nearest ancestor whose text is quoted at a deeper
    level, and ``depth`` counts the missing messages between. With ``within``, only messages equal in that column (a mailing
    list, say) are linked. ``conversation_id`` is the key of the conversation's first message;
    ordering by it, ``depth`` and key reads each conversation in reply order.

    A message that quotes nothing known starts a conversation. Null texts count as
    empty. Messages without a key belong to no conversation. Rows that repeat a key
    each give a row, with the parent of the one with the strongest link. An empty
    table gives an empty result; other columns are ignored.
    """
    area = F.col(within).cast("string") if within else F.lit("")
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    parsed = materialize(messages.select(
        F.col(key).cast("long").alias("id"), area.alias("area"), passages(whole).alias("said")))

    def at(level: Column | int) -> Column:
        return F.coalesce(F.try_element_at("said", F.lit(level) if isinstance(level, int) else level), F.lit(""))

    lines = F.array_distinct(F.transform(F.split(at(0), "\n"), normalised))
    written = F.concat(
        F.array(_hash(3, normalised(at(0)), normalised(at(1))), _hash(2, normalised(at(0)))),
        F.transform(lines, lambda line: _hash(1, line)))
    # A blank parent has no text of its own at its level, only what it quoted at the next one.
    levels = F.map_keys("said")
    levels = F.filter(F.array_distinct(F.concat(levels, F.transform(levels, lambda n: n - 1))), lambda n: n > 0)
    text_at = normalised(at(F.col("level")))
    quoted = F.array(_hash(3, text_at, normalised(at(F.col("level") + 1))), _hash(2, text_at),
                     _hash(1, _longest_line(at(F.col("level")))))
    # One row per passage, summed up before it moves, however many messages share it.
    owners = (parsed.where("id is not null").select("id", "area", F.explode(written).alias("passage"))
              .where("passage is not null").groupBy("area", "passage").agg(F.min("id").alias("owner")))
    asked = (parsed.where("id is not null").select("id", "area", "said", F.explode(levels).alias("level"))
             .select("id", "area", "level", F.explode(quoted).alias("passage")).where("passage is not null"))
    # The nearest level that finds a message counts, and in it the strongest link.
    parents = (asked.join(owners, ["area", "passage"]).where("owner < id").groupBy("id")
               .agg(F.max(F.struct((-F.col("level")).alias("nearness"), "passage.strength",
                                   (-F.col("owner")).alias("age"))).alias("link"))
               .select("id", (-F.col("link.age")).alias("parent_id"), (-F.col("link.nearness")).alias("steps")))

    # Links that end below a first message are replaced by links twice as long until none is left.
    ids = parsed.where("id is not null").select("id").distinct()
    state = materialize(ids.join(parents, "id", "left").select(
        "id", "parent_id", F.coalesce("parent_id", "id").alias("up"),
        F.coalesce("steps", F.lit(0)).alias("depth"), F.col("parent_id").isNull().alias("settled")))
    while not state.where("not settled").isEmpty():
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"),
                             F.col("depth").alias("more"), F.col("settled").alias("ends"))
        longer = state.where("not settled").join(above, "up").select(
            "id", "parent_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("ends").alias("settled"))
        state = materialize(state.where("settled").unionByName(longer))
    return parsed.join(state, "id", "left").select(
        F.col("id").alias(key), "parent_id", F.col("up").alias("conversation_id"), "depth",
        F.trim(at(0)).alias("body"))
