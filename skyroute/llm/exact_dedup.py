"""Exact duplicates through recipes of content-defined chunks.

A text is cut where its content says so (at the first line or sentence end after
a minimum length, or after 8,192 characters without one), so equal passages give
equal chunks. A text's recipe is the ordered list of its chunks' identifiers.
Identifiers are short hashes that are verified first: chunk texts are de-duplicated, map-side before they move, and an
identifier that stands for two different texts makes all identifiers longer.
After that equal recipes mean equal texts, and only recipes are compared: a long
document never moves as a whole, and a passage shared by many moves once a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.session import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CHUNK = r"(?s).{1024,8192}?(?:\n|[.!?] |\z)|.{1,8192}"


def normalised(text: Column) -> Column:
    """``text`` with A-Z lower-cased and nothing else changed; null becomes empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, UPPER.lower())


def chunks(text: Column, pattern: str = CHUNK) -> Column:
    """The text's consecutive content-defined chunks; together they are the whole text."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _identifiers() -> list:
    """Identifier functions, from short to long."""
    return [lambda c: F.xxhash64(c), lambda c: F.sha2(c, 256)]


def verified_identifier(texts: DataFrame, candidates=None, pattern: str = CHUNK):
    """The first identifier function under which no two different chunks of ``texts.t`` are equal."""
    pieces = texts.select(F.explode(chunks(F.col("t"), pattern)).alias("chunk"))
    for identify in candidates or _identifiers():
        shared = (pieces.select(identify(F.col("chunk")).alias("id"), "chunk")
                  .groupBy("id").agg(F.count_distinct("chunk").alias("texts")).where("texts > 1"))
        if shared.isEmpty():
            return identify
    raise ValueError("different chunks share an identifier under every identifier function")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     candidates=None, pattern: str = CHUNK) -> DataFrame:
    """One row per row of ``docs``: key, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; a null text equals an
    empty one. Of equal texts the row with the largest key stays (``keep_id``); a
    null key stays only where no row of the group has a key, and rows that repeat the
    kept key are all marked kept. An empty table gives an empty result; other
    columns are ignored. ``candidates`` replaces the identifier functions tried.
    """
    texts = docs.select(F.col(key).alias("k"), normalised(F.col(text)).alias("t"))
    identify = verified_identifier(texts, candidates, pattern)
    recipes = materialize(texts.select(
        "k", F.sha2("t", 256).alias("text_sha256"),
        F.transform(chunks(F.col("t"), pattern), identify).alias("recipe")))
    groups = recipes.groupBy("recipe").agg(
        F.max("k").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # Joining on a hash beside the recipe makes both sides shuffle for the join,
    # which lets adaptive execution split the partition of a very large group.
    left = recipes.withColumn("h", F.xxhash64("recipe"))
    right = groups.select(F.xxhash64("recipe").alias("h"), "recipe", "keep_id", "group_size")
    return left.join(right, ["h", "recipe"]).select(
        F.col("k").alias(key), "keep_id", "group_size",
        F.col("k").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
