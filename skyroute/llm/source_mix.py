"""Mixing sources to target weights with hash thresholds, without sorting documents.

Every document has a fixed 64-bit hash. A source gives all its documents a whole
number of times and, for what is left of its target, those whose hash lies below
a threshold. The threshold comes from histograms: words are summed by source and
hash bucket, the first bucket that would exceed the budget is the boundary
bucket, and only its documents are summed again over finer buckets. A smaller
budget always takes a subset of what a larger one takes, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroute.session import materialize

LEVEL_BITS = 16
LEVELS = 2
MAX_BROADCAST_SOURCES = 100_000
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2.0
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str):
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """Per source its ``target``: ``share`` of all words dealt out by weight, at most ``most`` x its size.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in
    code-point order, null last, take ``weights`` in turn. What a capped source
    can't take goes to the others by weight, until none is above its cap. With
    sources ordered by cap / weight, the first ones are capped and the others share
    the rest; the words per weight that this leaves are most at the right place to
    divide them, and running sums give them for every place.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    rows = sizes.select("source", "source_size",
                        F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double").alias("w"))
    by_cap = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (
        rows.withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("ratio", F.col("cap") / F.col("w"))
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share))
                              - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("w").over(onward))
        .withColumn("common", F.max("level").over(everything))
    )
    return levels.select("source", "source_size",
                         F.least("cap", F.col("common") * F.col("w")).alias("target"))


def _by_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``sources`` (stored, one row per source) has for their source."""
    few = sources.count() <= MAX_BROADCAST_SOURCES
    right = sources.withColumnRenamed("source", "s")
    return rows.join(F.broadcast(right) if few else right,
                     F.col("source").eqNullSafe(F.col("s"))).drop("s")


def _threshold(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source ``(source, budget, cut, used)``: rows with hash below ``cut`` hold ``used`` <= budget words.

    ``rows`` has ``source``, ``h`` and ``size``; ``budgets`` has ``source`` and
    ``budget``. Each level sums only the rows of the last level's boundary bucket,
    in 2^LEVEL_BITS buckets. Sources without rows are left out.
    """
    open_ = budgets.select("source", "budget", F.lit(0).cast("long").alias("cut"),
                           F.lit(0).cast("long").alias("used"))
    closed = None
    for level in range(LEVELS):
        width = 1 << (LEVEL_BITS * (LEVELS - 1 - level))
        end = F.col("cut") + (width << LEVEL_BITS)
        running = (
            _by_source(rows, open_).where((F.col("h") >= F.col("cut")) & (F.col("h") < end))
            .groupBy("source", "budget", "cut", "used", F.floor(F.col("h") / width).alias("bucket"))
            .agg(F.sum("size").alias("words"))
            .withColumn("upto", F.col("used") + F.sum("words").over(
                Window.partitionBy("source").orderBy("bucket"))))
        fits = F.col("upto") <= F.col("budget")
        state = materialize(running.groupBy("source", "budget", "cut", "used").agg(
            F.min(F.when(~fits, F.col("bucket") * width)).alias("edge"),
            F.max(F.when(fits, F.col("upto"))).alias("more"),
        ).select("source", "budget", F.coalesce("edge", end).cast("long").alias("cut"),
                 F.coalesce("more", "used").cast("long").alias("used"),
                 F.col("edge").isNotNull().alias("open")))
        done = state if level == LEVELS - 1 else state.where(~F.col("open"))
        closed = done if closed is None else closed.unionByName(done)
        open_ = state.where("open").drop("open")
    return closed.drop("open")


def _fits(limit: str):
    return (F.col("size") > 0) & (F.col("size") <= F.col(limit))


def _below(limit: str, cut: str):
    return _fits(limit) & (F.col("h") < F.coalesce(F.col(cut), F.lit(0)))


def mix_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source how often all its documents are taken, and the thresholds for one more copy.

    A source's documents are taken floor(target / size) times; the rest of the
    target goes to the documents below a hash threshold. What the boundary document
    leaves over is filled the same way from documents that still fit, so the words
    taken are below the target by less than the smallest document then left.
    Rows equal in the hashed columns share a hash and are taken alike.
    """
    whole = F.floor(F.try_divide("target", "source_size"))
    plan = materialize(targets.select(
        "*", F.coalesce(whole, F.lit(1)).cast("int").alias("base"),
    ).withColumn("first", F.when(F.col("source_size") > 0, F.col("target")
                                 - F.col("base") * F.col("source_size")).otherwise(F.lit(0.0))))
    rows = sized.select("source", "h", "size").where("size > 0")

    def add(plan: DataFrame, found: DataFrame, cut: str, left: str, limit: str) -> DataFrame:
        found = found.select(F.col("source").alias("s"), F.col("cut").alias(cut), "used")
        return materialize(plan.join(found, F.col("source").eqNullSafe(F.col("s")), "left")
                           .withColumn(left, F.col(limit) - F.coalesce("used", F.lit(0)))
                           .drop("s", "used"))

    fitting = _by_source(rows, plan).where(_fits("first")).select("source", "h", "size")
    found = _threshold(fitting, plan.select("source", F.col("first").alias("budget")))
    plan = add(plan, found, "cut_first", "second", "first")
    fitting = (_by_source(rows, plan).where(_fits("second") & ~_below("first", "cut_first"))
               .select("source", "h", "size"))
    found = _threshold(fitting, plan.select("source", F.col("second").alias("budget")))
    plan = add(plan, found, "cut_second", "left", "second")
    return plan


def take_words(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` (``source``, ``size``, ``h`` and more) with its source's sizes and ``copies`` taken."""
    extra = _below("first", "cut_first") | _below("second", "cut_second")
    return _by_source(sized, plan).withColumn("copies", F.col("base") + extra.cast("int"))


def document_hash(*columns: str):
    """The hash that thresholds are set on, over the columns that tell documents apart."""
    bits = LEVEL_BITS * LEVELS
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - bits)


def _sized(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    return docs.withColumns({"source": F.col(source), "size": word_count(text),
                             "h": document_hash(key, text)})


def _plan_for(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mix_plan(sized, source_targets(sizes, weights, share, most))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most: float = MOST, key: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """Per row: key, ``size``, ``source_size``, ``target`` of its source, ``copies`` and ``taken``.

    ``size`` counts words (null text: 0) and ``taken`` is ``size`` x ``copies``. A
    source without words has target 0 and its rows are taken once, adding no words.
    A null source is a source of its own. Rows equal in key and text are taken
    alike. An empty table gives an empty result; other columns are ignored.
    """
    kept = docs.select(F.col(key).alias("k"), F.col(source).alias("s"), F.col(text).alias("t"))
    sized = materialize(_sized(kept, "k", "t", "s").select("k", "source", "size", "h"))
    return take_words(sized, _plan_for(sized, weights, share, most)).select(
        F.col("k").alias(key), "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"))


def repeat_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                     most: float = MOST, key: str = "doc_id", text: str = "text",
                     source: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them (see ``mix_sources``), columns unchanged.

    Which documents are taken follows from each row and its source's thresholds, so texts aren't shuffled.
    """
    row = docs.select(F.struct(*docs.columns).alias("row"))
    sized = _sized(row, f"row.{key}", f"row.{text}", f"row.{source}")
    small = materialize(sized.select("source", "size", "h"))
    taken = take_words(sized, _plan_for(small, weights, share, most))
    return taken.where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
