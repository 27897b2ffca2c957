"""Shards of nearly equal bytes that keep equal texts together.

Equal texts form a group that is never split. Groups larger than a small share of a
shard stand for themselves; the many smaller ones are first dealt by hash to bundles
of about that size. At most ``2 * shards * GRAINS`` sizes are left, however large the
corpus, and Karmarkar-Karp differencing deals those to shards: of all partial
partitions it takes the two with the largest spread between their fullest and
emptiest shard, and joins them in opposite order.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroute.session import materialize

SHARDS = 24
GRAINS = 1_000          # bundles a shard; a bundle is the unit that balance can't go below
ROW_BYTES = 8           # what a row takes beside its text
CHUNK_ROWS = 1_000_000


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard, from 0, of each item, so that the shards' sums are nearly equal."""
    # A partial partition lists its used shards, fullest first, as (sum, tree of items).
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    for step in range(len(sizes), 2 * len(sizes) - 1):
        fuller, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2][::-1]
        free = shards - len(other)
        met = [(a + b, (x, y)) for (a, x), (b, y) in zip(fuller[free:], other)]
        joined = sorted(fuller[:free] + met + other[len(met):], key=lambda s: s[0], reverse=True)
        emptiest = joined[-1][0] if len(joined) == shards else 0
        heapq.heappush(heap, (emptiest - joined[0][0], step, joined))
    place = [0] * len(sizes)
    for shard, (_, tree) in enumerate(heap[0][2] if heap else []):
        todo = [tree]
        while todo:
            node = todo.pop()
            if isinstance(node, tuple):
                todo.extend(node)
            else:
                place[node] = shard
    return place


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``, counting each shard's rows from 0 without gaps.

    Rows are numbered within chunks of a shard, and each chunk starts where the
    chunks before it end, so that no task sorts a whole shard.
    """
    chunk = F.pmod(F.xxhash64("k", "digest"), F.lit(rows.count() // CHUNK_ROWS * 4 + 16))
    rows = rows.withColumn("chunk", chunk)
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("rows")).select(
        "shard", "chunk", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("k", "digest")) - 1
    return rows.withColumn("within", within).join(starts, ["shard", "chunk"]).withColumn(
        "slot", F.col("start") + F.col("within"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text",
                    grains: int = GRAINS) -> DataFrame:
    """One row per row of ``docs``: key, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 8. Rows with equal texts share a shard, a
    null text counts as an empty one, and rows that repeat each take a slot. Shards are
    nearly equal in size; only a group larger than a fair shard makes its own one larger.
    Null keys are allowed, other columns are ignored, an empty table gives an empty
    result, and reruns agree.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = materialize(docs.select(F.col(key).alias("k"), (F.octet_length(content) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                                   F.crc32(content.cast("binary")).alias("text_crc32"),
                                   F.sha2(content, 256).alias("digest")))
    bundles = shards * grains
    grain = (rows.agg(F.sum("size")).first()[0] or 0) // bundles + 1
    bundle = F.pmod(F.xxhash64("digest"), F.lit(bundles)).cast("string")
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    items = groups.groupBy(F.when(F.col("size") >= grain, F.col("digest")).otherwise(bundle).alias("item")).agg(
        F.sum("size").alias("size")).collect()  # at most one a bundle, and one for each whole grain
    items.sort(key=lambda r: (-r["size"], r["item"]))
    placed = [(r["item"], s) for r, s in zip(items, difference([r["size"] for r in items], shards))]
    places = F.broadcast(docs.sparkSession.createDataFrame(placed, "item string, place int"))
    own, shared = places.toDF("digest", "own"), places.toDF("bundle", "shared")
    dealt = rows.join(F.broadcast(own), "digest", "left").withColumn("bundle", bundle).join(
        F.broadcast(shared), "bundle", "left").withColumn("shard", F.coalesce("own", "shared"))
    return _numbered(dealt).select(F.col("k").alias(key), "size", "text_crc32", "shard", "slot")
