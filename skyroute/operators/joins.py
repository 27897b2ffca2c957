"""Fact-to-dimension equi-joins that stay fast when the dimension grows or a key is hot.

Routes meet airports through their ids. While the airport side is small (its
row count is known from the cleaning gate, so the bound is proven rather than
guessed from plan statistics) it is broadcast and the route side is never
shuffled. Past that bound the join shuffles both sides; keys that hold a large
share of the fact rows (hub airports) are salted: their fact rows spread over
as many sub-keys as they hold such shares and their dimension rows are copied once per sub-key,
so no single task receives a hub's routes. The number of partitions grows with the fact
rows, so that a task's rows can be sorted in memory however many there are in all.

A second join would shuffle the facts with all that the first one added. ``busy_join``
spares most of them that: what is known of the busiest keys is broadcast, whatever the
size of the dimension, and only facts with other keys are shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skyroute.session import materialize

# Dimension sides up to this many rows are broadcast (about 150 bytes a row).
DEFAULT_MAX_BROADCAST_ROWS = 500_000
# A shuffled join gets more than the session's shuffle partitions where these would hold more fact rows each.
MAX_PARTITION_ROWS = 500_000


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                how: str = "inner", dim_rows: int | None = None,
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                hot_share: float | None = None, counted: DataFrame | None = None) -> DataFrame:
    """``fact`` joined to ``dim`` on ``fact_key = dim_key``; the dimension key column is dropped.

    ``dim_rows`` is the proven row count of ``dim``; when it is at most
    ``max_broadcast_rows`` the dimension is broadcast. Otherwise keys holding more
    than ``hot_share`` of the fact rows (default: a tenth of a shuffle partition's worth)
    are salted, over one sub-key for each such share they hold; they are counted right away. Where ``fact`` is costly,
    give in ``counted`` a cheaper table with the same keys, in which they are counted instead.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    key = "__lookup_key"
    dim_k = dim.withColumnRenamed(dim_key, key)
    if dim_rows is not None and dim_rows <= max_broadcast_rows:
        joined = fact.join(F.broadcast(dim_k), fact[fact_key] == dim_k[key], how)
        return joined.drop(key)
    if fact.isStreaming:
        # A stream cannot be pre-aggregated to find hot keys; each micro-batch
        # is joined to the static side as it is.
        return fact.join(dim_k, fact[fact_key] == dim_k[key], how).drop(key)
    return _salted_join(fact, dim_k, fact_key, key, how, hot_share, fact if counted is None else counted)


def busiest_keys(fact: DataFrame, fact_key: str, most: int) -> tuple[DataFrame, int]:
    """The keys with the most fact rows, as ``__busy_key``, and how many rows all other keys have.

    At most ``most`` keys are taken: all that have as many rows as the least busy of them, or none.
    """
    counts = materialize(fact.where(F.col(fact_key).isNotNull()).groupBy(F.col(fact_key).alias("__busy_key")).agg(
        F.count(F.lit(1)).alias("__rows")))
    # Few numbers of rows differ: n of them need more than n * n / 2 facts.
    sizes = counts.groupBy("__rows").agg(F.count(F.lit(1)).alias("keys")).orderBy(F.desc("__rows")).collect()
    taken, least, others = 0, None, 0
    for size in sizes:
        taken += size["keys"]
        if taken <= most:
            least = size["__rows"]
        else:
            others += size["keys"] * size["__rows"]
    busy = counts.where(F.lit(False) if least is None else F.col("__rows") >= least)
    return busy.select("__busy_key"), others


def busy_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, counted: DataFrame,
              max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, widen=lambda fact: fact) -> DataFrame | None:
    """The inner join of ``widen(fact)`` with a large ``dim``, whose rows for the busiest keys are broadcast.

    ``widen`` adds columns to the facts by joins of its own; only facts of other keys are
    shuffled with them. Keys are counted in ``counted``. The result is None where
    not even the busiest keys have few enough rows in ``dim``.
    """
    keys, others = busiest_keys(counted, fact_key, max_broadcast_rows)
    busy = F.broadcast(keys)
    near = materialize(dim.join(busy, dim[dim_key] == busy["__busy_key"], "left_semi"))
    if not 0 < near.count() <= max_broadcast_rows:
        return None
    # Known before the facts are widened, so that each part is read and shuffled by itself.
    marked = fact.join(busy, fact[fact_key] == busy["__busy_key"], "left").withColumn(
        "__busy", F.col("__busy_key").isNotNull()).drop("__busy_key")
    wide = widen(marked)
    key = "__lookup_key"
    near, far = near.withColumnRenamed(dim_key, key), dim.withColumnRenamed(dim_key, key)
    frequent, rare = wide.where("__busy"), wide.where("not __busy")
    needed = -(-others // MAX_PARTITION_ROWS)
    if needed > int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rare, far = rare.repartition(needed, fact_key), far.repartition(needed, key)
    return frequent.join(F.broadcast(near), frequent[fact_key] == near[key]).unionByName(
        rare.join(far, rare[fact_key] == far[key])).drop(key, "__busy")


def hot_keys(fact: DataFrame, fact_key: str, share: float) -> DataFrame:
    """Keys holding more than ``share`` of the fact rows, and how many times that share they hold.

    At most ``1 / share`` keys qualify, so the result is small by construction;
    the counts are combined map-side before the shuffle.
    """
    counts = fact.groupBy(fact_key).agg(F.count(F.lit(1)).alias("__rows"))
    total = counts.agg(F.sum("__rows").alias("__total"))  # from the same shuffle, so the facts are read once
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("__rows") > F.col("__total") * F.lit(share))
        .select(F.col(fact_key).alias("__hot_key"),
                F.ceil(F.col("__rows") / (F.col("__total") * F.lit(share))).cast("int").alias("__salts"))
    )


def _salted_join(fact: DataFrame, dim_k: DataFrame, fact_key: str, key: str, how: str,
                 hot_share: float | None, counted: DataFrame) -> DataFrame:
    spark = fact.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Counted once for both sides; no more than 1 / hot_share keys come back.
    seen = Observation(f"join_keys_{uuid.uuid4().hex}")
    found = hot_keys(counted.observe(seen, F.count(F.lit(1)).alias("rows")), fact_key, hot_share or 0.1 / partitions)
    hot = F.broadcast(spark.createDataFrame(found.collect(), found.schema))
    needed = -(-seen.get["rows"] // MAX_PARTITION_ROWS)
    # A row's salt comes from a hash of the row itself, so a retried task
    # places every row exactly where the first attempt did. Rows without a key match nothing and go anywhere.
    salts = F.when(F.col(fact_key).isNull(), F.lit(max(partitions, needed))).otherwise(F.col("__salts"))
    fact_s = (
        fact.join(hot, fact[fact_key] == hot["__hot_key"], "left")
        .withColumn("__salt", F.coalesce(F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), salts), F.lit(0)).cast("int"))
        .drop("__hot_key", "__salts")
    )
    dim_s = (
        dim_k.join(hot, dim_k[key] == hot["__hot_key"], "left")
        .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.coalesce("__salts", F.lit(1)) - 1)))
        .drop("__hot_key", "__salts")
    )
    if needed > partitions:
        fact_s, dim_s = fact_s.repartition(needed, fact_key, "__salt"), dim_s.repartition(needed, key, "__salt")
    cond = (fact_s[fact_key] == dim_s[key]) & (fact_s["__salt"] == dim_s["__salt"])
    return fact_s.join(dim_s, cond, how).drop(key, "__salt")
