"""Approximate aggregates for very large route tables.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation, so a 5% error is a five-sigma event.
* Quantiles use ``percentile_approx``, whose merged sketches guarantee a rank
  error of at most ``n / accuracy``.
* Heavy hitters use ``approx_top_k``, whose mergeable sketch keeps a fixed number
  of counters whatever the number of keys; its error is at most 3.5 rows in as many
  rows as it has counters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_PROBES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_counts(merged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct airlines, source and destination airports and source countries."""
    return merged.agg(
        F.approx_count_distinct("airline", rsd).alias("airlines"),
        F.approx_count_distinct("source_airport_id", rsd).alias("source_airports"),
        F.approx_count_distinct("dest_airport_id", rsd).alias("dest_airports"),
        F.approx_count_distinct("source_country", rsd).alias("source_countries"),
    )


def approx_quantiles(df: DataFrame, column: str, probes: Sequence[float] = QUANTILE_PROBES,
                     accuracy: int = 10_000, alias: str = "km") -> DataFrame:
    """One row per probability ``p``: a value whose rank is within ``n / accuracy`` of ``p * n``."""
    arr = F.array(*[F.lit(float(p)) for p in probes])
    q = df.agg(F.percentile_approx(column, arr, accuracy).alias("q"))
    return q.select(F.explode(F.arrays_zip(arr.alias("p"), F.col("q").alias(alias))).alias("z")) \
        .select(F.col("z.p").alias("p"), F.col(f"z.{alias}").alias(alias))


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01, max_share: float = 0.005) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, none below ``max_share``, with estimates.

    The sketch tracks enough keys to keep every estimate within a tenth of the gap
    between the two shares; keys are reported from the midpoint on.
    """
    tracked = int(35.0 / (min_share - max_share))
    most = int(1.0 / max_share)
    found = df.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k({key}, {most}, {tracked})").alias("top"))
    total = df.agg(F.count(F.lit(1)).alias("total"))
    return (
        found.crossJoin(F.broadcast(total)).select("total", F.explode("top").alias("k"))
        .where(F.col("k.count") >= F.col("total") * F.lit((min_share + max_share) / 2.0))
        .select(F.col("k.item").alias(key), F.col("k.count").cast("long").alias("routes"))
    )
