"""Counts, rankings, distance statistics and the distance histogram over published routes.

All are single-pass aggregates with map-side partial aggregation; rankings use
``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k followed
by a merge of k rows per partition, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroute.functions.text import cut_label, padded_label
from skyroute.operators.median import exact_median

HISTOGRAM_BINS = 50


def _df_spark(df: DataFrame):
    return df.sparkSession


# ---------------------------------------------------------------- counts

def row_count(df: DataFrame, alias: str = "routes") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def route_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-null value of ``key``: columns ``key`` (the value) and ``routes``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.count(F.lit(1)).alias("routes"))
    )


def route_counts_by_key(df: DataFrame, keys=("airline", "source_country", "source_airport_name")) -> DataFrame:
    """Rows per value for several dimensions at once: ``dimension``, ``key``, ``routes``.

    The dimensions are stacked into one column and counted in a single
    aggregate, so the input is read once.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("dimension"), F.col(k).cast("string").alias("key")) for k in keys
    ])).alias("__d")).select("__d.dimension", "__d.key")
    return (
        stacked.where(F.col("key").isNotNull())
        .groupBy("dimension", "key")
        .agg(F.count(F.lit(1)).alias("routes"))
    )


def changed_route_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Values of each dimension whose route counts differ between two builds (0 where absent)."""
    both = route_counts_by_key(before).withColumn("now", F.lit(False)).unionByName(
        route_counts_by_key(after).withColumn("now", F.lit(True)))
    return both.groupBy("dimension", "key").agg(
        F.sum(F.when(F.col("now"), 0).otherwise(F.col("routes"))).alias("default_routes"),
        F.sum(F.when(F.col("now"), F.col("routes")).otherwise(0)).alias("literal_routes"),
    ).where(F.col("default_routes") != F.col("literal_routes"))


def top_by_key(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` values of ``key`` with the most rows: ``rank``, ``key``, ``routes``.

    Ties are broken by the key, ascending by code point.
    """
    top = route_counts(df, key).orderBy(F.desc("routes"), F.asc("key")).limit(k)
    order = Window.orderBy(F.desc("routes"), F.asc("key"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "key", "routes")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct airlines, source airports, destination airports and source countries."""
    return df.agg(
        F.count_distinct("airline").alias("airlines"),
        F.count_distinct("source_airport_id").alias("source_airports"),
        F.count_distinct("dest_airport_id").alias("dest_airports"),
        F.count_distinct("source_country").alias("source_countries"),
    )


def direct_flight_share(df: DataFrame) -> DataFrame:
    """Routes, routes with zero stops, and their percentage."""
    return df.agg(
        F.count(F.lit(1)).alias("routes"),
        F.count_if(F.col("stops") == 0).alias("direct_routes"),
    ).select(
        "routes", "direct_routes",
        F.try_divide(F.col("direct_routes") * 100.0, F.col("routes")).alias("direct_pct"),
    )


def short_haul_share(distances: DataFrame, limit_km: float = 1500.0) -> DataFrame:
    """Routes shorter than ``limit_km``, all routes, and the percentage."""
    return distances.agg(
        F.count_if(F.col("distance_km") < limit_km).alias("routes"),
        F.count(F.lit(1)).alias("total"),
    ).select(
        "routes", "total",
        F.try_divide(F.col("routes") * 100.0, F.col("total")).alias("pct"),
    )


# ---------------------------------------------------------------- distances

def distance_stats(distances: DataFrame) -> DataFrame:
    """Mean, exact median, min, max and total of ``distance_km``; no row unless the total is positive."""
    basic = distances.agg(
        F.avg("distance_km").alias("mean_km"),
        F.min("distance_km").alias("min_km"),
        F.max("distance_km").alias("max_km"),
        F.sum("distance_km").alias("total_km"),
    )
    median = exact_median(distances, "distance_km", alias="median_km")
    return (
        basic.crossJoin(median)
        .where(F.col("total_km") > 0)
        .select("mean_km", "median_km", "min_km", "max_km", "total_km")
    )


def positive_distance_center(distances: DataFrame) -> DataFrame:
    """Count, mean and exact median of the positive distances; no row when none is positive."""
    positive = distances.where(F.col("distance_km") > 0)
    basic = positive.agg(F.count(F.lit(1)).alias("routes"), F.avg("distance_km").alias("mean_km"))
    median = exact_median(positive, "distance_km", alias="median_km")
    return basic.crossJoin(median).where(F.col("routes") > 0).select("routes", "mean_km", "median_km")


def distance_histogram(distances: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins from the smallest to the largest positive distance.

    A value v falls in the bin with ``lower_km <= v < upper_km``; the last bin
    also holds the maximum. Empty bins are kept; when every value is equal the
    range widens by 0.5 each way. No rows when no distance is positive.
    """
    positive = distances.select(F.col("distance_km").alias("v")).where(F.col("v") > 0)
    raw_bounds = positive.agg(F.min("v").alias("mn"), F.max("v").alias("mx"),
                              F.count(F.lit(1)).alias("n"))
    bounds = raw_bounds.where(F.col("n") > 0).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).select("lo", "hi", ((F.col("hi") - F.col("lo")) / bins).alias("w"))

    # The bin guess from division is corrected against the bin's own edges,
    # so membership follows lower_km <= v < upper_km exactly.
    guess = F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int")

    def lower_of(b):
        return F.col("lo") + b * F.col("w")

    fixed = (
        F.when(F.col("v") < lower_of(F.col("__b")), F.col("__b") - 1)
        .when(F.col("v") >= lower_of(F.col("__b") + 1), F.col("__b") + 1)
        .otherwise(F.col("__b"))
    )
    binned = (
        positive.crossJoin(F.broadcast(bounds))
        .withColumn("__b", F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1)))
        .withColumn("__b", F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))
    )
    counts = binned.groupBy(F.col("__b").alias("bin")).agg(F.count(F.lit(1)).alias("routes"))
    frame = _df_spark(distances).range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        frame.crossJoin(F.broadcast(bounds))
        .join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.col("lo") + F.col("bin") * F.col("w")).alias("lower_km"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper_km"),
            F.coalesce(F.col("routes"), F.lit(0)).cast("long").alias("routes"),
        )
    )


# ---------------------------------------------------------------- labels

def ranking_labels(rankings: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """Rows of several rankings tagged by name, with the key cut to a width.

    ``rankings`` maps a ranking name to ``(top_by_key result, width)``.
    """
    parts = [
        df.select(F.lit(name).alias("ranking"), "rank",
                  cut_label("key", width).alias("label"), "routes")
        for name, (df, width) in rankings.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summary_top5(airlines: DataFrame, countries: DataFrame, width: int = 40) -> DataFrame:
    """The first five of two rankings with labels cut and padded to ``width`` characters."""
    def part(name, df):
        return df.where(F.col("rank") <= 5).select(
            F.lit(name).alias("list"), "rank", padded_label("key", width).alias("label"), "routes"
        )
    return part("airlines", airlines).unionByName(part("countries", countries))
