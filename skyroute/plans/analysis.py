"""The report over the published table: one-row summary, chart panels, printed figures.

Both read the published table once: the few columns they need are projected
and checkpointed, and every statistic is computed from that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.functions.text import cut_label, one_decimal, thousands
from skyroute.operators import aggregates as agg
from skyroute.operators.enrich import with_distance
from skyroute.operators.median import exact_median
from skyroute.operators.quality import QualityGateError
from skyroute.session import materialize

SUMMARY_COLUMNS = [
    "total_routes", "airlines", "source_airports", "dest_airports", "source_countries",
    "direct_routes", "direct_pct", "mean_km", "median_km", "min_km", "max_km",
]


def _require_rows(published: DataFrame) -> None:
    if published.isEmpty():
        raise QualityGateError("the published route table has no rows")


def network_summary(published: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """One row: counts, direct share and distance statistics of the published routes.

    The four distance statistics are null unless the distances sum to more than 0.
    With ``groups``, one row for each of their values that has routes.
    """
    if not groups:
        _require_rows(published)
    narrow = materialize(with_distance(published).select(
        *groups, "airline", "source_airport_id", "dest_airport_id", "source_country", "stops", "distance_km"))
    basic = narrow.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("total_routes"),
        F.count_distinct("airline").alias("airlines"),
        F.count_distinct("source_airport_id").alias("source_airports"),
        F.count_distinct("dest_airport_id").alias("dest_airports"),
        F.count_distinct("source_country").alias("source_countries"),
        F.count_if(F.col("stops") == 0).alias("direct_routes"),
        F.avg("distance_km").alias("__mean"),
        F.min("distance_km").alias("__min"),
        F.max("distance_km").alias("__max"),
        F.sum("distance_km").alias("__total"),
    )
    median = exact_median(narrow, "distance_km", groups, alias="__median", broadcast_groups=False)
    positive = F.col("__total") > 0
    return basic.join(median, list(groups) or None, "left").select(
        *groups, "total_routes", "airlines", "source_airports", "dest_airports", "source_countries",
        "direct_routes",
        F.try_divide(F.col("direct_routes") * 100.0, F.col("total_routes")).alias("direct_pct"),
        F.when(positive, F.col("__mean")).alias("mean_km"),
        F.when(positive, F.col("__median")).alias("median_km"),
        F.when(positive, F.col("__min")).alias("min_km"),
        F.when(positive, F.col("__max")).alias("max_km"),
    )


def formatted_metrics(summary: DataFrame) -> DataFrame:
    """The summary as printed text: thousands separators, whole km, one-decimal percentage.

    Rounding is half to even; distance metrics whose value is null are left out.
    """
    counts = ["total_routes", "airlines", "source_airports", "dest_airports",
              "source_countries", "direct_routes"]
    kms = ["mean_km", "median_km", "min_km", "max_km"]
    entries = (
        [F.struct(F.lit(c).alias("metric"), thousands(c).alias("text")) for c in counts]
        + [F.struct(F.lit("direct_pct").alias("metric"), one_decimal("direct_pct").alias("text"))]
        + [F.struct(F.lit(c).alias("metric"), thousands(c).alias("text")) for c in kms]
    )
    return (
        summary.select(F.explode(F.array(*entries)).alias("m")).select("m.metric", "m.text")
        .where(F.col("text").isNotNull())
    )


PANEL_SCHEMA = "panel string, position int, label string, value double"


def analysis_panels(published: DataFrame) -> DataFrame:
    """The data behind the four report charts as ``(panel, position, label, value)``.

    Rankings are cut after ranking (airline and country to 25 characters,
    airport names to 30), so labels may repeat. The histogram and its centre are
    absent when no distance is positive.
    """
    _require_rows(published)
    narrow = materialize(with_distance(published).select(
        "airline", "source_country", "source_airport_name", "distance_km"))

    def ranking(panel: str, key: str, width: int) -> DataFrame:
        return agg.top_by_key(narrow, key, 15).select(
            F.lit(panel).alias("panel"), F.col("rank").alias("position"),
            cut_label("key", width).alias("label"), F.col("routes").cast("double").alias("value"))

    histogram = agg.distance_histogram(narrow).select(
        F.lit("histogram").alias("panel"), F.col("bin").alias("position"),
        F.lit(None).cast("string").alias("label"), F.col("routes").cast("double").alias("value"))
    center = agg.positive_distance_center(narrow).select(F.explode(F.array(
        F.struct(F.lit(1).alias("position"), F.lit("mean").alias("label"), F.col("mean_km").alias("value")),
        F.struct(F.lit(2).alias("position"), F.lit("median").alias("label"), F.col("median_km").alias("value")),
    )).alias("c")).select(F.lit("center").alias("panel"), "c.position", "c.label", "c.value")
    return (
        ranking("airlines", "airline", 25)
        .unionByName(ranking("countries", "source_country", 25))
        .unionByName(ranking("airports", "source_airport_name", 30))
        .unionByName(histogram)
        .unionByName(center)
        .select(F.col("panel"), F.col("position").cast("int"), "label", F.col("value").cast("double"))
    )
