"""Airlines whose networks overlap most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroute.operators.cleaning import UNKNOWN_AIRLINE
from skyroute.session import materialize

RIVALS = 5


def similar_airlines(merged: DataFrame, count: int = RIVALS) -> DataFrame:
    """Each airline's ``count`` closest rivals: ``airline, rank, rival, shared_legs, similarity``.

    Similarity is the share of the two airlines' legs that both fly. Only airlines that
    meet on a leg are compared, and legs flown by the same set of airlines are first
    merged into one weighted row, so a busy leg pairs its airlines once and not for
    every leg like it. Equally similar rivals rank by name.
    """
    leg = ["source_airport_id", "dest_airport_id"]
    legs = materialize(merged.where(F.col("airline") != UNKNOWN_AIRLINE).select("airline", *leg).distinct())
    sizes = legs.groupBy("airline").agg(F.count(F.lit(1)).alias("legs"))
    crews = legs.groupBy(*leg).agg(F.array_sort(F.collect_list("airline")).alias("crew")).where(
        F.size("crew") > 1).groupBy("crew").agg(F.count(F.lit(1)).alias("n"))
    met = crews.select("crew", "n", F.explode("crew").alias("airline")).select(
        "airline", "n", F.explode("crew").alias("rival")).where(F.col("airline") != F.col("rival"))
    shared = met.groupBy("airline", "rival").agg(F.sum("n").alias("shared_legs"))
    either = F.col("own") + F.col("other") - F.col("shared_legs")
    judged = shared.join(sizes.withColumnRenamed("legs", "own"), "airline").join(
        sizes.select(F.col("airline").alias("rival"), F.col("legs").alias("other")), "rival").withColumn(
        "similarity", F.col("shared_legs") / either)
    order = Window.partitionBy("airline").orderBy(F.desc("similarity"), "rival")
    return judged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "airline", F.col("rank").cast("int").alias("rank"), "rival", "shared_legs", "similarity")
