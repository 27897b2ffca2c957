"""Approximate aggregates, restartable streams and versioned publishing."""

import os
import tempfile

from pyspark.sql import functions as F

from skyroute.operators.approx import approx_quantiles, heavy_hitters
from skyroute.sources.published import publish_table, read_published


def test_heavy_hitters_keep_every_heavy_key(spark):
    # Made-up airline column: one code holds a third of all rows, a long tail holds the rest.
    rows = [("HOT",)] * 30000 + [("MID",)] * 1500 + [(f"T{i}",) for i in range(58500)] + [("LOW",)] * 300
    df = spark.createDataFrame(rows, "airline string").repartition(8)
    n = df.count()
    exact = {r.airline: r.c for r in df.groupBy("airline").agg(F.count("*").alias("c")).collect()}
    got = {r.airline: r.routes for r in heavy_hitters(df, "airline").collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_quantiles_within_rank_error(spark):
    df = spark.range(0, 100000).select((F.col("id") * 1.0).alias("km"))
    for r in approx_quantiles(df, "km").collect():
        assert abs(r.km - r.p * 100000) <= 0.01 * 100000


def test_publish_replaces_the_table_completely(spark):
    root = tempfile.mkdtemp(prefix="published-")
    publish_table(spark.range(5).toDF("id"), root, "t")
    publish_table(spark.range(3).toDF("id"), root, "t")
    assert sorted(r.id for r in read_published(spark, root, "t").collect()) == [0, 1, 2]
