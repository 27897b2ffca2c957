"""Concurrent builds, restarted streams, and lines and numbers that used to be misread."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from skyroute.functions import numbers
from skyroute.plans import jobs
from skyroute.sources.published import publish_table, read_published
from skyroute.sources.raw import scan_routes_csv


def test_numbers_end_with_the_text(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("12.5\n",), (" 7 ",)], "t string")
    got = rows.select(numbers.parse_truncated_long("t").alias("n"), numbers.parse_double("t").alias("d")).collect()
    assert [(r.n, r.d) for r in got] == [(12, 12.0), (None, None), (None, None), (None, None), (7, 7.0)]


def test_a_line_with_too_many_fields_stops_the_read(spark, tmp_path):
    good, bad = tmp_path / "good.dat", tmp_path / "bad.dat"
    good.write_text("BA,1,LHR,507,JFK,3797,,0,744\nBA,1,LHR,507,JFK\n")
    bad.write_text("BA,1,LHR,507,JFK,3797,,0,744,surplus\n")
    assert scan_routes_csv(spark, str(good)).count() == 2
    with pytest.raises(Exception, match="surplus"):
        scan_routes_csv(spark, str(bad)).collect()


def test_versions_are_never_overwritten(spark, tmp_path):
    root = str(tmp_path)
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda n: publish_table(spark.range(n), root, "t", stamp=str(n)), range(1, 7)))
    assert read_published(spark, root, "t").count() in range(1, 7)


def test_builds_of_two_folders_at_once_keep_their_own_rows(spark, sf001, sf0001):
    own = {f: jobs.merged_routes(spark, f).count() for f in (sf001, sf0001)}
    with ThreadPoolExecutor(4) as pool:
        work = [(f, job) for _ in range(2) for f in own for job in (jobs.merged_routes, jobs.row_count)]
        found = list(pool.map(lambda w: w[1](spark, w[0]), work))
    for (folder, job), df in zip(work, found):
        assert (df.first()[0] if job is jobs.row_count else df.count()) == own[folder]


def test_clean_routes_needs_no_good_airport_file(spark, sf0001, tmp_path):
    shutil.copy(f"{sf0001}/routes_dat.parquet", tmp_path / "routes_dat.parquet")
    spark.read.parquet(f"{sf0001}/airports_dat.parquet").withColumn("latitude", F.lit("north")).write.parquet(
        str(tmp_path / "airports_dat.parquet"))
    assert jobs.clean_routes_job(spark, str(tmp_path)).count() > 0
    funnel = jobs.cleaning_funnel(spark, str(tmp_path))
    assert funnel.count() > 0
