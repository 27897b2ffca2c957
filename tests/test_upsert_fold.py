"""New daily route files merged into the stored table give the same rows as merging each day's file in turn."""

import os
import tempfile

from pyspark.sql import functions as F

from skyroute.operators import feeds as fd
from skyroute.plans.feed_jobs import MIRROR_ROUTES, incremental_route_upsert, load_feeds
from skyroute.session import warehouse_dir
from skyroute.sources.published import current_path
from skyroute.sources.raw import LINES_TABLE, table_path

from conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _merged_day_by_day(spark, fetches, lines):
    rows = fd.file_route_rows(fetches, lines, fd.file_checks(fetches, lines)).cache()
    table = spark.createDataFrame([], "mirror string, airline string, source_airport_id string, "
                                  "dest_airport_id string, codeshare string, stops string, "
                                  "equipment string, first_seen timestamp")
    for seq in sorted(r.seq for r in rows.select("seq").distinct().collect()):
        table = fd.merge_route_file(table, rows.where(F.col("seq") == seq).drop("seq")).checkpoint()
    return _rows(table)


def test_new_files_are_merged_into_the_stored_table(spark):
    fetches, lines = load_feeds(spark, os.path.join(data_dir(), "sf0.001"))
    folder = tempfile.mkdtemp(prefix="feeds-")
    lines.write.parquet(f"{folder}/feed_lines.parquet")
    day = F.dayofmonth("scheduled_for")

    def run(known):
        known.write.mode("overwrite").parquet(f"{folder}/feed_fetches.parquet")
        got = _rows(incremental_route_upsert(spark, folder))
        return got, current_path(spark, warehouse_dir(spark), MIRROR_ROUTES, table_path(folder, LINES_TABLE))

    run(fetches.where((day <= 12) & (day != 7)))
    run(fetches.where((day <= 20) & (day != 7)))
    late, version = run(fetches)  # the file of day 7 arrives after later days were merged
    assert late and late == _merged_day_by_day(spark, fetches, lines)
    assert run(fetches) == (late, version)
