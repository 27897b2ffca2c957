"""Physical plan shape of the core jobs, and the salted join path past the broadcast bound."""

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from skyroute.operators import aggregates as agg
from skyroute.operators import joins
from skyroute.operators.cleaning import airport_stage_counts
from skyroute.operators.enrich import merge_routes, orphan_flags, routes_to_recover
from skyroute.operators.joins import lookup_join
from skyroute.plans.build import build_from_folder
from skyroute.schemas import AIRPORTS_SCHEMA, ROUTES_SCHEMA
from skyroute.sources.raw import table_path

from conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_merge_broadcasts_airports_and_stays_in_the_jvm(spark, sf001):
    merged = build_from_folder(spark, sf001).merged
    plan = plan_of(merged)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rankings_use_top_k(spark, sf001):
    merged = build_from_folder(spark, sf001).merged
    plan = plan_of(agg.top_by_key(merged, "airline", 15))
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan


def test_gate_scan_reads_only_needed_columns():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    raw = spark.read.parquet(table_path(os.path.join(data_dir(), "sf0.01"), "airports_dat"))
    plan = plan_of(airport_stage_counts(raw))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "airport_id" in read_schema and "latitude" in read_schema
    assert "tz_database" not in read_schema and "altitude" not in read_schema


def test_salted_join_matches_the_plain_join(spark):
    # Made-up routes: key 1 is a hub holding most rows; key 3 has two dimension rows.
    fact = spark.createDataFrame(
        [(1, i) for i in range(500)] + [(2, 1), (3, 2), (4, 3)], "k bigint, v bigint")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "c2")], "id bigint, name string")
    expected = sorted(tuple(r) for r in fact.join(dim, fact.k == dim.id).select("k", "v", "name").collect())
    salted = lookup_join(fact, dim, "k", "id", "inner", dim_rows=4, max_broadcast_rows=0,
                         hot_share=0.1)
    assert sorted(tuple(r) for r in salted.select("k", "v", "name").collect()) == expected
    left = lookup_join(fact, dim, "k", "id", "left", dim_rows=4, max_broadcast_rows=0,
                       hot_share=0.1)
    assert left.where(F.col("name").isNull()).count() == 1
    assert left.count() == len(expected) + 1


def test_more_facts_are_joined_in_more_partitions(spark, monkeypatch, capsys):
    # Made-up rows: a third of them have no key, and key 1 holds another third.
    fact = spark.createDataFrame([(None if i % 3 == 0 else 1 if i % 3 == 1 else i, i) for i in range(900)], "k bigint, v bigint")
    dim = spark.createDataFrame([(i, f"n{i}") for i in range(400)], "id bigint, name string")
    monkeypatch.setattr(joins, "MAX_PARTITION_ROWS", 50)
    for how in ("inner", "left"):
        expected = sorted(map(str, fact.join(dim, fact.k == dim.id, how).select("k", "v", "name").collect()))
        joined = lookup_join(fact, dim, "k", "id", how, dim_rows=400, max_broadcast_rows=0)
        assert sorted(map(str, joined.select("k", "v", "name").collect())) == expected
        capsys.readouterr()
        joined.hint("merge").explain()
        assert capsys.readouterr().out.count(", 18), REPARTITION_BY_NUM") == 2
    sizes = joined.where("k is null").groupBy(F.spark_partition_id()).count()
    assert sizes.agg(F.max("count")).first()[0] < 150


def test_frequent_airports_are_counted_before_the_joins(spark, monkeypatch):
    counted = []
    count = joins.hot_keys
    monkeypatch.setattr(joins, "hot_keys", lambda fact, *rest: counted.append(fact.columns) or count(fact, *rest))
    airports = spark.createDataFrame([(i, f"n{i}", "c", "k", "i", "o", 1.0, 2.0, 3.0) for i in range(4)], AIRPORTS_SCHEMA)
    routes = spark.createDataFrame([("A", 1, i % 4, 0, 0, None) for i in range(20)], ROUTES_SCHEMA)
    assert merge_routes(routes, airports, 4, max_broadcast_rows=0).count() == 20
    assert counted == [routes.columns] * 2


def test_frequent_keys_are_found_in_one_read_of_the_facts(spark, capsys):
    fact = spark.createDataFrame([(1,)] * 30 + [(i,) for i in range(2, 12)], "k bigint")
    hot = joins.hot_keys(fact, "k", 0.25)
    assert [tuple(r) for r in hot.collect()] == [(1, 3)]
    hot.explain()
    assert "ReusedExchange" in capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_only_routes_of_less_busy_airports_are_shuffled_with_their_destinations(spark, capsys):
    # Made-up routes: half of them leave airport 1; airport 2 has two rows, and airport 9 has none.
    airports = spark.createDataFrame(
        [(i, f"n{i}", "c", "k", "i", "o", 1.0, 2.0, 3.0) for i in (1, 2, 2, 3, 4, 5)], AIRPORTS_SCHEMA)
    routes = spark.createDataFrame(
        [("A", 1, 1 if i % 2 else 2 + i % 8, (i * 7) % 10, 0, None) for i in range(80)], ROUTES_SCHEMA)
    expected = sorted(map(str, merge_routes(routes, airports, 6).collect()))
    for most in (1, 2, 5):
        merged = merge_routes(routes, airports, 6, max_broadcast_rows=most)
        assert sorted(map(str, merged.collect())) == expected
        capsys.readouterr()
        merged.explain()
        assert re.search(r"BroadcastHashJoin \[source_airport_id#\d+L\], \[__lookup_key", capsys.readouterr().out)


def test_busiest_keys_stay_within_their_bound(spark):
    fact = spark.createDataFrame([(1,)] * 5 + [(2,)] * 3 + [(3,)] * 3 + [(4,), (None,)], "k bigint")
    for most, keys, others in ((0, [], 12), (1, [1], 7), (2, [1], 7), (3, [1, 2, 3], 1), (4, [1, 2, 3, 4], 0)):
        busy, rest = joins.busiest_keys(fact, "k", most)
        assert (sorted(r[0] for r in busy.collect()), rest) == (keys, others)


def _some_airports_and_routes(spark):
    """Made-up tables: routes also name airports 7 and 8, which don't exist, or none at all."""
    airports = spark.createDataFrame([(i, f"n{i}", "c", "k", f"I{i}", "o", 1.0, 2.0, 3.0) for i in (1, 2, 2, 3)], AIRPORTS_SCHEMA)
    routes = spark.createDataFrame(
        [("A", n, s, d, 0, None) for n, (s, d) in enumerate([(1, 2), (7, 1), (3, 8), (7, 8), (None, 1), (2, None)])],
        "airline string, airline_id bigint, source_airport_id bigint, dest_airport_id bigint, stops bigint, equipment string")
    return airports, routes


def test_routes_are_not_shuffled_to_find_their_missing_airports(spark, capsys):
    airports, routes = _some_airports_and_routes(spark)
    flags = orphan_flags(routes, airports, 4, max_broadcast_rows=3)
    found = {r.airline_id: (r.missing_source, r.missing_dest) for r in flags.collect()}
    assert found == {0: (False, False), 1: (True, False), 2: (False, True), 3: (True, True), 4: (True, False), 5: (False, True)}
    flags.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_only_routes_with_an_unknown_airport_are_recovered(spark):
    airports, routes = _some_airports_and_routes(spark)
    raw = routes.select("airline", *[F.col(c).cast("string") for c in ("airline_id", "source_airport_id", "dest_airport_id")])
    lost = routes_to_recover(raw, airports, 4)
    assert lost.columns == raw.columns
    assert sorted(r.airline_id for r in lost.collect()) == ["1", "2", "3", "4", "5"]
