"""Codeshare partners, recovered routes, null tokens and rejected files on small made-up inputs with known answers."""

import re

import pytest

from skyroute.operators import feeds as fd
from skyroute.operators.aggregates import changed_route_counts
from skyroute.operators.cleaning import clean_airports, clean_routes
from skyroute.operators.enrich import recover_routes
from skyroute.operators.network import codeshare_partners, route_distance_outliers
from skyroute.plans.build import build_routes
from skyroute.schemas import FILE_NULL_TOKENS
from skyroute.sources.raw import scan_airports_csv, scan_routes_csv

from test_golden import AIRPORTS, ROUTES, _write

# Made-up routes: one codeshare partner, and ends that only their codes tell.
MORE_ROUTES = ROUTES + """\
XB,20,BBB,2,CCC,3,,0,320
XB,20,BBB,2,CCC,3,,0,320
XA,10,AAA,1,HHH,8,Y,0,320
XD,\\N,BBB,\\N,HHHH,77,,0,320
XD,\\N,AAA,1,DDDD,999,,x,
"""


@pytest.fixture(scope="module")
def raw(spark):
    return scan_airports_csv(spark, _write(AIRPORTS)), scan_routes_csv(spark, _write(MORE_ROUTES))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_codeshare_partners(raw):
    got = _rows(codeshare_partners(clean_routes(raw[1], keep=("codeshare",))))
    assert got == [("XA", "XB", 2, 2, 100.0)]


def test_routes_recovered_by_code(raw):
    ends = recover_routes(raw[1], clean_airports(raw[0]), 5)
    assert ends.count() == 17
    got = _rows(ends.where("source_by_code or dest_by_code").dropna(subset=["source_airport_id", "dest_airport_id"])
                .fillna("none", ["equipment"]).fillna(-1, ["airline_id"]))
    assert got == [("XD", -1, 1, 4, 0, "none", False, True), ("XD", -1, 2, 8, 0, "320", True, True)]


def test_literal_text_changes_counts(raw):
    got = _rows(changed_route_counts(build_routes(*raw).merged,
                                     build_routes(*raw, text_tokens=FILE_NULL_TOKENS).merged))
    assert got == [("airline", "NA", 0, 1), ("airline", "Unknown", 1, 0), ("source_country", "NA", 0, 1)]


def test_rejected_files_name_their_first_bad_line(spark):
    # Made-up downloads: one file with two spoiled lines, one sent twice, and one sound file.
    fetches = spark.createDataFrame([(1, "routes", "http://m.example/r"), (2, "airports", "http://m.example/a"),
                                     (3, "routes", "http://n.example/r")], "fetch_id long, dataset string, source_url string")
    lines = spark.createDataFrame([
        (1, 1, "a,b"), (1, 2, 'a,"b'), (1, 2, 'a,"b'), (1, 3, "1,2,3,4,5,6,7,8,9,10\r"), (2, 1, ",".join("x" * 15)),
        (3, 1, "a,b"), (3, 2, "")], "fetch_id long, line_no long, line string")
    bad = fd.malformed_lines(fetches, lines)
    assert bad.count() == 3
    assert _rows(fd.rejected_files(fetches, bad)) == [
        (1, "routes", "http://m.example/r", 2, 2, 'a,"b', 2, "open_quote"),
        (2, "airports", "http://m.example/a", 1, 1, ",".join("x" * 15), 15, "too_many_fields")]


def test_distance_outliers_broadcast_what_is_known_of_few_pairs(spark, capsys):
    rows = [("A", 1, i, i + 1, "X", "Y", 100.0 + i) for i in range(21)] + [("A", 1, 90, 91, "X", "Y", 900.0)] + [
        ("B", 2, 5, 6, "Y", "Y", 0.0), ("B", 2, 5, 6, None, "Y", 7.0), ("B", 2, 5, 6, "X", "X", 10.0)]
    routes = spark.createDataFrame(rows, "airline string, airline_id long, source_airport_id long, dest_airport_id long, "
                                         "source_country string, dest_country string, distance_km double")
    few, many = route_distance_outliers(routes), route_distance_outliers(routes, max_broadcast_rows=0)
    assert few.collect() == many.collect() and [tuple(r)[2:9] for r in few.collect()] == [
        (90, 91, "X", "Y", 900.0, 110.5, 22)]
    capsys.readouterr()
    routes_meet_pairs = []
    for found in (few, many):
        found.explain()
        routes_meet_pairs.append(re.search(r"(\w+Join)", capsys.readouterr().out.split("== Initial Plan ==")[-1])[1])
    assert routes_meet_pairs == ["BroadcastHashJoin", "SortMergeJoin"]
