"""The whole build on a tiny hand-written airport and route file with known answers.

Coordinates sit on the equator and the pole, so each distance is a simple
fraction of the earth's half circumference (20015.087 km). All rows are made up
for the test.
"""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skyroute.operators import aggregates as agg
from skyroute.operators.cleaning import CleaningError
from skyroute.operators.enrich import orphan_audit, orphan_routes
from skyroute.plans.build import build_routes
from skyroute.sources.raw import scan_airports_csv, scan_routes_csv

AIRPORTS = """\
1,"Alpha Field","Alpha","Aland","AAA","AAAA",0,0,10,0,"U","Etc/UTC","airport","test"
2,"Bravo, ""North"" Field","Bravo","Aland","BBB","BBBB",0,90,20,6,"U",\\N,"airport","test"
3,"Pôle Field",\\N,"Borduria",\\N,"CCCC",90,0,high,0,"U",\\N,"airport","test"
4,"Alpha Field","Delta","NA","DDD","DDDD",0,180,40,12,"U",\\N,"airport","test"
5,\\N,"Echo","Aland","EEE","EEEE",10,10,50,1,"U",\\N,"airport","test"
6,"Foxtrot Field","Foxtrot","Aland","FFF","FFFF",north,10,60,1,"U",\\N,"airport","test"
\\N,"Ghost Field","Ghost","Aland","GGG","GGGG",20,20,70,1,"U",\\N,"airport","test"
8,"Hotel Field","Hotel","Borduria","HHH","HHHH",0,1,80,0,"U",\\N,"airport","test"
"""

ROUTES = """\
XA,10,AAA,1,BBB,2,,0,320
XA,10,AAA,1,BBB,2,,0,320
XA,10,BBB,2,CCC,3,Y,1,320 738
XB,\\N,AAA,1,DDD,4,,,738
NA,30,DDD,4,BBB,2,,x,
XB,20,AAA,1,AAA,1,,0,AT7
XB,20,AAA,1.9,HHH,8,,1.7,AT7
XC,40,ZZZ,\\N,AAA,1,,0,CR2
XC,40,ZZZ,abc,AAA,1,,0,CR2
XC,40,EEE,5,AAA,1,,0,CR2
XC,40,AAA,1,ZZZ,99,,0,CR2
XC,40,FFF,6,ZZZ,99,,0,CR2
"""

HALF = math.pi * 6371.0


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="golden-")
    path = os.path.join(folder, "data.dat")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture(scope="module")
def build(spark):
    airports = scan_airports_csv(spark, _write(AIRPORTS))
    routes = scan_routes_csv(spark, _write(ROUTES))
    return build_routes(airports, routes)


def test_funnels(build):
    a, r = build.airport_counts, build.route_counts
    assert (a["read"], a["id_and_name"], a["coordinates"]) == (8, 6, 5)
    assert (r["read"], r["both_ids"], r["numeric_ids"]) == (12, 11, 10)
    assert sorted(x.airport_id for x in build.airports.collect()) == [1, 2, 3, 4, 8]
    assert build.merged.count() == 7


def test_csv_quotes_and_nulls(build):
    names = {r.airport_id: (r.name, r.city, r.country, r.altitude) for r in build.airports.collect()}
    assert names[2][0] == 'Bravo, "North" Field'
    assert names[3] == ("Pôle Field", None, "Borduria", None)
    assert names[4][2] is None  # the country written NA is a null token


def test_route_rules(build):
    rows = build.routes.collect()
    truncated = [r for r in rows if r.dest_airport_id == 8][0]
    assert truncated.source_airport_id == 1 and truncated.stops == 1
    unknown = [r for r in rows if r.airline == "Unknown"]
    assert len(unknown) == 1 and unknown[0].stops == 0 and unknown[0].equipment is None


def test_orphans(build):
    row = orphan_audit(build.routes, build.airports, build.airport_rows).first()
    assert (row.no_source, row.no_dest, row.either) == (2, 2, 3)
    assert orphan_routes(build.routes, build.airports, build.airport_rows).count() == 3


def test_distances(build):
    d = sorted(r.distance_km for r in build.distances().collect())
    expected = sorted([HALF / 2] * 4 + [HALF, 0.0, HALF / 180])
    assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(d, expected))
    assert max(d) <= HALF + 1e-9


def test_statistics(build):
    dist = build.distances()
    s = agg.distance_stats(dist).first()
    assert math.isclose(s.mean_km, 8593.779, abs_tol=1e-3)
    assert math.isclose(s.median_km, HALF / 2, rel_tol=1e-12)
    assert s.min_km == 0.0 and math.isclose(s.max_km, HALF, rel_tol=1e-12)
    c = agg.positive_distance_center(dist).first()
    assert c.routes == 6 and math.isclose(c.mean_km, 10026.076, abs_tol=1e-3)
    assert math.isclose(c.median_km, HALF / 2, rel_tol=1e-12)


def test_histogram(build):
    h = {r.bin: r.routes for r in agg.distance_histogram(build.distances()).collect()}
    assert len(h) == 50 and h[0] == 1 and h[24] == 4 and h[49] == 1
    assert sum(h.values()) == 6


def test_rankings(build):
    airlines = [(r.rank, r.key, r.routes) for r in agg.top_by_key(build.merged, "airline", 15).collect()]
    assert airlines == [(1, "XA", 3), (2, "XB", 3), (3, "Unknown", 1)]
    countries = [(r.key, r.routes) for r in agg.top_by_key(build.merged, "source_country", 15).collect()]
    assert countries == [("Aland", 6)]
    airports = [(r.key, r.routes) for r in agg.top_by_key(build.merged, "source_airport_name", 15).collect()]
    assert airports == [("Alpha Field", 6), ('Bravo, "North" Field', 1)]


def test_distinct_and_direct(build):
    d = agg.distinct_counts(build.merged).first()
    assert (d.airlines, d.source_airports, d.dest_airports, d.source_countries) == (3, 3, 5, 1)
    share = agg.direct_flight_share(build.merged).first()
    assert (share.routes, share.direct_routes) == (7, 5)


def test_only_zero_length_routes_give_no_statistics(spark):
    # Made-up distances: every route has length zero.
    zero = spark.createDataFrame([(0.0,), (0.0,)], "distance_km double")
    assert agg.distance_stats(zero).count() == 0
    assert agg.distance_histogram(zero).count() == 0
    assert agg.positive_distance_center(zero).count() == 0


def test_equal_positive_distances_widen_the_range(spark):
    same = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "distance_km double")
    rows = agg.distance_histogram(same).orderBy("bin").collect()
    assert math.isclose(rows[0].lower_km, 4.5) and math.isclose(rows[-1].upper_km, 5.5)
    assert sum(r.routes for r in rows) == 3


def test_bad_airport_id_stops_the_build(spark):
    airports = scan_airports_csv(spark, _write(AIRPORTS + 'abc,"Named Field","X","Aland","X","X",1,1,1,0,"U",\\N,"airport","test"\n'))
    routes = scan_routes_csv(spark, _write(ROUTES))
    with pytest.raises(CleaningError, match="airports_id"):
        build_routes(airports, routes)


def test_empty_stage_names_the_stage(spark):
    airports = scan_airports_csv(spark, _write('\\N,"No Id","X","Aland","X","X",1,1,1,0,"U",\\N,"airport","test"\n'))
    routes = scan_routes_csv(spark, _write(ROUTES))
    with pytest.raises(CleaningError, match="airports_id_and_name"):
        build_routes(airports, routes)


def test_repeated_airport_id_multiplies_routes(spark):
    airports = scan_airports_csv(spark, _write(AIRPORTS + AIRPORTS.splitlines()[0] + "\n"))
    routes = scan_routes_csv(spark, _write(ROUTES))
    b = build_routes(airports, routes)
    # Airport 1 is now held twice: routes touching it once double, the self-route quadruples.
    assert b.merged.where(F.col("source_airport_id") == 1).count() == 2 * 2 + 2 + 4 + 2
