"""Splitting raw CSV lines and checking downloads, on made-up download logs."""

from datetime import datetime

from pyspark.sql import functions as F

from skyroute.operators import feeds as fd

FETCH_SCHEMA = ("fetch_id bigint, dataset string, source_url string, scheduled_for timestamp, "
                "fetched_at timestamp, http_status int, content_length bigint")


def _lines(spark, rows):
    return spark.createDataFrame(rows, "fetch_id bigint, line_no bigint, line string")


def _fetches(spark, rows):
    return spark.createDataFrame(rows, FETCH_SCHEMA)


def test_line_splitting(spark):
    day = datetime(2026, 4, 1, 2)
    fetches = _fetches(spark, [(1, "routes", "https://m.example/data/routes.dat", day, day, 200, 10)])
    lines = _lines(spark, [
        (1, 1, "\ufeffXA,10,AAA,1,BBB,2,,0,320\r"),      # byte-order mark and carriage return
        (1, 2, ""),                                       # blank line: no row
        (1, 3, 'XB,"a ""q"", b",AAA,1,BBB,2,,0'),         # quoted comma and doubled quotes, 8 fields
        (1, 4, 'XC,"open,AAA'),                           # unclosed quote runs to the end
        (1, 5, "XD,1,A,1,B,2,,0,320,extra"),              # too many fields
        (1, 5, "XD,1,A,1,B,2,,0,320,extra"),              # re-sent copy of the same line
        (1, 6, ' XE , \\N ,A,1,B,2,,0, 320 '),            # spaces and \N kept as text
    ])
    out = {r.line_no: r for r in fd.parse_route_lines(fetches, lines).collect()}
    assert sorted(out) == [1, 3, 4, 5, 6]
    assert out[1].field_count == 9 and out[1].well_formed and out[1].airline == "XA"
    assert out[1].equipment == "320"
    assert out[3].airline_id == 'a "q", b' and out[3].field_count == 8 and out[3].equipment is None
    assert out[4].airline_id == "open,AAA" and not out[4].well_formed
    assert out[5].field_count == 10 and not out[5].well_formed
    assert out[6].airline == " XE " and out[6].airline_id == " \\N " and out[6].equipment == " 320 "


def test_file_checks_count_resent_lines_once(spark):
    day = datetime(2026, 4, 1, 2)
    late = datetime(2026, 4, 3, 2)
    fetches = _fetches(spark, [
        (1, "routes", "https://m.example/data/routes.dat", day, day, 200, 1100),
        (2, "routes", "https://m.example/data/routes.dat", day, None, None, None),
        (3, "routes", "https://m.example/data/routes.dat", day, late, 200, 5),
    ])
    body = [(1, i, "x" * 10) for i in range(1, 101)]
    lines = _lines(spark, body + body[:5] + [(3, 1, "short")])
    checks = {r.fetch_id: r for r in fd.file_checks(fetches, lines).collect()}
    assert checks[1].lines == 100 and checks[1].bytes == 1100 and checks[1].passed
    assert checks[2].lines == 0 and checks[2].bytes == 0 and not checks[2].passed
    assert checks[3].bytes == 6 and not checks[3].passed
    status = fd.daily_feed_status(fetches, fd.file_checks(fetches, lines)).first()
    assert (status.attempts, status.failed, status.late, status.passed) == (3, 1, 1, True)
    latest = fd.latest_passing_fetch(fetches, fd.file_checks(fetches, lines)).first()
    assert latest.fetch_id == 1 and latest.mirror == "https://m.example/data"


def test_snapshot_changes_and_upsert(spark):
    url = "https://m.example/data/routes.dat"
    days = [datetime(2026, 4, d, 2) for d in (1, 2, 3)]
    fetches = _fetches(spark, [(i + 1, "routes", url, d, d, 200, 0) for i, d in enumerate(days)])
    pad = [f"PAD{i:03d},1,A,{i},B,{i},,0,320" for i in range(100)]
    files = {
        1: ["XA,1,A,1,B,2,,0,320", "XB,1,A,1,B,3,,0,320"] + pad,
        2: ["XA,1,A,1,B,2,,1,738"] + pad,
        3: ["XA,1,A,1,B,2,,0,777", "XB,1,A,1,B,3,,0,320"] + pad,
    }
    rows = [(f, n + 1, text) for f, ls in files.items() for n, text in enumerate(ls)]
    lines = _lines(spark, rows)
    checks = fd.file_checks(fetches, lines)
    changes = {(r.scheduled_for.day, r.change, r.airline)
               for r in fd.route_snapshot_changes(fetches, lines, checks).collect()}
    assert changes == {(2, "removed", "XB"), (3, "added", "XB")}
    table = {r.airline: r for r in fd.incremental_route_upsert(fetches, lines, checks)
             .where(F.col("airline").isin("XA", "XB")).collect()}
    assert table["XA"].first_seen.day == 1 and table["XA"].equipment == "777"
    assert table["XB"].first_seen.day == 3
    lifetimes = {r.airline: r for r in fd.route_lifetimes(fetches, lines, checks)
                 .where(F.col("airline").isin("XA", "XB")).collect()}
    assert lifetimes["XB"].days == 2 and lifetimes["XA"].days == 3


def test_daily_merge_is_idempotent(spark):
    schema = "mirror string, airline string, source_airport_id string, dest_airport_id string, " \
             "codeshare string, stops string, equipment string, scheduled_for timestamp"
    d1, d2 = datetime(2026, 4, 1, 2), datetime(2026, 4, 2, 2)
    empty = spark.createDataFrame([], "mirror string, airline string, source_airport_id string, "
                                  "dest_airport_id string, codeshare string, stops string, "
                                  "equipment string, first_seen timestamp")
    day1 = spark.createDataFrame([("m", "XA", "1", "2", "", "0", "320", d1),
                                  ("m", "XB", "1", "3", "", "0", "320", d1)], schema)
    day2 = spark.createDataFrame([("m", "XA", "1", "2", "", "1", "738", d2)], schema)
    t1 = fd.merge_route_file(empty, day1)
    t2 = fd.merge_route_file(t1, day2)
    again = fd.merge_route_file(t2, day2)
    rows = sorted(tuple(r) for r in again.collect())
    assert rows == sorted(tuple(r) for r in t2.collect())
    assert rows == [("m", "XA", "1", "2", "", "1", "738", d1)]
