"""Airport versions and daily networks against the plain rules, file by file, while files arrive late."""

import os
import tempfile
from itertools import groupby

from pyspark.sql import functions as F

from skyroute.operators import feeds as fd
from skyroute.operators import history as hs
from skyroute.operators.cleaning import CleaningError, check_airports, clean_airports, clean_routes
from skyroute.operators.enrich import merge_routes
from skyroute.plans import history_jobs as hj
from skyroute.plans.analysis import network_summary
from skyroute.plans.feed_jobs import load_feeds
from skyroute.schemas import AIRPORT_COLUMNS
from skyroute.session import warehouse_dir
from skyroute.sources.published import current_path

from compare import same_rows
from conftest import data_dir


def _files_by_day(fetches, lines):
    """``{(mirror, dataset, day): fetch_id}`` by the plain rules, worked out from collected rows."""
    bad = {r.fetch_id for r in fd.malformed_lines(fetches, lines).collect()}
    passed = {r.fetch_id for r in fd.file_checks(fetches, lines).where("passed").collect()} - bad
    found = {}
    for f in sorted((f for f in fetches.collect() if f.fetch_id in passed), key=lambda f: (f.fetched_at, f.fetch_id)):
        found[f.source_url.rsplit("/", 1)[0], f.dataset, f.scheduled_for] = f.fetch_id
    return found


def _versions(fetches, lines):
    parsed = fd.parse_airport_lines(fetches, lines).cache()
    stopped = {r.fetch_id for r in parsed.where("airport_id = 'abc' and name not in ('', '\\\\N')").collect()}
    rows = {}
    for r in clean_airports(parsed, keep=("fetch_id", "line_no")).orderBy("line_no").collect():
        rows.setdefault(r.fetch_id, {})[r.airport_id] = tuple(r[c] for c in AIRPORT_COLUMNS)
    used = sorted((m, day, i) for (m, dataset, day), i in _files_by_day(fetches, lines).items()
                  if dataset == "airports" and i not in stopped)
    out = []
    for mirror, files in groupby(used, key=lambda f: f[0]):
        open_ = {}
        for _, day, fetch_id in files:
            now = rows[fetch_id]
            for key in [k for k, (record, _) in open_.items() if now.get(k) != record]:
                record, since = open_.pop(key)
                out.append((mirror, *record, since, day))
            for key, record in now.items():
                open_.setdefault(key, (record, day))
        out += [(mirror, *record, since, None) for record, since in open_.values()]
    return out


def _arriving(spark, fetches, lines):
    """A folder that first lacks the files of day 7 and those after day 20, and a way to complete it."""
    folder = tempfile.mkdtemp(prefix="history-")
    lines.write.parquet(f"{folder}/feed_lines.parquet")
    day = F.dayofmonth("scheduled_for")
    fetches.where((day <= 20) & (day != 7)).write.parquet(f"{folder}/feed_fetches.parquet")
    return folder, lambda: fetches.write.mode("overwrite").parquet(f"{folder}/feed_fetches.parquet")


def test_airport_versions_follow_the_files(spark):
    fetches, lines = load_feeds(spark, os.path.join(data_dir(), "sf0.001"))
    folder, complete = _arriving(spark, fetches, lines)
    early = fetches.where((F.dayofmonth("scheduled_for") <= 20) & (F.dayofmonth("scheduled_for") != 7))
    first = [tuple(r) for r in hj.airport_history(spark, folder).collect()]
    assert first and same_rows(first, _versions(early, lines)) == (True, "")
    complete()
    got = hj.airport_history(spark, folder)
    expected = _versions(fetches, lines)
    assert same_rows([tuple(r) for r in got.collect()], expected) == (True, "")
    assert any(r[-1] for r in expected)
    assert hj.airport_history(spark, folder).inputFiles() == got.inputFiles()


def test_every_day_has_its_network_or_a_reason(spark):
    fetches, lines = load_feeds(spark, os.path.join(data_dir(), "sf0.001"))
    folder, complete = _arriving(spark, fetches, lines)
    before = {tuple(r[:2]): r for r in hj.network_history(spark, folder).collect()}
    complete()
    got = {tuple(r[:2]): r for r in hj.network_history(spark, folder).collect()}
    left = {tuple(r[:2]): r.left_out for r in hj.network_days_left_out(spark, folder).collect()}
    days = {(f.source_url.rsplit("/", 1)[0], f.scheduled_for) for f in fetches.collect()}
    assert got and set(got) | set(left) == days and not set(got) & set(left)
    assert before.items() <= got.items() and len(before) < len(got)

    chosen = _files_by_day(fetches, lines)
    for key in sorted(days)[::9]:
        files = [chosen.get((key[0], dataset, key[1])) for dataset in ("airports", "routes")]
        if None in files:
            assert "no_" in left[key]
            continue
        airports = fd.parse_airport_lines(fetches, lines).where(F.col("fetch_id") == files[0])
        routes = fd.parse_route_lines(fetches, lines).where(F.col("fetch_id") == files[1])
        try:
            check_airports(airports)
        except CleaningError as error:
            assert str(error).startswith(left[key] + ":")
            continue
        merged = merge_routes(clean_routes(routes), clean_airports(airports))
        assert same_rows([tuple(got[key])[2:]], [tuple(network_summary(merged).first())]) == (True, "")

    version = current_path(spark, warehouse_dir(spark), hj.NETWORK_DAYS, hj._stamp(folder))
    hj.network_history(spark, folder)
    assert current_path(spark, warehouse_dir(spark), hj.NETWORK_DAYS, hj._stamp(folder)) == version


def test_days_past_the_broadcast_bound_parse_their_routes_once(spark, monkeypatch, capsys):
    fetches, lines, daily = hj._daily(spark, os.path.join(data_dir(), "sf0.001"))
    days = hs.network_days(fetches, daily).where("left_out is null")
    expected = [tuple(r) for r in hj.summarize_days(fetches, lines, days).collect()]
    join, counted = hj.lookup_join, []
    monkeypatch.setattr(hj, "lookup_join", lambda *a, **k: counted.append(k.get("counted", a[0])) or join(*a, **k))
    got = [tuple(r) for r in hj.summarize_days(fetches, lines, days, max_broadcast_rows=0).collect()]
    assert expected and same_rows(got, expected) == (True, "")
    capsys.readouterr()
    for routes in counted:
        routes.explain()
    plans = capsys.readouterr().out
    assert len(counted) == 2 and plans.count("Scan ExistingRDD") == 2 and "Join" not in plans and "FileScan" not in plans
