"""The report's charts, its printed figures and its preview, on the small network with hand-worked answers."""

import json
import math
import re

from skyroute.operators.network import preview_rows
from skyroute.plans.analysis import analysis_panels, formatted_metrics, network_summary

from test_golden import HALF, build  # the fixture with the small network


def test_analysis_panels(build):
    panels = {}
    for r in analysis_panels(build.merged).collect():
        panels.setdefault(r.panel, {})[r.position] = (r.label, r.value)
    assert panels["airlines"] == {1: ("XA", 3.0), 2: ("XB", 3.0), 3: ("Unknown", 1.0)}
    assert panels["countries"] == {1: ("Aland", 6.0)}
    assert panels["airports"] == {1: ("Alpha Field", 6.0), 2: ('Bravo, "North" Field', 1.0)}
    assert {n: v for n, (_, v) in panels["histogram"].items() if v} == {0: 1.0, 24: 4.0, 49: 1.0}
    assert len(panels["histogram"]) == 50
    (mean, mean_km), (median, median_km) = panels["center"][1], panels["center"][2]
    assert (mean, median) == ("mean", "median")
    assert math.isclose(mean_km, 10026.076, abs_tol=1e-3) and math.isclose(median_km, HALF / 2)


def test_printed_figures(build):
    got = {r.metric: r.text for r in formatted_metrics(network_summary(build.merged)).collect()}
    assert got.pop("direct_pct").rstrip("%") == "71.4"
    assert got == {"total_routes": "7", "airlines": "3", "source_airports": "3", "dest_airports": "5",
                   "source_countries": "1", "direct_routes": "5",
                   "mean_km": "8,594", "median_km": "10,008", "min_km": "0", "max_km": "20,015"}


def test_preview_shows_the_first_airport_and_routes(build):
    rows = {(r.section, r.position): json.loads(r.row) for r in preview_rows(build.airports, build.merged).collect()}
    assert sorted(rows) == [("airport", 1), ("route", 1), ("route", 2), ("route", 3)]
    assert rows["airport", 1]["airport_id"] == 1 and rows["airport", 1]["name"] == "Alpha Field"
    assert [rows["route", n]["airline"] for n in (1, 2, 3)] == ["Unknown", "XA", "XA"]


def test_preview_looks_up_airports_of_the_first_routes_only(build, capsys):
    merged = build.merged.sparkSession.createDataFrame(build.merged.collect(), build.merged.schema)
    preview_rows(build.airports, merged).explain()
    assert re.search(r"Filter .*source_airport_id#\d+L (IN|=) .*dest_airport_id#\d+L (IN|=) ", capsys.readouterr().out)
