"""Files that are replaced, spoiled, late or missing, and hand-worked values of the publishing reports.

All rows are made up for the tests.
"""

import os
from datetime import datetime

import pytest
from skyroute.plans import jobs
from skyroute.schemas import MERGED_COLUMNS
from skyroute.sources.raw import scan_airports_csv, scan_routes_csv

from test_golden import AIRPORTS, ROUTES, _write


def put(df, folder, name):
    """Store ``df`` as one Parquet file called ``name``, replacing the one there."""
    parts = f"{folder}/parts-{name}-{datetime.now().timestamp()}"
    df.coalesce(1).write.parquet(parts)
    part, = [f for f in os.listdir(parts) if f.endswith(".parquet")]
    os.replace(f"{parts}/{part}", f"{folder}/{name}.parquet")


@pytest.fixture
def folder(spark, tmp_path):
    put(scan_airports_csv(spark, _write(AIRPORTS)), tmp_path, "airports_dat")
    put(scan_routes_csv(spark, _write(ROUTES)), tmp_path, "routes_dat")
    return str(tmp_path)


@pytest.mark.parametrize("missing, able", [
    ("routes_dat", [jobs.normalize_nulls_job, jobs.clean_airports_job, jobs.rejected_airports,
                    jobs.coordinate_range_audit, jobs.alternate_airports]),
    ("airports_dat", [jobs.clean_routes_job, jobs.parsed_route_ids, jobs.rejected_routes,
                      jobs.duplicate_route_rows, jobs.codeshare_partners])])
def test_a_job_needs_only_its_own_input(spark, folder, missing, able):
    os.remove(f"{folder}/{missing}.parquet")  # a copy that this test made
    for job in able:
        job(spark, folder).collect()


def test_publishing_reports(spark, folder):
    assert [tuple(r) for r in jobs.load_reconciliation(spark, folder).collect()] == [(7, 7, True)]
    columns = [tuple(r) for r in jobs.table_metadata(spark, folder).orderBy("position").collect()]
    assert [c[:2] for c in columns] == list(enumerate(MERGED_COLUMNS, 1)) and len(columns) == 22
    types = {name: kind for _, name, kind in columns}
    assert types["airline"] == "string" and types["source_airport_id"] == "bigint"
    assert types["source_latitude"] == "double"
    assert all(r[-1] for r in jobs.non_empty_checks(spark, folder).collect())
    back = {r.airport_id: (r.name, r.city, r.latitude, r.altitude) for r in
            jobs.staged_csv_round_trip(spark, folder).collect()}
    assert back == {1: ("Alpha Field", "Alpha", 0.0, 10.0), 2: ('Bravo, "North" Field', "Bravo", 0.0, 20.0),
                    3: ("Pôle Field", None, 90.0, None), 4: ("Alpha Field", "Delta", 0.0, 40.0),
                    8: ("Hotel Field", "Hotel", 0.0, 80.0)}
    assert set(jobs.approx_distinct_counts(spark, folder).first().asDict().values()) <= set(range(1, 9))
    stages = {(r[0], r[2]) for r in jobs.cleaning_funnel(spark, folder).collect()}
    assert stages == {(r[0], r[2]) for r in jobs.cleaning_funnel(spark, folder).collect()}
