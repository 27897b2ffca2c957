"""Histories from the download log: which daily files count, and how airport records change from file to file.

Every file is looked into once. What stands against it is stored with its size, so
that a daily run parses only files that are new or have grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroute.operators import feeds as fd
from skyroute.operators.cleaning import airport_stage_metrics, clean_airports, route_stage_metrics
from skyroute.schemas import AIRPORT_COLUMNS

SIZE = ["fetch_id", "lines", "bytes"]
INSPECTED_SCHEMA = "fetch_id bigint, lines bigint, bytes bigint, malformed boolean, fault string"
VERSION_COLUMNS = ["mirror", *AIRPORT_COLUMNS, "valid_from", "valid_to"]
VERSIONS_SCHEMA = ("mirror string, airport_id bigint, name string, city string, country string, iata string, "
                   "icao string, latitude double, longitude double, altitude double, valid_from timestamp, "
                   "valid_to timestamp, merged_until timestamp, merged_files bigint")


def inspect_files(fetches: DataFrame, lines: DataFrame, files: DataFrame) -> DataFrame:
    """What stands against each of ``files`` (``fetch_id, lines, bytes``): ``malformed`` and ``fault``.

    ``malformed`` says that a line has too many fields or an open quote. ``fault`` names the
    cleaning gate that the file's rows would fail, and is null for a sound file.
    """
    wanted = fetches.join(files.select("fetch_id"), "fetch_id", "left_semi")
    malformed = F.bool_or(~F.col("well_formed")).alias("malformed")
    airports = fd.parse_airport_lines(wanted, lines).groupBy("fetch_id").agg(malformed, *airport_stage_metrics())
    routes = fd.parse_route_lines(wanted, lines).groupBy("fetch_id").agg(malformed, *route_stage_metrics())
    airport_fault = (F.when(F.col("id_and_name") == 0, "airports_id_and_name").when(F.col("bad_id") > 0, "airports_id")
                     .when(F.col("coordinates") == 0, "airports_coordinates"))
    route_fault = F.when(F.col("both_ids") == 0, "routes_both_ids").when(F.col("numeric_ids") == 0, "routes_numeric_ids")
    found = airports.select("fetch_id", "malformed", airport_fault.alias("fault")).unionByName(
        routes.select("fetch_id", "malformed", route_fault.alias("fault")))
    # A file of blank lines only has no parsed row.
    return files.join(found, "fetch_id", "left").select(
        *SIZE, F.coalesce("malformed", F.lit(False)).alias("malformed"),
        F.when(F.col("malformed").isNull(), "blank_lines_only").otherwise(F.col("fault")).alias("fault"))


def daily_files(fetches: DataFrame, inspected: DataFrame) -> DataFrame:
    """The file that counts for each mirror, dataset and scheduled day, with its size and ``fault``.

    Of a day's files without a malformed line the latest finished one counts, then the
    highest id. If it has a fault, no other attempt replaces it.
    """
    usable = fd.with_mirror(fetches).join(inspected.where("not malformed"), "fetch_id")
    best = usable.groupBy("mirror", "dataset", "scheduled_for").agg(
        F.max(F.struct("fetched_at", *SIZE, "fault")).alias("b"))
    return best.select("mirror", "dataset", "scheduled_for", *[f"b.{c}" for c in SIZE], "b.fault")


def airport_files(daily: DataFrame) -> DataFrame:
    """The sound airport files of :func:`daily_files`, numbered per mirror in day order."""
    seq = F.row_number().over(Window.partitionBy("mirror").orderBy("scheduled_for"))
    return daily.where("dataset = 'airports' and fault is null").select(
        "mirror", "scheduled_for", *SIZE, seq.alias("seq"))


def merge_airport_files(fetches: DataFrame, lines: DataFrame, files: DataFrame, done: DataFrame,
                        stored: DataFrame) -> DataFrame:
    """The stored airport versions with every file merged that they don't cover yet.

    A version is an unbroken run of files that hold an airport with the same record; it
    ends at the first file after the run. ``files`` comes from :func:`feeds.marked_files`
    and ``done`` from :func:`feeds.merged_files`; a mirror missing in ``done`` starts
    anew. Open versions stand for their mirror's last merged file, ended ones stay as they are.
    """
    fresh = files.join(done, "mirror", "left").where("done is null or seq > done").select(
        "fetch_id", "mirror", "seq", "scheduled_for")
    wanted = fetches.join(fresh.select("fetch_id"), "fetch_id", "left_semi")
    raw = fd.parse_airport_lines(wanted, lines).join(fresh, "fetch_id")
    of_file = ["mirror", "seq", "scheduled_for"]
    record = AIRPORT_COLUMNS[1:]
    new = clean_airports(raw, keep=(*of_file, "line_no")).groupBy(*of_file, "airport_id").agg(
        F.max_by(F.struct(*record), "line_no").alias("r")).select(
        "mirror", "seq", "airport_id", *[f"r.{c}" for c in record], F.col("scheduled_for").alias("valid_from"))

    known = stored.join(done, "mirror")
    standing = known.where("valid_to is null").select(
        "mirror", F.col("done").alias("seq"), *AIRPORT_COLUMNS, "valid_from")
    version = ["mirror", *AIRPORT_COLUMNS]
    run = F.col("seq") - F.row_number().over(Window.partitionBy(*version).orderBy("seq"))
    runs = new.unionByName(standing).withColumn("run", run).groupBy(*version, "run").agg(
        F.min("valid_from").alias("valid_from"), F.max("seq").alias("seq"))
    after = files.select("mirror", (F.col("seq") - 1).alias("seq"), F.col("scheduled_for").alias("valid_to"))
    versions = runs.join(after, ["mirror", "seq"], "left").select(*VERSION_COLUMNS).unionByName(
        known.where("valid_to is not null").select(*VERSION_COLUMNS))
    return versions.join(fd.newest_marks(files), "mirror")


def network_days(fetches: DataFrame, daily: DataFrame) -> DataFrame:
    """Every mirror and scheduled day of the log with its two files, or why it has no network.

    ``files`` names both files and their sizes, ``left_out`` all reasons against the day (null
    if there are none); ``airport_file`` and ``route_file`` are the attempts to build it from.
    """
    day = ["mirror", "scheduled_for"]
    days = fd.with_mirror(fetches).select(*day).distinct()
    for dataset in ("airports", "routes"):
        days = days.join(daily.where(F.col("dataset") == dataset).select(
            *day, F.struct(*SIZE, "fault").alias(dataset)), day, "left")
    reasons = F.concat_ws(
        ", ", F.when(F.col("airports").isNull(), "no_airport_file"), F.when(F.col("routes").isNull(), "no_route_file"),
        "airports.fault", "routes.fault")
    return days.select(
        *day, F.to_json(F.struct("airports", "routes")).alias("files"), F.nullif(reasons, F.lit("")).alias("left_out"),
        F.col("airports.fetch_id").alias("airport_file"), F.col("routes.fetch_id").alias("route_file"))
