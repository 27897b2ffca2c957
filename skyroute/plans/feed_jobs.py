"""Jobs over the download log: ``feed_fetches`` and ``feed_lines`` of a folder of tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.operators import feeds as fd
from skyroute.operators.cleaning import CleaningError, bad_airport_id, clean_airports, clean_routes
from skyroute.operators.enrich import airports_for_role
from skyroute.operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from skyroute.schemas import AIRPORT_RAW_COLUMNS, MERGED_COLUMNS, ROLE_COLUMNS, ROUTE_RAW_COLUMNS
from skyroute.session import materialize, warehouse_dir
from skyroute.sources.published import TableMissingError, current_path, publish_table
from skyroute.sources.raw import FETCHES_TABLE, LINES_TABLE, spread, table_path


MIRROR_ROUTES = "mirror_routes"
_ROLE_SOURCES = [src for src, _ in ROLE_COLUMNS]


def load_feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(feed_fetches, feed_lines)`` of a folder of tables."""
    return (spark.read.parquet(table_path(base_dir, FETCHES_TABLE)),
            spread(spark.read.parquet(table_path(base_dir, LINES_TABLE))))


def _checked(spark: SparkSession, base_dir: str):
    fetches, lines = load_feeds(spark, base_dir)
    return fetches, lines, fd.file_checks(fetches, lines)


def feed_file_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every download attempt checked: finished, status 200, at least 1,000 bytes and 100 lines."""
    return _checked(spark, base_dir)[2]


def latest_passing_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mirror and dataset, the latest attempt that passes the file checks."""
    fetches, _, checks = _checked(spark, base_dir)
    return fd.latest_passing_fetch(fetches, checks)


def daily_feed_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scheduled day, mirror and dataset: attempts, failures, late finishes, any pass."""
    fetches, _, checks = _checked(spark, base_dir)
    return fd.daily_feed_status(fetches, checks)


def declared_length_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed downloads whose received bytes differ from the declared length."""
    fetches, _, checks = _checked(spark, base_dir)
    return fd.declared_length_mismatch(fetches, checks)


def parse_airport_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airport file lines split into the 14 airport fields."""
    fetches, lines = load_feeds(spark, base_dir)
    return fd.parse_airport_lines(fetches, lines)


def parse_route_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route file lines split into the 9 route fields."""
    fetches, lines = load_feeds(spark, base_dir)
    return fd.parse_route_lines(fetches, lines)


def route_snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes appearing or disappearing between consecutive passing route files."""
    fetches, lines, checks = _checked(spark, base_dir)
    return fd.route_snapshot_changes(fetches, lines, checks)


def route_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mirror and route: first and last day served, and on how many days."""
    fetches, lines, checks = _checked(spark, base_dir)
    return fd.route_lifetimes(fetches, lines, checks)


def route_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long new routes last: the share that survives each number of days."""
    fetches, lines, checks = _checked(spark, base_dir)
    return fd.route_survival(fetches, lines, checks)


def merged_table(spark: SparkSession, base_dir: str, name: str, schema: str, files: DataFrame,
                 merge: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """The stored table ``name`` of the folder's mirrors, with new daily ``files`` merged into it.

    ``merge`` gets the marked files, the number of the last merged one for each mirror
    and the stored rows. A run without news stores nothing.
    """
    root, stamp = warehouse_dir(spark), table_path(base_dir, LINES_TABLE)
    try:
        stored = spark.read.parquet(current_path(spark, root, name, stamp))
    except TableMissingError:
        stored = spark.createDataFrame([], schema)
    files = materialize(fd.marked_files(files))
    marks = ["mirror", *fd.MERGED_MARKS]
    due, held = fd.newest_marks(files), stored.select(*marks).distinct()
    if due.join(held, marks, "left_anti").isEmpty() and held.join(due, marks, "left_anti").isEmpty():
        return stored
    merged = merge(files, materialize(fd.merged_files(files, stored)), stored)
    return spark.read.parquet(publish_table(merged, root, name, stamp=stamp).path)


def incremental_route_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored per-route table of the folder's mirrors, with new daily route files merged into it.

    Only files that the table doesn't hold yet are parsed, and a run without new
    files stores nothing.
    """
    fetches, lines, checks = _checked(spark, base_dir)
    return merged_table(
        spark, base_dir, MIRROR_ROUTES, fd.STORED_SCHEMA, fd.used_route_files(fetches, checks),
        lambda files, done, stored: fd.merge_new_files(fetches, lines, files, done, stored)).select(*fd.UPSERT_COLUMNS)


def rejected_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Downloaded files that hold a malformed line, with the first one; all such lines are stored."""
    fetches, lines = load_feeds(spark, base_dir)
    published = publish_table(fd.malformed_lines(fetches, lines),
                              f"{warehouse_dir(spark)}/quarantine", "malformed_lines")
    return fd.rejected_files(fetches, spark.read.parquet(published.path))


# ---------------------------------------------------------------- per-mirror snapshot build

def latest_complete_files(fetches: DataFrame, lines: DataFrame, checks: DataFrame) -> DataFrame:
    """Per mirror and dataset, the latest attempt that passes the checks and has no malformed line."""
    airports = fd.parse_airport_lines(fetches, lines).select("fetch_id", "well_formed")
    routes = fd.parse_route_lines(fetches, lines).select("fetch_id", "well_formed")
    malformed = airports.unionByName(routes).where(~F.col("well_formed")).select("fetch_id").distinct()
    good = checks.where("passed").join(malformed, "fetch_id", "left_anti")
    return fd.latest_passing_fetch(fetches, good)


def chosen_files(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """``mirror, dataset, fetch_id`` of :func:`latest_complete_files`, stored for repeated use."""
    checks = fd.file_checks(fetches, lines)
    return materialize(latest_complete_files(fetches, lines, checks).select("mirror", "dataset", "fetch_id"))


def mirror_airports(fetches: DataFrame, lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """The clean airports of each mirror's chosen airport file, with ``mirror``.

    A non-numeric airport id on a named row stops the build, naming the mirror.
    """
    files = chosen.where(F.col("dataset") == "airports").select("fetch_id", "mirror")
    wanted = fetches.join(files, "fetch_id", "left_semi")
    raw = materialize(fd.parse_airport_lines(wanted, lines).join(files, "fetch_id")
                      .select("mirror", *AIRPORT_RAW_COLUMNS))
    bad = raw.where(bad_airport_id()).agg(
        F.count_distinct("mirror").alias("mirrors"), F.min("mirror").alias("first")).first()
    if bad["mirrors"]:
        raise CleaningError(f"airports_id: non-numeric airport ids in the files of {bad['mirrors']} "
                            f"mirrors, such as {bad['first']}")
    return clean_airports(raw, keep=("mirror",))


def feed_snapshot_build(fetches: DataFrame, lines: DataFrame,
                        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Each mirror's merged route table from its latest complete airport and route files.

    The chosen files are parsed, cleaned with the airport and route rules and
    joined within their mirror (mirror plus airport id is the join key).
    """
    chosen = chosen_files(fetches, lines)
    airports = mirror_airports(fetches, lines, chosen)
    r_files = chosen.where(F.col("dataset") == "routes").select("fetch_id", "mirror")
    wanted = fetches.join(r_files, "fetch_id", "left_semi")
    routes_raw = fd.parse_route_lines(wanted, lines).join(r_files, "fetch_id") \
        .select("mirror", *ROUTE_RAW_COLUMNS)
    routes = clean_routes(routes_raw, keep=("mirror",))
    small = airports.count() <= max_broadcast_rows

    def side(role: str) -> DataFrame:
        roles = airports_for_role(airports, role).columns[1:]
        s = airports.select(F.col("mirror").alias("__m"), F.col("airport_id").alias("__id"),
                            *[F.col(src).alias(dst) for src, dst in zip(_ROLE_SOURCES, roles)])
        return F.broadcast(s) if small else s

    src, dst = side("source"), side("dest")
    joined = routes.join(
        src, (routes["mirror"] == src["__m"]) & (routes["source_airport_id"] == src["__id"])
    ).drop("__m", "__id")
    joined = joined.join(
        dst, (joined["mirror"] == dst["__m"]) & (joined["dest_airport_id"] == dst["__id"])
    ).drop("__m", "__id")
    return joined.select("mirror", *MERGED_COLUMNS)


def feed_snapshot_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild every mirror's merged route table and replace the stored snapshot completely."""
    fetches, lines = load_feeds(spark, base_dir)
    snapshot = feed_snapshot_build(fetches, lines)
    published = publish_table(snapshot, warehouse_dir(spark), "mirror_routes_merged")
    return spark.read.parquet(published.path)

