"""Jobs that keep the past: airport records by date, and the route network of every day.

Both store their result as a table and parse only files that it doesn't cover yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.operators import feeds as fd
from skyroute.operators import history as hs
from skyroute.operators.cleaning import clean_airports, clean_routes
from skyroute.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, lookup_join
from skyroute.plans.analysis import SUMMARY_COLUMNS, network_summary
from skyroute.plans.feed_jobs import load_feeds, merged_table
from skyroute.plans.refresh import with_retries
from skyroute.session import materialize, warehouse_dir
from skyroute.sources.published import TableMissingError, current_path, publish_table
from skyroute.sources.raw import BUILD_RULES, LINES_TABLE, table_path

AIRPORT_VERSIONS = "airport_versions"
NETWORK_DAYS = "network_days"
DAY = ["mirror", "scheduled_for"]


def _stamp(base_dir: str) -> str:
    return f"rules {BUILD_RULES};{table_path(base_dir, LINES_TABLE)}"


def _stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    try:
        return spark.read.parquet(current_path(spark, warehouse_dir(spark), name, _stamp(base_dir)))
    except TableMissingError:
        return None


def _publish(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    spark = df.sparkSession
    return spark.read.parquet(publish_table(df, warehouse_dir(spark), name, stamp=_stamp(base_dir)).path)


def inspected_files(spark: SparkSession, base_dir: str, fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """:func:`history.inspect_files` for every passing file; only new or grown ones are parsed."""
    passing = materialize(fd.file_checks(fetches, lines).where("passed").select(*hs.SIZE))
    stored = _stored(spark, base_dir, "inspected_files")
    if stored is None:
        stored = spark.createDataFrame([], hs.INSPECTED_SCHEMA)
    known = stored.join(passing, hs.SIZE, "left_semi")
    new = passing.join(known, hs.SIZE, "left_anti")
    if new.isEmpty():
        return known
    return _publish(known.unionByName(hs.inspect_files(fetches, lines, new)), base_dir, "inspected_files")


def _daily(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    fetches, lines = load_feeds(spark, base_dir)
    inspected = with_retries(lambda: inspected_files(spark, base_dir, fetches, lines), "inspect files")
    return fetches, lines, hs.daily_files(fetches, inspected)


def airport_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each airport's record stood on any day: one row per version, with the days it is valid from and to."""
    fetches, lines, daily = _daily(spark, base_dir)
    return with_retries(lambda: merged_table(
        spark, base_dir, AIRPORT_VERSIONS, hs.VERSIONS_SCHEMA, hs.airport_files(daily),
        lambda files, done, stored: hs.merge_airport_files(fetches, lines, files, done, stored)),
        "merge airport versions").select(*hs.VERSION_COLUMNS)


def summarize_days(fetches: DataFrame, lines: DataFrame, days: DataFrame,
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The network summary of each of ``days``, built from that day's ``airport_file`` and ``route_file`` only.

    All days are built in one set of joins, on the day's route file and the airport id.
    A day on which no route has both its airports gives no row.
    """
    files = days.select(F.explode(F.array("airport_file", "route_file")).alias("fetch_id"),
                        *DAY, F.col("route_file").alias("day"))
    wanted = fetches.join(files, "fetch_id", "left_semi")
    airports = clean_airports(fd.parse_airport_lines(wanted, lines).join(files, "fetch_id"), keep=("day",))
    places = materialize(airports.select(F.struct("day", "airport_id").alias("place"), "country", "latitude", "longitude"))
    rows = places.count()
    # Stored, since past the broadcast bound frequent airports are counted for each end before the joins.
    routes = parsed = materialize(clean_routes(
        fd.parse_route_lines(wanted, lines).join(files, "fetch_id"), keep=(*DAY, "day")).select(
        *DAY, "day", "airline", "source_airport_id", "dest_airport_id", "stops"))
    for role in ("source", "dest"):
        end = F.struct("day", F.col(f"{role}_airport_id").alias("airport_id"))
        ends = places.select("place", *[F.col(c).alias(f"{role}_{c}") for c in places.columns[1:]])
        routes = lookup_join(routes.withColumn("end", end), ends, "end", "place", "inner", rows, max_broadcast_rows,
                             counted=parsed.select(end.alias("end"))).drop("end")
    return network_summary(routes, tuple(DAY))


def stored_network_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table of all mirrors' days, brought up to date: their summaries, or why they have none.

    Only days whose files are new, late or changed are built; all other rows are kept.
    """
    fetches, lines, daily = _daily(spark, base_dir)
    days = materialize(hs.network_days(fetches, daily))
    stored = _stored(spark, base_dir, NETWORK_DAYS)
    if stored is None:
        same, due = None, days
    else:
        same = stored.join(days, [*DAY, "files"], "left_semi")
        due = days.join(stored, [*DAY, "files"], "left_anti")
        if due.isEmpty() and stored.join(days, DAY, "left_anti").isEmpty():
            return stored

    def build() -> DataFrame:
        summaries = summarize_days(fetches, lines, due.where("left_out is null"))
        built = due.join(summaries, DAY, "left").select(
            *DAY, "files", F.coalesce("left_out", F.when(F.col("total_routes").isNull(), "no_complete_route"))
            .alias("left_out"), *SUMMARY_COLUMNS)
        return _publish(built if same is None else same.unionByName(built), base_dir, NETWORK_DAYS)

    return with_retries(build, "build network days")


def network_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The network summary of every mirror and past day, from the files scheduled for that day."""
    return stored_network_days(spark, base_dir).where("left_out is null").select(*DAY, *SUMMARY_COLUMNS)


def network_days_left_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each mirror's days that the network history lacks, with all reasons."""
    return stored_network_days(spark, base_dir).where("left_out is not null").select(*DAY, "left_out")
