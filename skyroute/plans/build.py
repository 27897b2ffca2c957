"""The build of the published route table: clean both inputs, gate, then join.

``build_routes`` runs the cleaning gates (two small aggregates over pruned
scans) and returns lazy DataFrames for everything downstream. The airport count
from the gate is the proven size bound that decides whether airports are
broadcast into the route joins.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import Observation

from skyroute.operators.cleaning import (
    CleaningError, check_airports, check_routes, clean_airports, clean_routes,
    clean_routes_counted, validate_route_counts,
)
from skyroute.operators.enrich import merge_routes, with_distance
from skyroute.operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from skyroute.schemas import NULL_TOKENS, PUBLISHED_TABLE
from skyroute.session import warehouse_dir
from skyroute.sources.published import (
    Published, TableMissingError, current_path, publish_table,
)
from skyroute.sources.raw import (
    AIRPORTS_TABLE, ROUTES_TABLE, input_stamp, load_raw_tables, table_path,
)


@dataclass
class RouteBuild:
    """The inputs, cleaned tables, gate counts and published rows of one build."""

    airports_raw: DataFrame
    routes_raw: DataFrame
    airports: DataFrame
    routes: DataFrame
    airport_counts: dict
    route_counts: dict
    merged: DataFrame

    @property
    def airport_rows(self) -> int:
        return int(self.airport_counts["coordinates"])

    def distances(self) -> DataFrame:
        """The published rows with ``distance_km``."""
        return with_distance(self.merged)


def build_routes(airports_raw: DataFrame, routes_raw: DataFrame,
                 max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                 require_merged: bool = False,
                 text_tokens: tuple[str, ...] = NULL_TOKENS) -> RouteBuild:
    """Clean both raw inputs behind their gates and join them into the published rows.

    Raises :class:`CleaningError` naming the stage when a gate fails. With
    ``require_merged`` the joined result is also checked to hold a row.
    ``text_tokens`` says which texts count as missing in text columns.
    """
    airport_counts = check_airports(airports_raw, text_tokens)
    route_counts = check_routes(routes_raw)
    airports = clean_airports(airports_raw, text_tokens=text_tokens)
    routes = clean_routes(routes_raw, text_tokens=text_tokens)
    merged = merge_routes(routes, airports, airport_counts["coordinates"], max_broadcast_rows)
    if require_merged and merged.isEmpty():
        raise CleaningError("merged: no route has an airport at both ends")
    return RouteBuild(airports_raw, routes_raw, airports, routes,
                      airport_counts, route_counts, merged)


def build_from_folder(spark: SparkSession, base_dir: str, **kwargs) -> RouteBuild:
    """:func:`build_routes` over the airports_dat and routes_dat tables of a folder."""
    airports_raw, routes_raw = load_raw_tables(spark, base_dir)
    return build_routes(airports_raw, routes_raw, **kwargs)


def publish_routes(airports_raw: DataFrame, routes_raw: DataFrame, root: str, stamp: str = "",
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> tuple[Published, RouteBuild]:
    """Clean, join and publish in one pass over the routes.

    The airport gate runs first (its count decides the join strategy). The
    route gate's counts are collected by an observation on the raw routes
    while the table is written, and checked, together with a non-empty result,
    before the new version becomes current; a failed gate leaves the previous
    version in place. The routes are therefore read once, not once per gate.
    """
    airport_counts = check_airports(airports_raw)
    airports = clean_airports(airports_raw)
    seen = Observation(f"route_gate_{uuid.uuid4().hex}")
    routes = clean_routes_counted(routes_raw, seen)
    merged = merge_routes(routes, airports, airport_counts["coordinates"], max_broadcast_rows)
    route_counts: dict = {}

    def gates(rows: int) -> None:
        route_counts.update(validate_route_counts(seen.get))
        if rows == 0:
            raise CleaningError("merged: no route has an airport at both ends")

    published = publish_table(merged, root, PUBLISHED_TABLE, stamp=stamp, check=gates)
    build = RouteBuild(airports_raw, routes_raw, airports, clean_routes(routes_raw),
                       airport_counts, route_counts, merged)
    return published, build


def publish_folder(spark: SparkSession, base_dir: str,
                   root: str | None = None) -> tuple[Published, RouteBuild]:
    """Build from a folder's raw tables and publish the route table, stamped with its inputs.

    Returns the publication and the build, whose gate counts and cleaned
    tables later reports reuse instead of cleaning the inputs again.
    """
    root = root or warehouse_dir(spark)
    stamp = input_stamp(spark, [table_path(base_dir, AIRPORTS_TABLE), table_path(base_dir, ROUTES_TABLE)])
    airports_raw, routes_raw = load_raw_tables(spark, base_dir)
    return publish_routes(airports_raw, routes_raw, root, stamp)


def publish_build(spark: SparkSession, base_dir: str, root: str | None = None) -> Published:
    """Build from a folder's raw tables and publish the route table, stamped with its inputs."""
    return publish_folder(spark, base_dir, root)[0]


def stored_routes(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame | None:
    """The published route table for a folder's raw tables, or None where it is out of date."""
    stamp = input_stamp(spark, [table_path(base_dir, AIRPORTS_TABLE), table_path(base_dir, ROUTES_TABLE)])
    try:
        return spark.read.parquet(current_path(spark, root or warehouse_dir(spark), PUBLISHED_TABLE, stamp))
    except TableMissingError:
        return None


def published_routes(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The published route table for a folder's raw tables, rebuilt only when it is out of date.

    The newest version is reused that was built from the same input files
    (same paths, sizes and modification times); otherwise the build runs with
    its gates and a new version is published first.
    """
    stored = stored_routes(spark, base_dir, root)
    return stored if stored is not None else spark.read.parquet(publish_build(spark, base_dir, root).path)
