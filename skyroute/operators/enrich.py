"""Attaching airports to routes, distances, and the routes the joins drop.

The published table pairs each clean route with every airport row holding its
source id and every airport row holding its destination id (two inner joins),
so repeated routes stay repeated and a repeated airport id multiplies its routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.functions.geo import haversine_km
from skyroute.functions.nulls import null_token
from skyroute.functions.numbers import parse_truncated_long
from skyroute.operators.cleaning import UNKNOWN_AIRLINE
from skyroute.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, busy_join, lookup_join
from skyroute.schemas import MERGED_COLUMNS, ROLE_COLUMNS, ROUTE_COLUMNS
from skyroute.session import materialize


def airports_for_role(airports: DataFrame, role: str) -> DataFrame:
    """The airport columns renamed for one end of a route (``source`` or ``dest``).

    ``name`` becomes ``<role>_airport_name``; the id stays as the join key.
    """
    return airports.select(
        F.col("airport_id"),
        *[F.col(src).alias(f"{role}_{alias}") for src, alias in ROLE_COLUMNS],
    )


def merge_routes(routes: DataFrame, airports: DataFrame, airport_rows: int | None = None,
                 max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The 22-column published route table: routes with both ends' airports attached.

    ``airport_rows`` is the clean airport count from the cleaning gate; it
    decides between broadcasting the airports and a salted shuffle join. In a
    shuffle join destinations come first, since departures gather at fewer
    airports: most routes then find their source without another shuffle.
    """
    routes = routes.select(*ROUTE_COLUMNS)
    sources = airports_for_role(airports, "source")

    def with_dest(rows: DataFrame) -> DataFrame:
        return lookup_join(rows, airports_for_role(airports, "dest"), "dest_airport_id", "airport_id", "inner",
                           airport_rows, max_broadcast_rows, counted=routes)

    small = airport_rows is not None and airport_rows <= max_broadcast_rows
    merged = None if small or routes.isStreaming else busy_join(
        routes, sources, "source_airport_id", "airport_id", routes, max_broadcast_rows, with_dest)
    if merged is None:
        merged = with_dest(lookup_join(routes, sources, "source_airport_id", "airport_id", "inner",
                                       airport_rows, max_broadcast_rows))
    return merged.select(*MERGED_COLUMNS)


def with_distance(merged: DataFrame) -> DataFrame:
    """The published rows with ``distance_km``, the great-circle distance between the ends."""
    return merged.withColumn(
        "distance_km",
        haversine_km(F.col("source_latitude"), F.col("source_longitude"),
                     F.col("dest_latitude"), F.col("dest_longitude")),
    )


def orphan_flags(routes: DataFrame, airports: DataFrame, airport_rows: int | None = None,
                 max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Every row of ``routes`` with ``missing_source`` and ``missing_dest`` flags.

    Matching uses the distinct airport ids, so repeated ids never multiply a route. Of many
    airports, those that routes name but ``airports`` lacks are found first: they are few, and
    the routes need not be shuffled to look them up.
    """
    ids = airports.select("airport_id").distinct()
    few = airport_rows is not None and airport_rows <= max_broadcast_rows
    if not few:
        named = routes.select(F.explode(F.array("source_airport_id", "dest_airport_id")).alias("airport_id")).distinct()
        ids = materialize(named.where("airport_id is not null").join(ids, "airport_id", "left_anti"))
        airport_rows = ids.count()
    flagged = routes
    for role in ("source", "dest"):
        found = ids.select("airport_id", F.lit(True).alias(f"__{role}"))
        flagged = lookup_join(flagged, found, f"{role}_airport_id", "airport_id",
                              "left", airport_rows, max_broadcast_rows, counted=routes)

    def missing(role: str) -> F.Column:
        looked_up = F.col(f"__{role}").isNull() if few else (
            F.col(f"__{role}").isNotNull() | F.col(f"{role}_airport_id").isNull())
        return looked_up.alias(f"missing_{role}")

    return flagged.select(*routes.columns, missing("source"), missing("dest"))


def orphan_routes(routes: DataFrame, airports: DataFrame, airport_rows: int | None = None) -> DataFrame:
    """Clean routes dropped by the joins, with which end lacks an airport."""
    return orphan_flags(routes, airports, airport_rows).where(
        F.col("missing_source") | F.col("missing_dest")
    )


def orphan_audit(routes: DataFrame, airports: DataFrame, airport_rows: int | None = None) -> DataFrame:
    """One row: routes without a source airport, without a destination airport, and either.

    Routes are counted per pair of airports first, so only distinct pairs are looked up.
    """
    pairs = routes.groupBy("source_airport_id", "dest_airport_id").agg(F.count(F.lit(1)).alias("routes"))
    flags = orphan_flags(pairs, airports, airport_rows)

    def routes_where(missing):
        return F.coalesce(F.sum(F.when(missing, F.col("routes"))), F.lit(0))

    return flags.agg(
        routes_where(F.col("missing_source")).alias("no_source"),
        routes_where(F.col("missing_dest")).alias("no_dest"),
        routes_where(F.col("missing_source") | F.col("missing_dest")).alias("either"),
    )


def routes_to_recover(raw: DataFrame, airports: DataFrame, airport_rows: int | None = None) -> DataFrame:
    """The raw routes with an end whose id is missing, bad or held by no airport; ids are plain numbers."""
    ends = ("source_airport_id", "dest_airport_id")
    typed = raw.withColumns({end: parse_truncated_long(end) for end in ends})
    return orphan_routes(typed, airports, airport_rows).select(
        *[F.col(c).cast("string") for c in raw.columns])


def recover_routes(raw: DataFrame, airports: DataFrame, airport_rows: int | None = None) -> DataFrame:
    """Every raw route with the airports found for its ends, by id or else by airport code.

    Beside the typed route columns, ``source_by_code`` and ``dest_by_code`` say which
    ends were found by code; an end that isn't found has a null airport id. A code
    counts only if exactly one airport id holds it as its IATA or ICAO code.
    """
    ids = airports.select("airport_id").distinct()
    codes = airports.select("airport_id", F.explode(F.array("iata", "icao")).alias("code")).where(
        F.col("code").isNotNull()).groupBy("code").agg(
        F.min("airport_id").alias("found"), F.max("airport_id").alias("other")).where(
        F.col("found") == F.col("other")).select("code", "found")
    found = raw.select(
        F.coalesce(null_token("airline"), F.lit(UNKNOWN_AIRLINE)).alias("airline"),
        parse_truncated_long("airline_id").alias("airline_id"),
        F.coalesce(parse_truncated_long("stops"), F.lit(0).cast("long")).alias("stops"),
        null_token("equipment").alias("equipment"),
        *[parse_truncated_long(f"{role}_airport_id").alias(f"{role}_id") for role in ("source", "dest")],
        *[null_token(f"{role}_airport").alias(f"{role}_code") for role in ("source", "dest")])
    for role in ("source", "dest"):
        known = ids.select("airport_id", F.col("airport_id").alias(f"{role}_known"))
        coded = codes.select("code", F.col("found").alias(f"{role}_found"))
        found = lookup_join(found, known, f"{role}_id", "airport_id", "left", airport_rows)
        found = lookup_join(found, coded, f"{role}_code", "code", "left",
                            None if airport_rows is None else 2 * airport_rows)
    return found.select(
        "airline", "airline_id",
        *[F.coalesce(f"{role}_known", f"{role}_found").alias(f"{role}_airport_id") for role in ("source", "dest")],
        "stops", "equipment",
        *[(F.col(f"{role}_known").isNull() & F.col(f"{role}_found").isNotNull()).alias(f"{role}_by_code")
          for role in ("source", "dest")])
