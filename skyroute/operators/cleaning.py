"""Cleaning of the raw airport and route files into typed tables.

Each rule is a built-in column expression, so cleaning is one narrow projection
and filter over the scan: no shuffle, whole-stage code generation, and the
filters sit directly above the reader. Row counts per rule come from a single
conditional aggregate per input instead of one count per step.

Airports, in order: drop rows whose id or name is null; fail the run if any
remaining id is not a number; truncate the id; parse latitude, longitude and
altitude (bad values become null); drop rows without both coordinates.

Routes, in order: drop rows without both airport ids; drop rows where either id
is not a number; truncate both; stops parsed and truncated, missing or bad
becomes 0; a missing airline becomes ``Unknown``; airline_id parsed and
truncated, null when bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.functions.nulls import is_present, null_token
from skyroute.functions.numbers import parse_double, parse_truncated_long
from skyroute.schemas import (
    AIRPORT_COLUMNS, AIRPORT_RAW_COLUMNS, NULL_TOKENS, ROUTE_COLUMNS, ROUTE_RAW_COLUMNS,
)


class CleaningError(ValueError):
    """Raised when a cleaning gate fails; the message names the stage."""


# Steps of the airport and route funnels: (step number, step name).
AIRPORT_STEPS = [(1, "read"), (2, "id_and_name"), (3, "coordinates")]
ROUTE_STEPS = [(1, "read"), (2, "both_ids"), (3, "numeric_ids")]
MERGED_STEPS = [(1, "cleaned_routes"), (2, "complete")]

UNKNOWN_AIRLINE = "Unknown"


# ---------------------------------------------------------------- airports

def bad_airport_id() -> Column:
    """True for a row with an id and a name whose id is not a number (the run-stopping rule)."""
    return is_present("airport_id") & is_present("name") & parse_truncated_long("airport_id").isNull()


def _airport_flags(text_tokens: tuple[str, ...]) -> dict[str, Column]:
    has_id_name = is_present("airport_id") & is_present("name", text_tokens)
    id_value = parse_truncated_long("airport_id")
    has_coords = parse_double("latitude").isNotNull() & parse_double("longitude").isNotNull()
    return {"has_id_name": has_id_name, "id_value": id_value, "has_coords": has_coords}


def clean_airports(raw: DataFrame, keep: tuple[str, ...] = (),
                   text_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Typed airports (9 columns, after any ``keep`` columns) from raw airport fields.

    The run-stopping gate is not applied here.

    Rows whose id is not a number are left out here; :func:`airport_stage_counts`
    counts them so that the caller can stop the run instead (see ``check_airports``).
    Numbers are parsed from the raw text (no null token is a number), and null
    tokens are turned into nulls only in the kept text columns, where ``text_tokens``
    says which texts count as missing.
    """
    flags = _airport_flags(text_tokens)
    return (
        raw.where(flags["has_id_name"])
        .select(
            *keep,
            flags["id_value"].alias("airport_id"),
            *[null_token(c, text_tokens).alias(c) for c in ("name", "city", "country", "iata", "icao")],
            parse_double("latitude").alias("latitude"),
            parse_double("longitude").alias("longitude"),
            parse_double("altitude").alias("altitude"),
        )
        .where(
            F.col("airport_id").isNotNull()
            & F.col("latitude").isNotNull()
            & F.col("longitude").isNotNull()
        )
        .select(*keep, *AIRPORT_COLUMNS)
    )


def airport_stage_metrics(text_tokens: tuple[str, ...] = NULL_TOKENS) -> list[Column]:
    """Aggregate expressions for ``read``, ``id_and_name``, ``bad_id`` and ``coordinates``.

    ``coordinates`` counts rows with an id, a name and both coordinates among
    rows whose id is a number.
    """
    flags = _airport_flags(text_tokens)
    return [
        F.count(F.lit(1)).alias("read"),
        F.count_if(flags["has_id_name"]).alias("id_and_name"),
        F.count_if(flags["has_id_name"] & flags["id_value"].isNull()).alias("bad_id"),
        F.count_if(
            flags["has_id_name"] & flags["id_value"].isNotNull() & flags["has_coords"]
        ).alias("coordinates"),
    ]


def airport_stage_counts(raw: DataFrame, text_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """One row with the counts of :func:`airport_stage_metrics`."""
    return raw.agg(*airport_stage_metrics(text_tokens))


def rejected_airports(raw: DataFrame) -> DataFrame:
    """Raw airport rows that cleaning removes, unchanged, with the first rule that removed each."""
    raw = raw.select(*AIRPORT_RAW_COLUMNS)
    reason = (
        F.when(~(is_present("airport_id") & is_present("name")), F.lit("missing_id_or_name"))
        .when(parse_truncated_long("airport_id").isNull(), F.lit("bad_id"))
        .when(parse_double("latitude").isNull() | parse_double("longitude").isNull(),
              F.lit("missing_coordinates"))
    )
    return raw.select(*AIRPORT_RAW_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def check_airports(raw: DataFrame, text_tokens: tuple[str, ...] = NULL_TOKENS) -> dict[str, int]:
    """Run the airport gates; return the stage counts or raise :class:`CleaningError`."""
    row = airport_stage_counts(raw, text_tokens).first()
    counts = row.asDict()
    if counts["read"] == 0:
        raise CleaningError("airports_read: the airport input has no rows")
    if counts["id_and_name"] == 0:
        raise CleaningError("airports_id_and_name: every airport lacks an id or a name")
    if counts["bad_id"] > 0:
        raise CleaningError(
            f"airports_id: {counts['bad_id']} airport rows carry an id that is not a number"
        )
    if counts["coordinates"] == 0:
        raise CleaningError("airports_coordinates: no airport has both coordinates")
    return counts


# ---------------------------------------------------------------- routes

def clean_routes(raw: DataFrame, keep: tuple[str, ...] = (),
                 text_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Typed routes (6 columns, after any ``keep`` columns) from raw route fields.

    ``text_tokens`` says which texts count as a missing airline or equipment.
    """
    src = parse_truncated_long("source_airport_id")
    dst = parse_truncated_long("dest_airport_id")
    return (
        raw.where(is_present("source_airport_id") & is_present("dest_airport_id"))
        .select(
            *keep,
            F.coalesce(null_token("airline", text_tokens), F.lit(UNKNOWN_AIRLINE)).alias("airline"),
            parse_truncated_long("airline_id").alias("airline_id"),
            src.alias("source_airport_id"),
            dst.alias("dest_airport_id"),
            F.coalesce(parse_truncated_long("stops"), F.lit(0).cast("long")).alias("stops"),
            null_token("equipment", text_tokens).alias("equipment"),
        )
        .where(F.col("source_airport_id").isNotNull() & F.col("dest_airport_id").isNotNull())
        .select(*keep, *ROUTE_COLUMNS)
    )


def route_stage_metrics() -> list[Column]:
    """Aggregate expressions for ``read``, ``both_ids``, ``numeric_ids`` and ``direct``."""
    both = is_present("source_airport_id") & is_present("dest_airport_id")
    numeric = (both & parse_truncated_long("source_airport_id").isNotNull()
               & parse_truncated_long("dest_airport_id").isNotNull())
    stops = F.coalesce(parse_truncated_long("stops"), F.lit(0).cast("long"))
    return [
        F.count(F.lit(1)).alias("read"),
        F.count_if(both).alias("both_ids"),
        F.count_if(numeric).alias("numeric_ids"),
        F.count_if(numeric & (stops == 0)).alias("direct"),
    ]


def route_stage_counts(raw: DataFrame) -> DataFrame:
    """One row: ``read``, ``both_ids``, ``numeric_ids`` and ``direct`` (clean routes with 0 stops)."""
    return raw.agg(*route_stage_metrics())


def check_routes(raw: DataFrame) -> dict[str, int]:
    """Run the route gates; return the stage counts or raise :class:`CleaningError`."""
    return validate_route_counts(route_stage_counts(raw).first().asDict())


def clean_routes_counted(raw: DataFrame, observation) -> DataFrame:
    """:func:`clean_routes`, with the route gate's counts collected by ``observation``.

    Ids and stops are parsed once in a generated projection; the observation
    only counts boolean flags of that projection, and the row filter runs above
    it, so counting adds no extra pass and no second parse.
    """
    both = is_present("source_airport_id") & is_present("dest_airport_id")
    typed = raw.select(
        both.alias("__both"),
        F.coalesce(null_token("airline"), F.lit(UNKNOWN_AIRLINE)).alias("airline"),
        parse_truncated_long("airline_id").alias("airline_id"),
        parse_truncated_long("source_airport_id").alias("source_airport_id"),
        parse_truncated_long("dest_airport_id").alias("dest_airport_id"),
        F.coalesce(parse_truncated_long("stops"), F.lit(0).cast("long")).alias("stops"),
        null_token("equipment").alias("equipment"),
    ).withColumn(
        "__numeric",
        F.col("__both") & F.col("source_airport_id").isNotNull() & F.col("dest_airport_id").isNotNull(),
    )
    observed = typed.observe(
        observation,
        F.count(F.lit(1)).alias("read"),
        F.count_if("__both").alias("both_ids"),
        F.count_if("__numeric").alias("numeric_ids"),
        F.count_if(F.col("__numeric") & (F.col("stops") == 0)).alias("direct"),
    )
    return observed.where("__numeric").select(*ROUTE_COLUMNS)


def validate_route_counts(counts: dict) -> dict[str, int]:
    """Raise :class:`CleaningError` naming the first route stage left without rows."""
    counts = {k: int(v) for k, v in counts.items()}
    if counts["read"] == 0:
        raise CleaningError("routes_read: the route input has no rows")
    if counts["both_ids"] == 0:
        raise CleaningError("routes_both_ids: every route lacks an airport id")
    if counts["numeric_ids"] == 0:
        raise CleaningError("routes_numeric_ids: no route has two numeric airport ids")
    return counts


def rejected_routes(raw: DataFrame) -> DataFrame:
    """Raw route rows that cleaning removes, unchanged, with the first rule that removed each."""
    raw = raw.select(*ROUTE_RAW_COLUMNS)
    s, d = "source_airport_id", "dest_airport_id"
    reason = (
        F.when(~(is_present(s) & is_present(d)), F.lit("missing_id"))
        .when(parse_truncated_long(s).isNull() | parse_truncated_long(d).isNull(), F.lit("bad_id"))
    )
    return raw.select(*ROUTE_RAW_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def parsed_route_ids(raw: DataFrame) -> DataFrame:
    """How each distinct raw airport id text of the route file parses, and how often it is used.

    Both id columns are stacked into one column and counted in a single
    aggregate (partial counts before the shuffle), so a hot id costs nothing extra.
    """
    stacked = raw.select(
        F.explode(F.array(F.col("source_airport_id"), F.col("dest_airport_id"))).alias("raw")
    ).where(F.col("raw").isNotNull())
    counted = stacked.groupBy("raw").agg(F.count(F.lit(1)).alias("uses"))
    return counted.select(
        "raw",
        parse_truncated_long("raw").alias("parsed"),
        "uses",
    )
