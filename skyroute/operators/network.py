"""Per-airline, per-country and per-airport views of the published route network.

Each view is one or two aggregates with partial aggregation before the shuffle.
Hot keys (a hub airport, a dominant airline) therefore cost one pre-combined
row per task, not one row per route. Distinct counts are planned by Spark as a
de-duplication on (key, value) first, which spreads a hot key over its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroute.operators.cleaning import UNKNOWN_AIRLINE
from skyroute.operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from skyroute.operators.median import exact_median
from skyroute.schemas import AIRPORT_COLUMNS, ROUTE_COLUMNS, ROUTE_RAW_COLUMNS
from skyroute.session import materialize


def airline_profile(distances: DataFrame) -> DataFrame:
    """Per airline: routes, distinct source and destination airports, countries, mean km, direct %."""
    return distances.groupBy("airline").agg(
        F.count(F.lit(1)).alias("routes"),
        F.count_distinct("source_airport_id").alias("source_airports"),
        F.count_distinct("dest_airport_id").alias("dest_airports"),
        F.count_distinct("source_country").alias("countries"),
        F.avg("distance_km").alias("mean_km"),
        (F.count_if(F.col("stops") == 0) * 100.0 / F.count(F.lit(1))).alias("direct_pct"),
    )


def country_distance_stats(distances: DataFrame) -> DataFrame:
    """Per departure country: routes, mean, exact median and longest distance."""
    per_country = distances.where(F.col("source_country").isNotNull())
    basic = per_country.groupBy("source_country").agg(
        F.count(F.lit(1)).alias("routes"),
        F.avg("distance_km").alias("mean_km"),
        F.max("distance_km").alias("max_km"),
    )
    median = exact_median(per_country, "distance_km", ["source_country"], alias="median_km")
    return basic.join(median, "source_country", "left").select(
        "source_country", "routes", "mean_km", "median_km", "max_km"
    )


def country_pair_routes(distances: DataFrame) -> DataFrame:
    """Routes and mean distance between each departure and arrival country."""
    return (
        distances.where(F.col("source_country").isNotNull() & F.col("dest_country").isNotNull())
        .groupBy("source_country", "dest_country")
        .agg(F.count(F.lit(1)).alias("routes"), F.avg("distance_km").alias("mean_km"))
        .select("source_country", "dest_country", "routes",
                (F.col("source_country") == F.col("dest_country")).alias("domestic"), "mean_km")
    )


def domestic_international_split(merged: DataFrame) -> DataFrame:
    """Per departure country: domestic, international and unknown-destination route counts."""
    dest = F.col("dest_country")
    return (
        merged.where(F.col("source_country").isNotNull())
        .groupBy("source_country")
        .agg(
            F.count_if(dest == F.col("source_country")).alias("domestic"),
            F.count_if(dest.isNotNull() & (dest != F.col("source_country"))).alias("international"),
            F.count_if(dest.isNull()).alias("unknown"),
        )
    )


def airport_degree(merged: DataFrame) -> DataFrame:
    """Per airport id: outgoing and incoming routes and distinct neighbours each way."""
    ends = merged.select(F.explode(F.array(
        F.struct(F.col("source_airport_id").alias("airport_id"),
                 F.col("dest_airport_id").alias("other"), F.lit(True).alias("out")),
        F.struct(F.col("dest_airport_id").alias("airport_id"),
                 F.col("source_airport_id").alias("other"), F.lit(False).alias("out")),
    )).alias("e")).select("e.*")
    return ends.groupBy("airport_id").agg(
        F.count_if(F.col("out")).alias("out_routes"),
        F.count_if(~F.col("out")).alias("in_routes"),
        F.count_distinct(F.when(F.col("out"), F.col("other"))).alias("out_neighbours"),
        F.count_distinct(F.when(~F.col("out"), F.col("other"))).alias("in_neighbours"),
    )


def reciprocal_routes(merged: DataFrame) -> DataFrame:
    """Per airline: distinct directed airport pairs, and how many are also flown back.

    Each pair is folded onto its unordered form with a direction flag, so a
    pair and its reverse meet in one group without a self-join.
    """
    lo = F.least("source_airport_id", "dest_airport_id")
    hi = F.greatest("source_airport_id", "dest_airport_id")
    forward = F.col("source_airport_id") < F.col("dest_airport_id")
    folded = (
        merged.where(F.col("source_airport_id") != F.col("dest_airport_id"))
        .groupBy("airline", lo.alias("lo"), hi.alias("hi"))
        .agg(F.count_distinct(forward).alias("directions"))
    )
    return folded.groupBy("airline").agg(
        F.sum("directions").cast("long").alias("pairs"),
        F.sum(F.when(F.col("directions") == 2, 2).otherwise(0)).cast("long").alias("reciprocated"),
    )


def equipment_counts(merged: DataFrame) -> DataFrame:
    """Routes per aircraft type code; a code listed twice in one row counts once."""
    codes = F.array_distinct(F.filter(F.split(F.col("equipment"), " "), lambda c: c != ""))
    return (
        merged.where(F.col("equipment").isNotNull())
        .select(F.explode(codes).alias("code"))
        .groupBy("code").agg(F.count(F.lit(1)).alias("routes"))
    )


def airport_pair_competition(merged: DataFrame) -> DataFrame:
    """Per unordered airport pair: routes and distinct airlines serving it."""
    return (
        merged.where(F.col("source_airport_id") != F.col("dest_airport_id"))
        .groupBy(F.least("source_airport_id", "dest_airport_id").alias("low_airport_id"),
                 F.greatest("source_airport_id", "dest_airport_id").alias("high_airport_id"))
        .agg(F.count(F.lit(1)).alias("routes"), F.count_distinct("airline").alias("airlines"))
    )


def _route_ends(routes: DataFrame) -> DataFrame:
    """Each route row's distinct airport ids: one row per (row, id), with the ends it fills."""
    return routes.select(F.explode(F.array(
        F.struct(F.col("source_airport_id").alias("airport_id"), F.lit(1).alias("s"), F.lit(0).alias("d")),
        F.struct(F.col("dest_airport_id").alias("airport_id"), F.lit(0).alias("s"), F.lit(1).alias("d")),
    )).alias("e")).select("e.*")


def missing_airport_ids(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport ids named by routes but held by no airport, with route counts at each end."""
    counted = _route_ends(routes).groupBy("airport_id").agg(
        F.sum("s").cast("long").alias("as_source"), F.sum("d").cast("long").alias("as_dest"),
    )
    known = airports.select("airport_id").distinct()
    return counted.join(known, "airport_id", "left_anti")


def airports_without_routes(airports: DataFrame, merged: DataFrame) -> DataFrame:
    """Airport rows whose id is neither end of any published route (repeats kept)."""
    used = _route_ends(merged).select("airport_id").distinct()
    return airports.join(used, "airport_id", "left_anti").select("airport_id", "name", "country")


def airline_code_conflicts(routes: DataFrame) -> DataFrame:
    """Airline codes with several airline ids, and ids with several codes.

    The distinct (code, id) pairs are formed first; both checks then run over
    that small set.
    """
    pairs = (
        routes.where(F.col("airline").isNotNull() & F.col("airline_id").isNotNull())
        .select("airline", "airline_id").distinct()
    )
    codes = (
        pairs.groupBy("airline").agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
        .select(F.lit("code").alias("kind"), F.col("airline").alias("value"), "variants")
    )
    ids = (
        pairs.groupBy("airline_id").agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
        .select(F.lit("id").alias("kind"), F.col("airline_id").cast("string").alias("value"), "variants")
    )
    return codes.unionByName(ids)


def hub_profile(distances: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` departure airport ids with the most routes, with place names and mean km."""
    per_id = distances.groupBy("source_airport_id").agg(
        F.min("source_airport_name").alias("name"),
        F.min("source_city").alias("city"),
        F.min("source_country").alias("country"),
        F.count(F.lit(1)).alias("routes"),
        F.avg("distance_km").alias("mean_km"),
    )
    order = [F.desc("routes"), F.asc("source_airport_id")]
    top = per_id.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "source_airport_id", "name", "city", "country", "routes", "mean_km",
    )


def longest_route(distances: DataFrame) -> DataFrame:
    """The route with the greatest distance; ties go to the smallest airline and ids."""
    return (
        distances.where(F.col("distance_km").isNotNull())
        .orderBy(F.desc("distance_km"), "airline", "source_airport_id", "dest_airport_id")
        .limit(1)
        .select("airline", "source_airport_id", "source_airport_name", "source_city",
                "source_country", "dest_airport_id", "dest_airport_name", "dest_city",
                "dest_country", "distance_km")
    )


def zero_length_routes(distances: DataFrame) -> DataFrame:
    """Published routes whose distance is exactly zero (repeats kept)."""
    return distances.where(F.col("distance_km") == 0).select(
        "airline", "source_airport_id", "dest_airport_id", "source_airport_name", "dest_airport_name"
    )


def duplicate_airport_ids(airports: DataFrame, routes: DataFrame) -> DataFrame:
    """Airport ids held by several airport rows, their distinct variants, and the routes they touch."""
    dups = airports.groupBy("airport_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*AIRPORT_COLUMNS)).alias("variants"),
    ).where(F.col("rows") >= 2)
    touching = (
        routes.select(F.explode(F.array_distinct(
            F.array("source_airport_id", "dest_airport_id"))).alias("airport_id"))
        .groupBy("airport_id").agg(F.count(F.lit(1)).alias("routes_multiplied"))
    )
    return dups.join(touching, "airport_id", "left").select(
        "airport_id", "rows", "variants",
        F.coalesce(F.col("routes_multiplied"), F.lit(0)).cast("long").alias("routes_multiplied"),
    )


def duplicate_route_rows(routes_raw: DataFrame) -> DataFrame:
    """Raw route lines occurring more than once (nulls equal to nulls), with their copies."""
    return (
        routes_raw.groupBy(*ROUTE_RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def coordinate_range_audit(airports: DataFrame) -> DataFrame:
    """Airports whose latitude lies outside [-90, 90] or longitude outside [-180, 180]."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return airports.where(
        (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    ).select("airport_id", "name", "latitude", "longitude")


def preview_rows(airports: DataFrame, merged: DataFrame, routes_shown: int = 3) -> DataFrame:
    """The first clean airport and the first published routes, in a fixed order, as JSON rows.

    The order starts with the routes' own columns, so these alone tell which routes come
    first, and only those routes are then looked up with all that is known of their airports.
    """
    first_airport = airports.orderBy(*AIRPORT_COLUMNS).limit(1).select(
        F.lit("airport").alias("section"), F.lit(1).alias("position"),
        F.to_json(F.struct(*airports.columns)).alias("row"),
    )
    order = [F.col(c).asc_nulls_last() for c in merged.columns]
    first = merged.select(*ROUTE_COLUMNS).orderBy(*order[:len(ROUTE_COLUMNS)]).limit(routes_shown).collect()
    ends = [F.col(end).isin([r[end] for r in first]) for end in ("source_airport_id", "dest_airport_id")]
    first_routes = merged.where(ends[0] & ends[1]).orderBy(*order).limit(routes_shown)
    routes_part = first_routes.select(
        F.lit("route").alias("section"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.to_json(F.struct(*merged.columns)).alias("row"),
    )
    return first_airport.unionByName(routes_part)


def airport_hub_dependency(merged: DataFrame) -> DataFrame:
    """Per airline: its busiest airport and the share of its routes that touch it.

    A route touches its departure and its arrival airport (a route back to its
    own airport touches one). The busiest airport is the one touched by most of
    the airline's routes, the smallest id on ties. Counts are per (airline,
    airport) pair with map-side partial sums, so an airline holding a large
    part of all routes is spread over as many tasks as its airports.
    """
    touches = merged.select(
        "airline",
        F.explode(F.array_distinct(F.array("source_airport_id", "dest_airport_id"))).alias("airport_id"),
    ).groupBy("airline", "airport_id").agg(F.count(F.lit(1)).alias("touching"))
    hub = touches.groupBy("airline").agg(
        F.max(F.struct(F.col("touching"), (-F.col("airport_id")).alias("neg_id"))).alias("best"))
    routes = merged.groupBy("airline").agg(F.count(F.lit(1)).alias("routes"))
    return routes.join(hub, routes["airline"].eqNullSafe(hub["airline"])).select(
        routes["airline"], "routes",
        (-F.col("best.neg_id")).alias("hub_airport_id"),
        F.col("best.touching").alias("hub_routes"),
        (F.col("best.touching") / F.col("routes")).alias("hub_share"),
    )


# A route is an outlier when its distance is more than this many times the pair's
# median distance, or less than the median divided by it.
OUTLIER_RATIO = 3.0
OUTLIER_INPUT = ["airline", "airline_id", "source_airport_id", "dest_airport_id",
                 "source_country", "dest_country", "distance_km"]


def route_distance_outliers(distances: DataFrame, ratio: float = OUTLIER_RATIO,
                            max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Routes whose distance is far from the median distance of their country pair.

    Routes between the same two countries should have comparable lengths; a
    route several times longer or shorter than its pair's median usually has an
    airport with wrong coordinates. Every pair with a positive median is judged;
    ``pair_routes`` tells how many routes the median rests on. The median is
    the exact distributed one, computed for every pair in the same passes. Up to
    ``max_broadcast_rows`` pairs, counted first, what is known of a pair is broadcast to
    its routes, so that no task has to sort the routes of a frequent pair. Persist
    ``distances`` first: it is read several times.
    """
    keyed = distances.where(F.col("source_country").isNotNull() & F.col("dest_country").isNotNull()
                            & F.col("distance_km").isNotNull())
    pair = ["source_country", "dest_country"]
    counts = materialize(keyed.groupBy(*pair).agg(F.count(F.lit(1)).alias("pair_routes")))
    few = counts.count() <= max_broadcast_rows
    medians = exact_median(keyed, "distance_km", pair, alias="pair_median_km", broadcast_groups=few)
    known = counts.join(medians.where(F.col("pair_median_km") > 0), pair)
    judged = keyed.join(F.broadcast(known) if few else known, pair)
    far = (F.col("distance_km") > F.col("pair_median_km") * ratio) | \
        (F.col("distance_km") < F.col("pair_median_km") / ratio)
    return judged.where(far).select(
        "airline", "airline_id", "source_airport_id", "dest_airport_id", *pair,
        "distance_km", "pair_median_km", "pair_routes",
        (F.col("distance_km") / F.col("pair_median_km")).alias("ratio"),
    )


def codeshare_partners(routes: DataFrame) -> DataFrame:
    """Per airline and operating partner: the legs it sells as codeshares that the partner flies.

    ``routes`` holds clean routes with their ``codeshare`` text. A row marked ``Y`` is
    sold, any other is operated; routes without a known airline are left out.
    Repeats are removed before the join, so a leg meets each airline once.
    """
    legs = routes.where(F.col("airline") != UNKNOWN_AIRLINE).select(
        "airline", "source_airport_id", "dest_airport_id",
        F.coalesce(F.col("codeshare") == "Y", F.lit(False)).alias("sold")).distinct()
    leg = ["source_airport_id", "dest_airport_id"]
    sold = legs.where("sold").select("airline", *leg)
    operated = legs.where("not sold").select(F.col("airline").alias("partner"), *leg)
    shared = sold.join(operated, leg).where(F.col("airline") != F.col("partner")).groupBy(
        "airline", "partner").agg(F.count(F.lit(1)).alias("shared_legs"))
    totals = sold.groupBy("airline").agg(F.count(F.lit(1)).alias("sold_legs"))
    return shared.join(totals, "airline").select(
        "airline", "partner", "shared_legs", "sold_legs",
        (100.0 * F.col("shared_legs") / F.col("sold_legs")).alias("share_pct"))
