"""Jobs over a folder of raw route-network tables.

Every job takes a SparkSession and a folder holding ``airports_dat`` and
``routes_dat`` (and, for download jobs, ``feed_fetches`` and ``feed_lines``) and
returns a DataFrame. Jobs that publish or stage tables write under the session's
warehouse folder; published tables are versioned (see ``sources.published``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.functions.nulls import normalize_nulls
from skyroute.operators import aggregates as agg
from skyroute.operators import approx
from skyroute.operators import network as net
from skyroute.operators import quality as qa
from skyroute.operators.cleaning import (
    AIRPORT_STEPS, ROUTE_STEPS, airport_stage_counts, check_airports, check_routes, clean_airports,
    clean_routes, parsed_route_ids as parse_ids,
    rejected_airports as rejected_airport_rows, rejected_routes as rejected_route_rows,
    route_stage_counts,
)
from skyroute.operators.enrich import (
    merge_routes, orphan_audit as orphan_counts, orphan_routes as orphan_route_rows, recover_routes,
    routes_to_recover, with_distance,
)
from skyroute.operators.nearest import alternate_airports as nearest_airports
from skyroute.operators.rivals import similar_airlines as closest_rivals
from skyroute.plans import analysis as report
from skyroute.plans.build import (
    RouteBuild, build_from_folder, build_routes, publish_build, publish_folder, published_routes,
    stored_routes,
)
from skyroute.schemas import AIRPORTS_SCHEMA, FILE_NULL_TOKENS, MERGED_COLUMNS, ROUTES_SCHEMA
from skyroute.session import materialize, run_id, warehouse_dir
from skyroute.sources.published import (
    column_metadata, publish_table,
)
from skyroute.sources.raw import (
    AIRPORTS_TABLE, ROUTES_TABLE, load_raw_tables, read_airports_table, read_routes_table, table_path,
)
from skyroute.sources.staged import read_staged_csv, write_staged_csv

log = logging.getLogger(__name__)


def _build(spark: SparkSession, base_dir: str) -> RouteBuild:
    return build_from_folder(spark, base_dir)


def _merged(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published route rows for the folder's inputs (rebuilt only when out of date)."""
    return published_routes(spark, base_dir)


def _distances(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_distance(_merged(spark, base_dir))


def _airports_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_airports_table(spark, table_path(base_dir, AIRPORTS_TABLE))


def _routes_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_routes_table(spark, table_path(base_dir, ROUTES_TABLE))


def _quarantine(df: DataFrame, name: str) -> DataFrame:
    """Publish rows set aside by a job as a quarantine table and return the stored rows."""
    spark = df.sparkSession
    published = publish_table(df, f"{warehouse_dir(spark)}/quarantine", name)
    return spark.read.parquet(published.path)


# ---------------------------------------------------------------- cleaning

def normalize_nulls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw airport row with null tokens turned into nulls."""
    airports_raw = _airports_raw(spark, base_dir)
    return normalize_nulls(airports_raw)


def _staging(spark: SparkSession) -> str:
    """A new folder for one run's staged tables, so that runs don't replace each other's."""
    return f"{warehouse_dir(spark)}/staged/{run_id()}"


def _report_funnel(name: str, counts: dict, steps: list[tuple[int, str]]) -> None:
    """Log rows kept and removed by each cleaning step (gate counts are keyed by step name)."""
    previous = None
    for _, step in steps:
        kept = counts[step]
        removed = 0 if previous is None else previous - kept
        log.info("%s %s: %d kept, %d removed", name, step, kept, removed)
        previous = kept


def clean_airports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed airports behind the airport gates, also written as the staged airport table.

    Rows kept and removed by each rule are logged; the staged table is headed
    CSV in a folder of this run's own under the warehouse's ``staged`` folder.
    """
    airports_raw = _airports_raw(spark, base_dir)
    _report_funnel("airports", check_airports(airports_raw), AIRPORT_STEPS)
    airports = clean_airports(airports_raw)
    write_staged_csv(airports, f"{_staging(spark)}/airports")
    return airports


def clean_routes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed routes behind the route gates, also written as the staged route table.

    Rows kept and removed by each rule, and the direct routes before the joins,
    are logged.
    """
    routes_raw = _routes_raw(spark, base_dir)
    counts = check_routes(routes_raw)
    _report_funnel("routes", counts, ROUTE_STEPS)
    log.info("routes direct (0 stops) before the joins: %d", counts["direct"])
    routes = clean_routes(routes_raw)
    write_staged_csv(routes, f"{_staging(spark)}/routes")
    return routes


def parsed_route_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each distinct raw airport id text of the route file parses."""
    routes_raw = _routes_raw(spark, base_dir)
    return parse_ids(routes_raw)


def rejected_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw airport rows removed by cleaning, with their reason, stored as a quarantine table."""
    airports_raw = _airports_raw(spark, base_dir)
    return _quarantine(rejected_airport_rows(airports_raw), "rejected_airports")


def rejected_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw route rows removed by cleaning, with their reason, stored as a quarantine table."""
    routes_raw = _routes_raw(spark, base_dir)
    return _quarantine(rejected_route_rows(routes_raw), "rejected_routes")


def staged_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage clean airports and routes as headed CSV, read both back typed; return the airports."""
    b = _build(spark, base_dir)
    root = _staging(spark)
    write_staged_csv(b.airports, f"{root}/airports")
    write_staged_csv(b.routes, f"{root}/routes")
    routes_back = read_staged_csv(spark, f"{root}/routes", ROUTES_SCHEMA)
    if routes_back.isEmpty():
        raise qa.QualityGateError("staged routes read back empty")
    return read_staged_csv(spark, f"{root}/airports", AIRPORTS_SCHEMA)


# ---------------------------------------------------------------- published table

def merged_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the 22-column route table by full replacement, verify it, and return its rows."""
    root = warehouse_dir(spark)
    published, b = publish_folder(spark, base_dir, root)
    orphans = orphan_counts(b.routes, b.airports, b.airport_rows).first()
    log.info("routes without a source airport: %d, without a destination airport: %d, either: %d",
             orphans["no_source"], orphans["no_dest"], orphans["either"])
    stored = spark.read.parquet(published.path)
    if stored.columns != MERGED_COLUMNS:
        raise qa.QualityGateError(f"stored columns differ: {stored.columns}")
    actual = stored.count()
    if actual != published.rows:
        raise qa.QualityGateError(f"stored {actual} rows, wrote {published.rows}")
    return stored


def route_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published rows with the great-circle distance in km."""
    return _distances(spark, base_dir)


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of published route rows."""
    return agg.row_count(_merged(spark, base_dir))


def table_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the route table, then list the stored table's columns in order with types."""
    root = warehouse_dir(spark)
    return column_metadata(spark.read.parquet(publish_build(spark, base_dir, root).path))


def load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the route table and compare the rows written with the rows read back."""
    root = warehouse_dir(spark)
    published = publish_build(spark, base_dir, root)
    actual = spark.read.parquet(published.path).count()
    report = qa.load_reconciliation(spark, published.rows, actual)
    qa.raise_on_failed(report, "passed", "expected")
    return report


# ---------------------------------------------------------------- rankings and counts

def top_airlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 airlines with the most published routes."""
    return agg.top_by_key(_merged(spark, base_dir), "airline", 15)


def top_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 departure countries with the most published routes."""
    return agg.top_by_key(_merged(spark, base_dir), "source_country", 15)


def busiest_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 departure airport names with the most published routes (namesakes merge)."""
    return agg.top_by_key(_merged(spark, base_dir), "source_airport_name", 15)


def summary_top5(spark: SparkSession, base_dir: str) -> DataFrame:
    """The printed top-5 airlines and countries, labels cut and padded to 40 characters."""
    merged = _merged(spark, base_dir)
    return agg.summary_top5(agg.top_by_key(merged, "airline", 5),
                            agg.top_by_key(merged, "source_country", 5))


def ranking_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart labels of the three rankings, cut to 25 or 30 characters."""
    merged = _merged(spark, base_dir)
    return agg.ranking_labels({
        "airlines": (agg.top_by_key(merged, "airline", 15), 25),
        "countries": (agg.top_by_key(merged, "source_country", 15), 25),
        "airports": (agg.top_by_key(merged, "source_airport_name", 15), 30),
    })


def route_counts_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published route counts per airline, departure country and departure airport name."""
    return agg.route_counts_by_key(_merged(spark, base_dir))


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct airlines, departure airports, arrival airports and departure countries."""
    return agg.distinct_counts(_merged(spark, base_dir))


def direct_flight_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published routes with zero stops, as a count and a percentage."""
    return agg.direct_flight_share(_merged(spark, base_dir))


def short_haul_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published routes shorter than 1,500 km, as a count and a percentage."""
    return agg.short_haul_share(_distances(spark, base_dir))


# ---------------------------------------------------------------- distances

def _distance_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distance column alone, computed once and checkpointed for multi-pass statistics."""
    return materialize(_distances(spark, base_dir).select("distance_km"))


def distance_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, exact median, min, max and total distance; no row unless the total is positive."""
    return agg.distance_stats(_distance_values(spark, base_dir))


def positive_distance_center(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean and exact median of the positive distances."""
    return agg.positive_distance_center(_distance_values(spark, base_dir))


def distance_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifty equal-width bins of the positive distances."""
    return agg.distance_histogram(_distance_values(spark, base_dir))


def zero_length_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published routes of zero length."""
    return net.zero_length_routes(_distances(spark, base_dir))


def longest_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single longest published route."""
    return net.longest_route(_distances(spark, base_dir))


def hub_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 departure airports with the most routes, with city, country and mean km."""
    return net.hub_profile(_distances(spark, base_dir))


def country_distance_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per departure country: routes, mean, exact median and longest distance."""
    d = _distances(spark, base_dir).select("source_country", "distance_km")
    return net.country_distance_stats(materialize(d))


def country_pair_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route counts and mean distance between each pair of countries."""
    return net.country_pair_routes(_distances(spark, base_dir))


def airline_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airline: routes, airports, countries, mean distance and direct share."""
    return net.airline_profile(_distances(spark, base_dir))


def airport_hub_dependency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airline: its busiest airport and the share of its routes touching it."""
    return net.airport_hub_dependency(_merged(spark, base_dir))


def route_distance_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes several times longer or shorter than the median of their country pair."""
    return net.route_distance_outliers(materialize(_distances(spark, base_dir).select(*net.OUTLIER_INPUT)))


# ---------------------------------------------------------------- network views

def domestic_international_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per departure country: domestic, international and unknown-destination routes."""
    return net.domestic_international_split(_merged(spark, base_dir))


def airport_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airport id: outgoing and incoming routes and distinct neighbours."""
    return net.airport_degree(_merged(spark, base_dir))


def reciprocal_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airline: directed airport pairs and how many are flown back."""
    return net.reciprocal_routes(_merged(spark, base_dir))


def equipment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published routes per aircraft type code."""
    return net.equipment_counts(_merged(spark, base_dir))


def airport_pair_competition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unordered airport pair: routes and distinct airlines."""
    return net.airport_pair_competition(_merged(spark, base_dir))


def missing_airport_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airport ids that routes name but no clean airport holds."""
    b = _build(spark, base_dir)
    return net.missing_airport_ids(b.routes, b.airports)


def airports_without_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean airports that no published route touches."""
    b = _build(spark, base_dir)
    return net.airports_without_routes(b.airports, b.merged)


def airline_code_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airline codes with several ids and ids with several codes."""
    return net.airline_code_conflicts(_build(spark, base_dir).routes)


def duplicate_airport_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airport ids held by several clean airport rows, and the routes they multiply."""
    b = _build(spark, base_dir)
    return net.duplicate_airport_ids(b.airports, b.routes)


def duplicate_route_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw route lines that occur more than once."""
    routes_raw = _routes_raw(spark, base_dir)
    return net.duplicate_route_rows(routes_raw)


def coordinate_range_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean airports with coordinates outside the valid range."""
    airports_raw = _airports_raw(spark, base_dir)
    check_airports(airports_raw)
    return net.coordinate_range_audit(clean_airports(airports_raw))


def alternate_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three nearest other airports of every airport, to divert to when it closes."""
    airports_raw = _airports_raw(spark, base_dir)
    check_airports(airports_raw)
    return nearest_airports(clean_airports(airports_raw))


def similar_airlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each airline's five closest rivals by the legs that both fly."""
    return closest_rivals(_merged(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first clean airport and the first three published routes."""
    b = _build(spark, base_dir)
    return net.preview_rows(b.airports, b.merged)


def codeshare_partners(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each airline, the airlines that fly the legs it only sells."""
    routes_raw = _routes_raw(spark, base_dir)
    return net.codeshare_partners(clean_routes(routes_raw, keep=("codeshare",)))


def recovered_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes that the build drops for an airport id, won back through the airport's code.

    How many were recovered and how many stay lost is logged.
    """
    airports_raw, routes_raw = load_raw_tables(spark, base_dir)
    counts = check_airports(airports_raw)
    airports, rows = clean_airports(airports_raw), counts["coordinates"]
    routes = materialize(recover_routes(materialize(routes_to_recover(routes_raw, airports, rows)), airports, rows))
    found = routes.where("source_airport_id is not null and dest_airport_id is not null")
    recovered = found.count()
    log.info("dropped routes recovered: %d, still lost: %d", recovered, routes.count() - recovered)
    return found


def null_token_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airlines, countries and airports whose route counts change when text such as NA is a real value."""
    airports_raw, routes_raw = load_raw_tables(spark, base_dir)
    literal = build_routes(airports_raw, routes_raw, text_tokens=FILE_NULL_TOKENS).merged
    return agg.changed_route_counts(_merged(spark, base_dir), literal)


# ---------------------------------------------------------------- quality reports

def cleaning_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows kept and removed by each cleaning rule, for airports, routes and the joins.

    The joined rows are counted in the published table where it is up to date.
    """
    airports_raw, routes_raw = load_raw_tables(spark, base_dir)
    a_counts = airport_stage_counts(airports_raw).first().asDict()
    r_counts = route_stage_counts(routes_raw).first().asDict()
    merged_rows = None
    if a_counts["bad_id"] == 0:
        merged = stored_routes(spark, base_dir)
        if merged is None:
            merged = merge_for_counts(airports_raw, routes_raw, a_counts)
        merged_rows = merged.count()
    return qa.cleaning_funnel(spark, a_counts, r_counts, merged_rows)


def non_empty_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per build stage; fails after writing the report when any stage is empty."""
    airports_raw, routes_raw = load_raw_tables(spark, base_dir)
    a_counts = airport_stage_counts(airports_raw).first().asDict()
    r_counts = route_stage_counts(routes_raw).first().asDict()
    merged = merge_for_counts(airports_raw, routes_raw, a_counts)
    stages = qa.stage_rows(a_counts, r_counts, merged.count())
    stored = _quarantine(qa.non_empty_report(spark, stages), "non_empty_checks")
    qa.raise_on_failed(stored)
    # A stored table has no order of its own.
    return stored.orderBy(F.array_position(F.array(*[F.lit(s) for s, _ in stages]), F.col("stage")))


def merge_for_counts(airports_raw: DataFrame, routes_raw: DataFrame, a_counts: dict) -> DataFrame:
    """The published rows built without stopping at a failed gate, for stage counts."""
    return merge_routes(clean_routes(routes_raw), clean_airports(airports_raw), a_counts["coordinates"])


def input_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct values of the raw inputs, and direct clean routes."""
    airports_raw, routes_raw = load_raw_tables(spark, base_dir)
    direct = route_stage_counts(routes_raw).first()["direct"]
    return qa.input_profile(airports_raw, routes_raw, direct)


def orphan_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean routes without a source airport, without a destination airport, and either."""
    b = _build(spark, base_dir)
    return orphan_counts(b.routes, b.airports, b.airport_rows)


def orphan_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean routes the joins drop, stored as a quarantine table."""
    b = _build(spark, base_dir)
    return _quarantine(orphan_route_rows(b.routes, b.airports, b.airport_rows), "orphan_routes")


# ---------------------------------------------------------------- entry point

def entry_busiest_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw tables to the 15 busiest departure airport names in one call, without a stored table."""
    airports_raw, routes_raw = load_raw_tables(spark, base_dir)
    merged = build_routes(airports_raw, routes_raw).merged
    return agg.top_by_key(merged, "source_airport_name", 15)


# ---------------------------------------------------------------- report over the published table

def _published(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole stored route table for the folder's inputs, published first if out of date."""
    return published_routes(spark, base_dir)


def network_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of the published network, read from the stored table."""
    return report.network_summary(_published(spark, base_dir))


def analysis_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data behind the four report charts, from one read of the stored table."""
    return report.analysis_panels(_published(spark, base_dir))


def formatted_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The printed summary figures as text."""
    return report.formatted_metrics(network_summary(spark, base_dir))


# ---------------------------------------------------------------- approximate aggregates

def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct airlines, airports and countries estimated with HyperLogLog++."""
    return approx.approx_distinct_counts(_merged(spark, base_dir))


def approx_distance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distance percentiles (10th to 99th) from mergeable quantile sketches."""
    return approx.approx_quantiles(_distances(spark, base_dir), "distance_km")


def approx_top_airlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airlines holding at least 1% of published routes, estimated without an exact group-by."""
    return approx.heavy_hitters(_merged(spark, base_dir), "airline")
