"""The download log: file checks, choosing files, parsing lines and comparing snapshots.

``feed_fetches`` has one row per download attempt of a mirror's file and
``feed_lines`` one row per received text line (re-sent chunks repeat a line
exactly). Everything here is aggregates and joins keyed by attempt, mirror or
route; the per-line work is built-in regular expressions.

A mirror is the part of the file address before its last ``/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroute.functions.csv_line import clean_line, field_values, has_open_quote, raw_fields
from skyroute.schemas import AIRPORT_RAW_COLUMNS, ROUTE_RAW_COLUMNS

MIN_BYTES = 1000
MIN_LINES = 100
ROUTE_KEY = ["airline", "source_airport_id", "dest_airport_id"]


def mirror_of(url) -> F.Column:
    """The address up to (not including) its last slash."""
    url = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(url, r"^(.*)/[^/]*$", 1)


def with_mirror(fetches: DataFrame) -> DataFrame:
    return fetches.withColumn("mirror", mirror_of("source_url"))


# ---------------------------------------------------------------- file checks

def line_totals(lines: DataFrame) -> DataFrame:
    """Per attempt: distinct line numbers and their UTF-8 bytes plus one newline each.

    Copies are removed on (fetch_id, line_no), which spreads even one huge
    file over all tasks; the per-attempt sums are then combined map-side.
    """
    per_line = lines.groupBy("fetch_id", "line_no").agg(
        F.max(F.octet_length("line")).alias("__len"))
    return per_line.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("__len") + 1).cast("long").alias("bytes"),
    )


def file_checks(fetches: DataFrame, lines: DataFrame,
                min_bytes: int = MIN_BYTES, min_lines: int = MIN_LINES) -> DataFrame:
    """One row per attempt: lines, bytes, declared length and whether the file passes.

    A file passes when the download finished with status 200 and holds at
    least ``min_bytes`` bytes and ``min_lines`` lines.
    """
    totals = line_totals(lines)
    lines_c = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    bytes_c = F.coalesce(F.col("bytes"), F.lit(0)).cast("long")
    return fetches.join(totals, "fetch_id", "left").select(
        "fetch_id", "dataset", lines_c.alias("lines"), bytes_c.alias("bytes"),
        F.col("content_length").alias("declared"),
        (F.col("fetched_at").isNotNull() & (F.coalesce(F.col("http_status"), F.lit(0)) == 200)
         & (bytes_c >= min_bytes) & (lines_c >= min_lines)).alias("passed"),
    )


def latest_passing_fetch(fetches: DataFrame, checks: DataFrame) -> DataFrame:
    """Per (mirror, dataset): the latest passing attempt by schedule, finish time, then id."""
    passing = with_mirror(fetches).join(
        checks.where("passed").select("fetch_id", "lines", "bytes"), "fetch_id")
    best = passing.groupBy("mirror", "dataset").agg(
        F.max(F.struct("scheduled_for", "fetched_at", "fetch_id", "lines", "bytes")).alias("b"))
    return best.select("mirror", "dataset", "b.fetch_id", "b.scheduled_for", "b.fetched_at",
                       "b.lines", "b.bytes")


def daily_feed_status(fetches: DataFrame, checks: DataFrame) -> DataFrame:
    """Per (mirror, dataset, scheduled day): attempts, failures, late finishes, any pass."""
    joined = with_mirror(fetches).join(checks.select("fetch_id", "passed"), "fetch_id", "left")
    failed = F.col("fetched_at").isNull() | (F.coalesce(F.col("http_status"), F.lit(0)) != 200)
    late = F.col("fetched_at") >= F.col("scheduled_for") + F.expr("INTERVAL 24 HOURS")
    return joined.groupBy("mirror", "dataset", "scheduled_for").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failed"),
        F.count_if(late).alias("late"),
        F.coalesce(F.bool_or(F.col("passed")), F.lit(False)).alias("passed"),
    )


def declared_length_mismatch(fetches: DataFrame, checks: DataFrame) -> DataFrame:
    """Completed status-200 downloads whose received bytes differ from the declared length."""
    done = fetches.where(F.col("fetched_at").isNotNull() & (F.col("http_status") == 200)).select("fetch_id")
    return (
        checks.join(done, "fetch_id")
        .where(F.col("declared").isNotNull() & (F.col("bytes") != F.col("declared")))
        .select("fetch_id", "dataset", "declared", "bytes", "lines")
    )


# ---------------------------------------------------------------- parsing lines

def parse_lines(fetches: DataFrame, lines: DataFrame, dataset: str, columns: list[str],
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Split the lines of one dataset's attempts into named text fields.

    Each (fetch_id, line_no) is kept once; lines empty after removing a
    byte-order mark and a carriage return give no row. ``well_formed`` is
    false when a line has more fields than ``columns`` or leaves a quote open.
    Columns of ``lines`` named in ``keep`` stay.
    """
    ids = fetches.where(F.col("dataset") == dataset).select("fetch_id")
    distinct_lines = lines.join(ids, "fetch_id", "left_semi").dropDuplicates(["fetch_id", "line_no"])
    text = distinct_lines.select("fetch_id", "line_no", *keep, clean_line(F.col("line")).alias("__text"))
    split = text.where(F.col("__text") != "").select(
        "fetch_id", "line_no", *keep, raw_fields(F.col("__text")).alias("__raw"))
    values = field_values(F.col("__raw"))
    count = F.size("__raw")
    return split.select(
        "fetch_id", "line_no", *keep,
        count.cast("int").alias("field_count"),
        ((count <= len(columns)) & ~has_open_quote(F.col("__raw"))).alias("well_formed"),
        *[F.get(values, i).alias(c) for i, c in enumerate(columns)],
    )


def parse_airport_lines(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Airport file lines split into the 14 airport fields."""
    return parse_lines(fetches, lines, "airports", AIRPORT_RAW_COLUMNS)


def parse_route_lines(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Route file lines split into the 9 route fields."""
    return parse_lines(fetches, lines, "routes", ROUTE_RAW_COLUMNS)


def malformed_lines(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line with too many fields or an open quote, as received, and which of the two it is."""
    found = []
    for dataset, columns in (("airports", AIRPORT_RAW_COLUMNS), ("routes", ROUTE_RAW_COLUMNS)):
        reason = F.when(F.col("field_count") > len(columns), "too_many_fields").otherwise("open_quote")
        found.append(parse_lines(fetches, lines, dataset, columns, keep=("line",)).where("not well_formed")
                     .select("fetch_id", "line_no", "line", "field_count", reason.alias("reason")))
    return found[0].unionByName(found[1])


def rejected_files(fetches: DataFrame, malformed: DataFrame) -> DataFrame:
    """One row per attempt with a malformed line: how many there are, and the first of them."""
    first = malformed.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("bad_lines"),
        F.min_by(F.struct("line_no", "line", "field_count", "reason"), "line_no").alias("f"))
    return fetches.select("fetch_id", "dataset", "source_url").join(first, "fetch_id").select(
        "fetch_id", "dataset", "source_url", "bad_lines", F.col("f.line_no").alias("first_line_no"),
        F.col("f.line").alias("first_line"), "f.field_count", "f.reason")


# ---------------------------------------------------------------- route snapshots

def used_route_files(fetches: DataFrame, checks: DataFrame) -> DataFrame:
    """Per mirror and scheduled day, the passing route attempt used and its size, numbered in day order.

    On a day with several passing attempts the latest finish wins, then the
    highest id. The result has one row per mirror-day, so the window over it is small.
    """
    passing = (
        with_mirror(fetches).where(F.col("dataset") == "routes")
        .join(checks.where("passed").select("fetch_id", "lines", "bytes"), "fetch_id")
    )
    per_day = passing.groupBy("mirror", "scheduled_for").agg(
        F.max(F.struct("fetched_at", "fetch_id", "lines", "bytes")).alias("b"))
    seq = F.row_number().over(Window.partitionBy("mirror").orderBy("scheduled_for"))
    return per_day.select("mirror", "scheduled_for", F.col("b.fetch_id").alias("fetch_id"),
                          "b.lines", "b.bytes", seq.alias("seq"))


def file_routes(fetches: DataFrame, lines: DataFrame, checks: DataFrame) -> DataFrame:
    """Distinct routes of every used route file: mirror, seq, scheduled_for and the route key.

    Lines with fewer than 9 fields are left out.
    """
    used = used_route_files(fetches, checks)
    parsed = parse_route_lines(fetches, lines).where(F.col("field_count") >= 9)
    return (
        parsed.join(used, "fetch_id")
        .select("mirror", "seq", "scheduled_for", *ROUTE_KEY)
        .distinct()
    )


def route_snapshot_changes(fetches: DataFrame, lines: DataFrame, checks: DataFrame) -> DataFrame:
    """Routes added or removed between consecutive used route files of each mirror.

    Each file's routes are tagged as present in their own file and as present
    in the previous slot of the next file; one aggregate per (mirror, slot,
    route) then tells additions from removals without a join of file pairs.
    """
    routes = file_routes(fetches, lines, checks)
    used = used_route_files(fetches, checks)
    tagged = routes.select("mirror", "seq", *ROUTE_KEY, F.lit(1).alias("cur"), F.lit(0).alias("prev")) \
        .unionByName(routes.select("mirror", (F.col("seq") + 1).alias("seq"), *ROUTE_KEY,
                                   F.lit(0).alias("cur"), F.lit(1).alias("prev")))
    slots = tagged.groupBy("mirror", "seq", *ROUTE_KEY).agg(
        F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    changed = slots.where(F.col("cur") != F.col("prev")).join(
        used.select("mirror", "seq", "scheduled_for"), ["mirror", "seq"])
    return changed.where(F.col("seq") >= 2).select(
        "mirror", "scheduled_for",
        F.when(F.col("cur") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        *ROUTE_KEY,
    )


def route_lifetimes(fetches: DataFrame, lines: DataFrame, checks: DataFrame) -> DataFrame:
    """Per mirror and route: first and last day served and the number of used files holding it."""
    routes = file_routes(fetches, lines, checks)
    return routes.groupBy("mirror", *ROUTE_KEY).agg(
        F.min("scheduled_for").alias("first_seen"),
        F.max("scheduled_for").alias("last_seen"),
        F.count(F.lit(1)).alias("days"),
    )


def route_survival(fetches: DataFrame, lines: DataFrame, checks: DataFrame) -> DataFrame:
    """The share of new routes that survives each age: ``age_days, at_risk, ended, survival`` (Kaplan-Meier).

    A route is new if its mirror's first used file lacks it, and has ended at the first
    used file after the last one that holds it. Routes still served count as at risk up
    to their present age, so that young ones don't pass for short-lived.
    """
    used = used_route_files(fetches, checks)
    lives = file_routes(fetches, lines, checks).groupBy("mirror", *ROUTE_KEY).agg(
        F.min("seq").alias("first"), F.max("seq").alias("last"),
        F.min("scheduled_for").alias("born"), F.max("scheduled_for").alias("seen")).where("first > 1")
    after = used.select("mirror", (F.col("seq") - 1).alias("last"), F.col("scheduled_for").alias("gone"))
    seconds = F.unix_timestamp(F.coalesce("gone", "seen")) - F.unix_timestamp("born")
    ages = lives.join(after, ["mirror", "last"], "left").groupBy(
        F.floor(seconds / 86_400).cast("int").alias("age_days")).agg(
        F.count(F.lit(1)).alias("routes"), F.count("gone").alias("ended"))
    # One row an age is left, so these windows are as short as the log has days.
    older, younger = Window.orderBy(F.desc("age_days")), Window.orderBy("age_days")
    return ages.withColumn("at_risk", F.sum("routes").over(older)).where("ended > 0").select(
        "age_days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(younger).alias("survival"))


UPSERT_COLUMNS = ["mirror", *ROUTE_KEY, "codeshare", "stops", "equipment", "first_seen"]


# The stored table also names the last file merged for the row's mirror, and a digest of all merged ones.
MERGED_MARKS = ["merged_until", "merged_files"]
STORED_SCHEMA = ("mirror string, airline string, source_airport_id string, dest_airport_id string, "
                 "codeshare string, stops string, equipment string, first_seen timestamp, "
                 "merged_until timestamp, merged_files bigint")


def route_rows(fetches: DataFrame, lines: DataFrame, used: DataFrame) -> DataFrame:
    """One row per (file of ``used``, route key): the attributes from the route's highest line number.

    Only the lines of those files are parsed.
    """
    wanted = fetches.join(used.select("fetch_id"), "fetch_id", "left_semi")
    parsed = parse_route_lines(wanted, lines).where(F.col("field_count") >= 9)
    return parsed.join(used, "fetch_id").groupBy("mirror", "seq", "scheduled_for", *ROUTE_KEY).agg(
        F.max(F.struct("line_no", "codeshare", "stops", "equipment")).alias("a")
    ).select("mirror", "seq", "scheduled_for", *ROUTE_KEY, "a.codeshare", "a.stops", "a.equipment")


def file_route_rows(fetches: DataFrame, lines: DataFrame, checks: DataFrame) -> DataFrame:
    """:func:`route_rows` of every used route file."""
    return route_rows(fetches, lines, used_route_files(fetches, checks))


def marked_files(used: DataFrame) -> DataFrame:
    """``used`` with ``merged_files``, a digest of the mirror's files up to and including each one.

    It covers the files' sizes, so lines that arrive after a file was merged change it.
    """
    so_far = Window.partitionBy("mirror").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return used.withColumn("merged_files", F.bit_xor(
        F.xxhash64("scheduled_for", "fetch_id", "lines", "bytes")).over(so_far))


def merged_files(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Per mirror of ``stored`` the number of the last file merged (``done``).

    A mirror whose merged files have changed since, as when an older day's file or
    more lines of a merged one arrive late, is left out: its table is built again from all its files.
    """
    marks = stored.select("mirror", *MERGED_MARKS).distinct()
    return files.withColumnRenamed("scheduled_for", "merged_until").join(
        marks, ["mirror", *MERGED_MARKS]).select("mirror", F.col("seq").alias("done"))


def newest_marks(files: DataFrame) -> DataFrame:
    """Per mirror the marks that a stored table bears once all of ``files`` are merged."""
    newest = files.groupBy("mirror").agg(F.max(F.struct("seq", "scheduled_for", "merged_files")).alias("f"))
    return newest.select("mirror", F.col("f.scheduled_for").alias("merged_until"), "f.merged_files")


def merge_new_files(fetches: DataFrame, lines: DataFrame, files: DataFrame, done: DataFrame,
                    stored: DataFrame) -> DataFrame:
    """The stored route table with every file merged that it doesn't hold yet, by key.

    ``files`` comes from :func:`marked_files` and ``done`` from :func:`merged_files`.
    The stored rows stand for their mirror's last merged file. A route is kept when
    the mirror's last file holds it, with that file's attributes; ``first_seen`` is
    the first day of the unbroken run of files that ends there (gaps and islands:
    ``seq - row_number`` is constant along a run).
    """
    fresh = files.join(done, "mirror", "left").where(F.col("done").isNull() | (F.col("seq") > F.col("done")))
    new = route_rows(fetches, lines, fresh.select("mirror", "seq", "scheduled_for", "fetch_id"))
    key = ["mirror", *ROUTE_KEY]
    details = ["codeshare", "stops", "equipment", "first_seen"]
    rows = new.withColumn("first_seen", F.col("scheduled_for")).select("seq", *key, *details).unionByName(
        stored.join(done, "mirror").select(F.col("done").alias("seq"), *key, *details))
    run = F.col("seq") - F.row_number().over(Window.partitionBy(*key).orderBy("seq"))
    runs = rows.withColumn("run", run).groupBy(*key, "run").agg(
        F.min("first_seen").alias("first_seen"), F.max("seq").alias("seq"),
        F.max_by(F.struct("codeshare", "stops", "equipment"), "seq").alias("last"))
    newest = files.groupBy("mirror").agg(F.max(F.struct("seq", "scheduled_for", "merged_files")).alias("f"))
    latest = newest.select("mirror", "f.seq", F.col("f.scheduled_for").alias("merged_until"), "f.merged_files")
    return runs.join(latest, ["mirror", "seq"]).select(
        *key, "last.codeshare", "last.stops", "last.equipment", "first_seen", *MERGED_MARKS)


def incremental_route_upsert(fetches: DataFrame, lines: DataFrame, checks: DataFrame) -> DataFrame:
    """The route table after every used file, starting from an empty one."""
    empty = fetches.sparkSession.createDataFrame([], STORED_SCHEMA)
    files = marked_files(used_route_files(fetches, checks))
    return merge_new_files(fetches, lines, files, merged_files(files, empty), empty).select(*UPSERT_COLUMNS)


def merge_route_file(table: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Merge one day's route file of each mirror into the upserted table, by key.

    ``day_rows`` holds mirror, the route key, codeshare, stops, equipment and
    ``scheduled_for`` of that file. Keys in the file are inserted or updated
    (keeping ``first_seen`` when the table already holds them), keys of the
    same mirror missing from the file are removed, and other mirrors are left
    alone. Merging the same file twice changes nothing.
    """
    key = ["mirror", *ROUTE_KEY]
    mirrors = day_rows.select("mirror").distinct()
    untouched = table.join(mirrors, "mirror", "left_anti")
    touched = table.join(mirrors, "mirror", "left_semi")
    merged = day_rows.alias("n").join(touched.alias("o"), key, "left").select(
        *key, "n.codeshare", "n.stops", "n.equipment",
        F.coalesce(F.col("o.first_seen"), F.col("n.scheduled_for")).alias("first_seen"),
    )
    return untouched.select(*UPSERT_COLUMNS).unionByName(merged.select(*UPSERT_COLUMNS))
