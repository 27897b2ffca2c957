"""Graph algorithms over the route network, as iterated DataFrame joins and aggregates.

Airports are the distinct source and destination ids of the published routes;
each route is a directed edge (repeats collapse to one edge). Every algorithm
keeps one small state row per airport, joins it with the edge list, aggregates
per airport, and repeats until nothing changes. Each round is checkpointed into
the cluster's checkpoint folder, so lineage stays one round deep and a lost
executor costs one round. The per-airport state is broadcast into the edge join
only while the airport count (counted, not estimated) is under a bound.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.session import materialize, run_id

MAX_BROADCAST_VERTICES = 2_000_000
DAMPING = 0.85
HUBS = 64  # one bit of a long each
MAX_PACKED = 10_000  # about so many destinations in one list


def edges_of(merged: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)`` of the published routes."""
    return merged.select(F.col("source_airport_id").alias("src"),
                         F.col("dest_airport_id").alias("dst")).distinct()


def vertices_of(edges: DataFrame) -> DataFrame:
    """Distinct airport ids at either end of an edge, as ``v``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("v")).distinct()


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= MAX_BROADCAST_VERTICES else df


# ---------------------------------------------------------------- components

def connected_components(edges: DataFrame) -> DataFrame:
    """Per airport: ``component``, the smallest id of its undirected connected part, and ``size``.

    In each round every airport points to its smallest neighbour, if that is smaller, and
    follows these pointers to their end. Airports that end at the same one are from then on
    one, and links within them are dropped, so each round has at most half the airports
    left and far fewer links. Rounds stop when no link is left.
    """
    links = materialize(edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    labels = materialize(vertices_of(edges).select("v", F.col("v").alias("label")))
    n = labels.count()
    while not links.isEmpty():
        ends = links.select("a", F.col("b").alias("v")).unionByName(links.select("a", F.col("a").alias("v")))
        ends = materialize(ends.groupBy("v").agg(F.min("a").alias("end")))
        while True:
            onward = _small(ends.select(F.col("v").alias("end"), F.col("end").alias("next")), n)
            further = materialize(ends.join(onward, "end").select("v", F.col("next").alias("end"), (
                F.col("next") != F.col("end")).alias("moved")))
            ends = further.select("v", "end")
            if further.where("moved").isEmpty():
                break
        end = _small(ends, n)
        links = materialize(links.join(end.toDF("a", "c"), "a").join(end.toDF("b", "d"), "b").where("c != d").select(
            F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct())
        labels = materialize(labels.join(end.toDF("label", "end"), "label", "left").select(
            "v", F.coalesce("end", "label").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("airport_id"), F.col("label").alias("component"), F.col("size").cast("long"))


# ---------------------------------------------------------------- breadth-first search

def min_legs(edges: DataFrame, origin: int) -> DataFrame:
    """Fewest edges from ``origin`` to every reachable airport (``airport_id``, ``legs``).

    Rounds run until a round reaches no new airport, which happens after at most
    as many rounds as there are airports.
    """
    spark = edges.sparkSession
    out_edges = materialize(edges.where(F.col("src") != F.col("dst")).repartition("src"))
    present = edges.where((F.col("src") == origin) | (F.col("dst") == origin)).limit(1).count() > 0
    if not present:
        return spark.createDataFrame([], "airport_id bigint, legs int")
    visited = materialize(spark.createDataFrame([(origin, 0)], "v bigint, legs int"))
    frontier = visited
    for k in itertools.count(1):
        step = (
            frontier.join(out_edges, frontier["v"] == out_edges["src"])
            .select(F.col("dst").alias("v")).distinct()
            .join(visited.select("v"), "v", "left_anti")
            .select("v", F.lit(k).alias("legs"))
        )
        frontier = materialize(step)
        if frontier.isEmpty():
            break
        visited = materialize(visited.unionByName(frontier))
    return visited.select(F.col("v").alias("airport_id"), F.col("legs").cast("int"))


def all_pairs_min_legs(edges: DataFrame, max_broadcast_edges: int = 5_000_000) -> DataFrame:
    """Fewest edges between every ordered pair of airports (``origin_airport_id``, ``airport_id``, ``legs``).

    One breadth-first search per airport, all run together: round k joins the
    level-k pairs (origin, airport) with the edge list, keeps the (origin, next
    airport) pairs not reached before, and appends them as level k + 1. Every
    airport reaches itself with 0 legs; pairs that are not connected get no row.
    Rounds run until a round reaches no new pair.

    Reached pairs go to a table in the warehouse folder, partitioned by level
    and bucketed on the pair. Each pair is written once, when first reached;
    each round reads its frontier by partition pruning, and the anti-join
    against everything reached so far reads the buckets in place, so only the
    new candidate pairs are shuffled (after a map-side de-duplication). The
    edge list is broadcast only while its counted size is under
    ``max_broadcast_edges``; past that the frontier is shuffled on the middle
    airport and adaptive execution splits hub airports. The result has one row
    per connected pair, growing with the square of the airport count: it is a
    table to write out, not to collect.
    """
    spark = edges.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = materialize(edges.where(F.col("src") != F.col("dst"))
                        .select(F.col("src").alias("v"), F.col("dst").alias("w")))
    step_edges = F.broadcast(links) if links.count() <= max_broadcast_edges else links
    table = f"all_pairs_min_legs_{run_id().replace('-', '_').lower()}"

    def append(pairs: DataFrame, level: int) -> None:
        (pairs.select("o", "v", F.lit(level).alias("legs"))
         .write.mode("append").format("parquet")
         .partitionBy("legs").bucketBy(buckets, "o", "v").saveAsTable(table))

    append(vertices_of(edges).select(F.col("v").alias("o"), "v"), 0)
    for k in itertools.count(1):
        reached = spark.table(table)
        frontier = reached.where(F.col("legs") == k - 1).select("o", "v")
        step = (
            frontier.join(step_edges, "v")
            .select("o", F.col("w").alias("v"))
            .distinct()
            .join(reached.select("o", "v"), ["o", "v"], "left_anti")
        )
        append(step, k)
        if spark.table(table).where(F.col("legs") == k).isEmpty():
            break
    return spark.table(table).select(F.col("o").alias("origin_airport_id"),
                                     F.col("v").alias("airport_id"), F.col("legs").cast("int"))


# ---------------------------------------------------------------- weighted shortest paths

def weighted_edges(distances: DataFrame) -> DataFrame:
    """Directed edges with the smallest route distance between each airport pair."""
    return distances.groupBy(F.col("source_airport_id").alias("src"),
                             F.col("dest_airport_id").alias("dst")).agg(
        F.min("distance_km").alias("w"))


def shortest_km(wedges: DataFrame, origin: int) -> DataFrame:
    """Least total distance from ``origin`` to every reachable airport (``airport_id``, ``km``).

    Bellman-Ford over the frontier: each round relaxes only the edges leaving
    airports whose distance improved in the previous round. Distances are not
    negative, so rounds end once no distance improves.
    """
    spark = wedges.sparkSession
    edges = materialize(wedges.where((F.col("src") != F.col("dst")) & F.col("w").isNotNull())
                        .repartition("src"))
    present = wedges.where((F.col("src") == origin) | (F.col("dst") == origin)).limit(1).count() > 0
    if not present:
        return spark.createDataFrame([], "airport_id bigint, km double")
    dist = materialize(spark.createDataFrame([(origin, 0.0)], "v bigint, d double"))
    frontier = dist
    while True:
        offers = (
            frontier.join(edges, frontier["v"] == edges["src"])
            .groupBy(F.col("dst").alias("v")).agg(F.min(F.col("d") + F.col("w")).alias("d"))
        )
        improved = materialize(
            offers.join(dist.withColumnRenamed("d", "old"), "v", "left")
            .where(F.col("old").isNull() | (F.col("d") < F.col("old")))
            .select("v", "d")
        )
        if improved.isEmpty():
            break
        dist = materialize(
            dist.join(improved.withColumnRenamed("d", "new"), "v", "full")
            .select("v", F.coalesce(F.col("new"), F.col("d")).alias("d"))
        )
        frontier = improved
    return dist.select(F.col("v").alias("airport_id"), F.col("d").alias("km"))


# ---------------------------------------------------------------- pagerank

def pagerank(edges: DataFrame, damping: float = DAMPING, rel_tol: float = 1e-8) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly; scores sum to 1.

    Rounds run until the largest relative change of any score is below
    ``rel_tol``; with geometric convergence at rate ``damping`` the remaining
    error is then below ``rel_tol * damping / (1 - damping)``.

    An airport's destinations are packed into lists, stored in buckets by airport. Each
    round therefore joins about one row an airport with the scores and moves no links,
    only what each destination receives.
    """
    spark = edges.sparkSession
    links = materialize(edges.where(F.col("src") != F.col("dst")))
    verts = materialize(vertices_of(edges))
    n = verts.count()
    out_deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    part = F.pmod(F.xxhash64("dst"), F.ceil(F.col("deg") / MAX_PACKED))
    packed = links.join(out_deg, "src").groupBy("src", "deg", part.alias("part")).agg(F.collect_list("dst").alias("to"))
    table, buckets = f"packed_links_{run_id().replace('-', '_').lower()}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    (packed.select("src", "to", (1.0 / F.col("deg")).alias("f")).repartition(buckets, "src")
     .write.format("parquet").bucketBy(buckets, "src").saveAsTable(table))
    packed = spark.table(table)
    has_out = out_deg.select(F.col("src").alias("v"), F.lit(True).alias("has_out"))
    nodes = materialize(verts.join(_small(has_out, n), "v", "left")
                        .select("v", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    scores = materialize(nodes.select("v", "has_out", F.lit(1.0 / n).alias("s")))
    base = (1.0 - damping) / n
    while True:
        s_small = _small(scores.select(F.col("v").alias("src"), "s"), n)
        contrib = packed.join(s_small, "src").select(F.explode("to").alias("v"), (F.col("s") * F.col("f")).alias("c")).groupBy(
            "v").agg(F.sum("c").alias("c"))
        dangling = scores.where(~F.col("has_out")).agg(F.coalesce(F.sum("s"), F.lit(0.0)).alias("dm"))
        new = (
            scores.join(contrib, "v", "left").crossJoin(F.broadcast(dangling))
            .select("v", "has_out", F.col("s").alias("old"),
                    (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0))
                                                     + F.col("dm") / n)).alias("s"))
        )
        new = materialize(new)  # one small row an airport; the plan stays the same size each round
        delta = new.agg(F.max(F.abs(F.col("s") - F.col("old")) / F.col("s")).alias("d")).first()["d"]
        scores = new.select("v", "has_out", "s")
        if delta is None or delta < rel_tol:
            break
    total = scores.agg(F.sum("s").alias("t"))
    return scores.crossJoin(F.broadcast(total)).select(
        F.col("v").alias("airport_id"), (F.col("s") / F.col("t")).alias("score"))


# ---------------------------------------------------------------- reach

def two_leg_reach(edges: DataFrame) -> DataFrame:
    """Per airport with an outgoing edge: airports reachable in one leg, and in one or two.

    Nearly all two-leg paths lead through a few hubs, so these paths are never listed. One
    bit stands for each of the ``HUBS`` busiest hubs: ``to_hubs`` says which of them an
    airport has links to, ``from_hubs`` which have links to it. A hub joins two airports if
    these share a bit, so airports are counted by their bits. Only paths through other
    airports that lead to places no hub leads to are listed, de-duplicated and added.
    The airport itself is never counted.
    """
    spark = edges.sparkSession
    e = materialize(edges.where(F.col("src") != F.col("dst")))
    ends = e.select(F.col("src").alias("v"), F.lit(1).alias("leaves")).unionByName(
        e.select(F.col("dst").alias("v"), F.lit(0).alias("leaves")))
    paths = ends.groupBy("v").agg((F.sum("leaves") * F.sum(1 - F.col("leaves"))).alias("paths")).where("paths > 0")
    busiest = [r.v for r in paths.orderBy(F.desc("paths"), "v").limit(HUBS).collect()]
    hubs = F.broadcast(spark.createDataFrame(list(enumerate(busiest)), "n int, hub bigint").select(
        "hub", F.expr("shiftleft(1L, n)").alias("bit")))
    to_hubs = e.join(hubs, e["dst"] == hubs["hub"]).groupBy("src").agg(F.bit_or("bit").alias("to_hubs"))
    from_hubs = e.join(hubs, e["src"] == hubs["hub"]).groupBy("dst").agg(F.bit_or("bit").alias("from_hubs"))
    to_hubs, from_hubs = materialize(to_hubs), materialize(from_hubs)

    kinds = to_hubs.select("to_hubs").distinct().repartition(4 * spark.sparkContext.defaultParallelism, "to_hubs")
    places = from_hubs.groupBy("from_hubs").agg(F.count(F.lit(1)).alias("n"))
    shared = F.expr("to_hubs & from_hubs") != 0
    through = kinds.crossJoin(F.broadcast(places)).where(shared).groupBy("to_hubs").agg(F.sum("n").alias("through"))

    marked = materialize(e.join(to_hubs, "src", "left").join(from_hubs, "dst", "left").select(
        "src", "dst", F.coalesce("to_hubs", F.lit(0)).alias("to_hubs"), F.coalesce("from_hubs", F.lit(0)).alias("from_hubs")))
    first = marked.select(F.col("src").alias("a"), F.col("dst").alias("b"), "to_hubs").join(
        hubs, F.col("b") == F.col("hub"), "left_anti")
    second = marked.select(F.col("src").alias("b"), F.col("dst").alias("c"), "from_hubs")
    others = first.join(second, "b").where(~shared & (F.col("a") != F.col("c"))).select("a", "c").unionByName(
        marked.where(~shared).select(F.col("src").alias("a"), F.col("dst").alias("c"))).distinct()
    others = others.groupBy("a").agg(F.count(F.lit(1)).alias("others"))

    direct = e.groupBy(F.col("src").alias("a")).agg(F.count(F.lit(1)).alias("direct"))
    back = from_hubs.withColumnRenamed("dst", "a")  # an airport that a hub leads back to is among those counted
    return (edges.select(F.col("src").alias("a")).distinct().join(direct, "a", "left").join(others, "a", "left")
            .join(to_hubs.withColumnRenamed("src", "a"), "a", "left").join(through, "to_hubs", "left")
            .join(back, "a", "left").select(
                F.col("a").alias("airport_id"), F.coalesce("direct", F.lit(0)).cast("long").alias("direct"),
                (F.coalesce("through", F.lit(0)) + F.coalesce("others", F.lit(0))
                 - F.when(shared, 1).otherwise(0)).cast("long").alias("within_two")))
