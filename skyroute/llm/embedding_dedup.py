"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one vector kept a group.

Vectors of a label are dealt to a few large blocks, and each pair of blocks is compared in
one task, so a vector is sent only as often as its label has blocks. Within a task, cells
keep the comparison local without losing pairs: of two cells, only those vectors are
multiplied that lie closer to the boundary between them than two linked vectors can be apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroute.llm.hashing import hash_share
from skyroute.llm.linking import (
    block_count, block_of, by_block, components, smallest_connected, whole_groups,
)
from skyroute.session import materialize

FIT_ROWS = 20_000
CELL_ROWS = 4_000
MAX_CELLS = 512
BLOCK_ROWS = 524_288  # a task holds two blocks: about half a gigabyte for 64 single-precision components
SPREAD_ROWS = 16_384  # labels with more vectors than this are dealt to up to SPREAD blocks, for more tasks
SPREAD = 4
CHUNK = 2_048
ROUNDS = 10


def fit_cells(units: np.ndarray, cells: int, rounds: int = ROUNDS) -> np.ndarray:
    """Unit-length centres of ``cells`` groups of unit vectors by spherical k-means."""
    rng = np.random.default_rng(7)
    centres = units[rng.permutation(len(units))[:cells]].copy()
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        for cell in range(len(centres)):
            total = units[nearest == cell].sum(axis=0)
            norm = np.linalg.norm(total)
            if norm > 0:
                centres[cell] = total / norm
    return centres


def _linkable(vector, label, key):
    """Vectors with a key, a label and only finite components that aren't all zero."""
    value = F.col(vector)
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (F.col(key).isNotNull() & F.col(label).isNotNull() & value.isNotNull()
            & ~F.coalesce(bad, F.lit(True)) & F.exists(value, lambda x: x != 0))


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    units = vectors.astype(np.float64)
    units /= np.abs(units).max(axis=1, keepdims=True)
    return units / np.linalg.norm(units, axis=1, keepdims=True)


def _by_cell(vectors: np.ndarray, rows: np.ndarray, centres: np.ndarray) -> dict[int, np.ndarray]:
    """``rows`` by the cell whose centre is nearest; vectors of another length than the centres' share one."""
    if not len(rows) or vectors.shape[1] != centres.shape[1]:
        return {0: rows}
    home = np.concatenate([(_unit_vectors(vectors[rows[i:i + CHUNK]]) @ centres.T).argmax(axis=1)
                           for i in range(0, len(rows), CHUNK)])
    order = np.argsort(home, kind="stable")
    cells, starts = np.unique(home[order], return_index=True)
    return dict(zip(cells.tolist(), np.split(rows[order], starts[1:])))


def linked_pairs(vectors: np.ndarray, low: np.ndarray, high: np.ndarray | None, centres: np.ndarray,
                 limit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each pair of a row of ``low`` and one of ``high`` whose cosine is ``limit`` or more, in portions.

    Without ``high``, each pair within ``low``.
    """
    reach = math.sqrt(max(2 - 2 * limit, 0))
    left = _by_cell(vectors, low, centres)
    right = left if high is None else _by_cell(vectors, high, centres)
    for one, rows in left.items():
        units = _unit_vectors(vectors[rows])
        for two, others in right.items():
            if high is None and two < one:
                continue
            a, x, b, y = rows, units, others, _unit_vectors(vectors[others])
            if one != two:
                across = centres[one] - centres[two]
                slack = reach * np.linalg.norm(across) + 1e-9
                near_a, near_b = x @ across <= slack, y @ across >= -slack
                a, x, b, y = a[near_a], x[near_a], b[near_b], y[near_b]
            for i in range(0, len(a), CHUNK):
                for j in range(i if high is None and one == two else 0, len(b), CHUNK):
                    p, q = np.nonzero(x[i:i + CHUNK] @ y[j:j + CHUNK].T >= limit)
                    p, q = p + i, q + j
                    if high is None and one == two:
                        p, q = p[p < q], q[p < q]
                    if len(p):
                        yield a[p], b[q]


def _compare(shared, limit: float):
    """Links within each pair of blocks: the copies linked to each node, and the smallest node reached."""
    key = ["label", "size", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, key):
            if len(rows) < 2:
                continue
            rows = rows.sort_values("node")
            vectors = np.stack(rows["v"].to_numpy())
            node, copies, block = (rows[c].to_numpy() for c in ("node", "copies", "block"))
            low, high = (np.flatnonzero(block == rows[c].iloc[0]) for c in ("low", "high"))
            if rows["low"].iloc[0] == rows["high"].iloc[0]:
                high = None
            links, root = np.zeros(len(node), np.int64), np.arange(len(node))
            for a, b in linked_pairs(vectors, low, high, shared.value, limit):
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                apart = root[a] != root[b]
                if apart.any():
                    ids, place = np.unique(np.r_[root[a[apart]], root[b[apart]]], return_inverse=True)
                    joined = np.arange(len(node))
                    joined[ids] = smallest_connected(*np.split(place, 2), ids)
                    root = joined[root]
            yield pd.DataFrame({"node": node, "links": links, "least": node[root]})[links > 0]

    return key, compare


def near_duplicates(vectors: DataFrame, limit: float = 0.98, key: str = "vec_id",
                    vector: str = "embedding", label: str = "label",
                    fit_rows: int = FIT_ROWS, cell_rows: int = CELL_ROWS,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per vector: key, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when their labels are equal and their cosine, in double
    precision, is at least ``limit`` (over 0). ``component_id`` is the smallest key reachable by
    links. Equal vectors are compared once and counted as often as they occur.
    Vectors that are null, zero, or hold null or non-finite components, and rows
    without key or label, link with nothing and are kept. Rows that repeat a key are
    counted as vectors of their own but share one place in the groups. An empty table
    gives an empty result; other columns are ignored.

    The cells' centres are fitted to at most ``fit_rows`` vectors, in hash order;
    all vectors are compared.
    """
    # Single precision is sent as it is, in half the bytes, and multiplied in double precision.
    single = vectors.schema[vector].dataType == T.ArrayType(T.FloatType(), True)
    number = "float" if single else "double"
    rows = vectors.select(F.col(key).alias("k"), F.col(label).alias("label"),
                          # Adding 0 turns -0.0 into 0.0, which is equal but hashes differently.
                          F.transform(F.col(vector).cast(f"array<{number}>"), lambda x: x + F.lit(0.0).cast(number))
                          .alias("v"))
    usable = _linkable("v", "label", "k")
    distinct = materialize(rows.where(usable).groupBy("label", "v").agg(
        F.min("k").cast("long").alias("node"), F.count(F.lit(1)).alias("copies")))
    total = distinct.count()
    if total == 0:
        return rows.select(F.col("k").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("k").alias("component_id"), F.lit(True).alias("kept"))
    sample = [r["v"] for r in distinct.select("v", F.xxhash64("node").alias("h"))
              .where(F.col("h") <= hash_share(fit_rows, total)).orderBy("h").limit(fit_rows).select("v").toLocalIterator()]
    dims = max(set(map(len, sample)), key=list(map(len, sample)).count)
    units = _unit_vectors(np.array([v for v in sample if len(v) == dims]))
    centres = fit_cells(units, min(MAX_CELLS, math.ceil(total / cell_rows)))

    group = ["label", "size"]
    sized = distinct.withColumn("size", F.size("v"))
    spread = F.least(F.lit(SPREAD), block_count(F.col("n"), min(SPREAD_ROWS, block_rows)))
    blocks = sized.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).select(
        *group, F.greatest(spread, block_count(F.col("n"), block_rows)).alias("blocks"))
    block_key, compare = _compare(vectors.sparkSession.sparkContext.broadcast(centres), limit)
    dealt = (
        sized.join(blocks, group)
        .withColumn("block", block_of(F.col("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other"))
    links = materialize(by_block(dealt, block_key).mapInPandas(
        compare, "node long, links long, least long"))
    joined = components(links.select(F.col("node").alias("src"), F.col("least").alias("dst")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    # Two independent hashes stand for a vector, so that none is sent again.
    digest = [F.xxhash64("v"), F.xxhash64(F.lit(1), "v")]
    found = distinct.select("node", "copies", F.col("label").alias("l"), digest[0].alias("h"), digest[1].alias("i")).join(
        counted, "node", "left").join(joined, "node", "left").select(
        "l", "h", "i",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    same = (F.col("label") == F.col("l")) & (digest[0] == F.col("h")) & (digest[1] == F.col("i"))
    return rows.join(found, usable & same, "left").select(
        F.col("k").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "k").alias("component_id"),
        F.coalesce(F.col("k") == F.col("component_id"), F.lit(True)).alias("kept"))
