"""Near-duplicate texts: consistent weighted sampling over TF-IDF shingles, bands, exact verification.

A text is the weighted set of its five-word shingles. A shingle weighs its count
times its IDF, which runs from 1 (in every document) to 1 + ``IDF_RANGE`` (in one
of ``RARE`` documents or fewer). Improved consistent weighted sampling draws
samples on which two texts agree with a probability equal to their weighted
Jaccard similarity; texts that agree on a whole band of samples meet in a bucket
and are compared exactly, within the bucket's blocks.

Document counts of shingles come from a count-min sketch over all documents. Its
error is a fixed share of the corpus, like the IDF's range, so weights mean the
same at every size, and its size is fixed, which is what allows broadcasting it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.llm.hashing import STEP, mix64
from skyroute.llm.linking import (
    block_count, block_of, by_block, components, smallest_connected, whole_groups,
)
from skyroute.session import materialize

WORDS = 5
SIMILARITY = 0.8
BANDS = 12
BAND_SAMPLES = 3
IDF_RANGE = 0.25
RARE = 1_000
SKETCH_BITS = 18
SKETCH_ROWS = 2
SKETCH_PARTS = 64
BLOCK_ROWS = 512
SLICE_WORDS = 200_000
COLUMNS = 4_096

_WORD = re.compile(r"\w+")


def word_lists(texts: list[str | None]) -> list[list[str]]:
    return [_WORD.findall(t.lower()) if t else [] for t in texts]


def shingles(words: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of several texts: ``(text position, hash, count)``, by text.

    A text of one to four words is one shingle; a text without words has none.
    """
    padded = [w if len(w) >= WORDS or not w else w + [""] * (WORDS - len(w)) for w in words]
    lengths = np.array([len(w) for w in padded])
    codes, distinct = pd.factorize(np.array(list(chain.from_iterable(padded)), dtype=object))
    if not len(codes):
        return np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, int)
    hashes = mix64(pd.util.hash_array(distinct, categorize=False))[codes]
    rolled = np.zeros(len(codes) - WORDS + 1, np.uint64)
    for i in range(WORDS):
        rolled = rolled * STEP + hashes[i:i + len(rolled)]
    first = np.cumsum(lengths) - lengths
    count = np.maximum(lengths - WORDS + 1, 0)
    text = np.repeat(np.arange(len(words)), count)
    start = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(len(text))
    hashes = mix64(rolled[start])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])
    return text[new], hashes[new], np.diff(np.r_[new, len(text)])


def _sketch_cells(hashes: np.ndarray) -> list[np.ndarray]:
    shift = 64 - SKETCH_BITS
    return [((hashes << np.uint64(SKETCH_BITS * row)) >> np.uint64(shift)).astype(np.int64)
            for row in range(SKETCH_ROWS)]


def _slices(texts: pd.Series) -> Iterator[tuple[slice, list[list[str]]]]:
    """Consecutive rows with at most about SLICE_WORDS words together, as word lists."""
    start, held, size = 0, [], 0
    for row, text in enumerate(texts):
        words = word_lists([text])[0]
        if held and size + len(words) > SLICE_WORDS:
            yield slice(start, row), held
            start, held, size = row, [], 0
        held.append(words)
        size += len(words)
    if held:
        yield slice(start, len(texts)), held


def document_shares(docs: DataFrame) -> np.ndarray:
    """A count-min sketch (rows x cells) of the share of documents that hold a shingle; ``docs`` has ``t``."""
    cells = 1 << SKETCH_BITS
    width = SKETCH_ROWS * cells // SKETCH_PARTS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, documents = np.zeros((SKETCH_ROWS, cells), np.int64), 0
        for batch in batches:
            for _, words in _slices(batch["t"]):
                _, hashes, _ = shingles(words)
                documents += sum(map(bool, words))
                for row, cell in enumerate(_sketch_cells(hashes)):
                    table[row] += np.bincount(cell, minlength=cells)
        if documents:
            parts = table.reshape(SKETCH_PARTS, width)
            yield pd.DataFrame({"part": range(SKETCH_PARTS), "documents": documents,
                                "counts": [p.tobytes() for p in parts]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        documents: dict[int, int] = {}
        for batch in batches:
            for part, n, counts in batch.itertuples(index=False):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
                documents[part] = documents.get(part, 0) + n
        if sums:
            yield pd.DataFrame({"part": list(sums), "documents": list(documents.values()),
                                "counts": [v.tobytes() for v in sums.values()]})

    schema = "part int, documents long, counts binary"
    rows = (docs.select("t").mapInPandas(count, schema).repartition("part")
            .mapInPandas(add, schema).collect())  # SKETCH_PARTS rows of fixed size
    table = np.zeros((SKETCH_PARTS, width))
    for row in rows:
        table[row["part"]] = np.frombuffer(row["counts"], np.int64) / row["documents"]
    return table.reshape(SKETCH_ROWS, cells)


def idf_table(shares: np.ndarray) -> np.ndarray:
    """IDF by sketch cell, in 256 steps from 0 (in every document) to 255 (in 1 of RARE or fewer)."""
    depth = -np.log(np.clip(shares, 1 / RARE, 1)) / np.log(RARE)
    return np.round(depth * 255).astype(np.uint8)


def idf_steps(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    # The smallest count of a shingle's cells is the closest, so the largest IDF.
    return np.max([table[row][cell] for row, cell in enumerate(_sketch_cells(hashes))], axis=0)


def _weight(steps: np.ndarray) -> np.ndarray:
    return (1 + IDF_RANGE / 255 * steps.astype(np.float32)).astype(np.float32)


class WeightedSampler:
    """Consistent weighted samples of sets: Gamma(2, 1) scales and a uniform shift for each element and sample.

    The variates are drawn from the element's hash through tables of 2^14 quantile draws.
    """

    BITS = 14

    def __init__(self, samples: int = BANDS * BAND_SAMPLES, seed: int = 11):
        rng = np.random.default_rng(seed)
        size = 1 << self.BITS
        self.r = rng.gamma(2, 1, size).astype(np.float32)
        self.per_r = (1 / self.r).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, size)).astype(np.float32)
        self.factors = rng.integers(1, 1 << 63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sample(self, hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Sample ids (sets x samples) of the sets that begin at ``starts`` in ``hashes``."""
        log_w = np.log(weights).astype(np.float32)
        low = (1 << self.BITS) - 1
        out = np.empty((len(starts), len(self.factors)), np.uint64)
        for k, factor in enumerate(self.factors):
            x = hashes * factor
            x ^= x >> np.uint64(32)
            x *= STEP
            i = (x >> np.uint64(64 - self.BITS)).astype(np.int64)
            j = (x >> np.uint64(64 - 2 * self.BITS)).astype(np.int64) & low
            shift = ((x >> np.uint64(12)) & np.uint64(0xFFFFFF)).astype(np.float32) / np.float32(1 << 24)
            r = self.r[i]
            t = np.floor(log_w * self.per_r[i] + shift)
            score = self.log_c[j] - r * (t - shift) - r
            # Positive floats sort like their bits, so one minimum finds score and element together.
            rank = np.maximum(score + np.float32(512), 0).view(np.uint32).astype(np.uint64)
            name = (x ^ t.astype(np.int64).view(np.uint64)) & np.uint64(0xFFFFFFFF)
            out[:, k] = np.minimum.reduceat((rank << np.uint64(32)) | name, starts)
        return out & np.uint64(0xFFFFFFFF)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key a band of samples (sets x bands)."""
    bands = samples.reshape(len(samples), BANDS, BAND_SAMPLES)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(BAND_SAMPLES):
        keys = mix64(keys * STEP + bands[:, :, i])
    return keys.view(np.int64)


def _signatures(docs: DataFrame, shared) -> DataFrame:
    """Per text with words: its key, a digest of its words and its band keys."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = WeightedSampler()
        for batch in batches:
            for rows, words in _slices(batch["t"]):
                text, hashes, count = shingles(words)
                if not len(text):
                    continue
                starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
                weights = count * _weight(idf_steps(hashes, shared.value))
                keys = band_keys(sampler.sample(hashes, weights, starts))
                yield pd.DataFrame({
                    "k": batch["k"].iloc[rows].to_numpy()[text[starts]],
                    "digest": [hashlib.blake2b(" ".join(words[i]).encode(), digest_size=16).digest()
                               for i in text[starts]],
                    "bands": list(keys)})

    return docs.mapInPandas(sign, "k long, digest binary, bands array<long>")


def _elements(docs: DataFrame, shared) -> DataFrame:
    """Rows with their text replaced by its weighted shingles: 4 bytes of hash and 1 of IDF for each occurrence."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, words in _slices(batch["t"]):
                text, hashes, count = shingles(words)
                steps = np.repeat(idf_steps(hashes, shared.value), count)
                nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                names = mix64(np.repeat(hashes, count) + nth.astype(np.uint64)).astype(np.uint32)
                ends = np.cumsum(np.bincount(text, count, len(words)).astype(int))
                cut = list(zip([0, *ends], ends))
                yield batch.iloc[rows][["node", "buckets"]].assign(
                    names=[names[a:b].tobytes() for a, b in cut],
                    steps=[steps[a:b].tobytes() for a, b in cut])

    return docs.select("node", "buckets", "t").mapInPandas(
        pack, "node long, buckets array<struct<key:long,n:long>>, names binary, steps binary")


def weighted_jaccard(names: list[bytes], steps: list[bytes]) -> np.ndarray:
    """Weighted Jaccard similarity of every two of the packed texts."""
    sizes = [len(s) for s in steps]
    row = np.repeat(np.arange(len(names)), sizes)
    weight = _weight(np.frombuffer(b"".join(steps), np.uint8)).astype(np.float64)
    total = np.bincount(row, weight, len(names))
    _, column, times = np.unique(np.frombuffer(b"".join(names), np.uint32),
                                 return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times[column] > 1)  # what only one text holds can't be common
    shared = shared[np.argsort(column[shared], kind="stable")]
    row, weight = row[shared], weight[shared]
    _, column = np.unique(column[shared], return_inverse=True)
    common = np.zeros((len(names), len(names)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        held = np.zeros((len(names), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        held[row[a:b], column[a:b] - first] = np.sqrt(weight[a:b])
        common += held @ held.T
    return common / (total[:, None] + total[None] - common)


def _verified_links(members: DataFrame, key: list[str], similarity: float) -> DataFrame:
    """Links between the components known so far that similar rows sharing ``key`` connect.

    ``component`` names a row's component. Of those that a task finds connected, each
    is linked with one: a ``hub`` where there is one. Hubs are the same in all tasks of
    a bucket, so tasks repeat each other's links, and repeated ones are dropped.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, key):
            known, place = np.unique(rows["component"].to_numpy(), return_inverse=True)
            if len(known) > 1:
                alike = np.nonzero(weighted_jaccard(list(rows["names"]), list(rows["steps"])) >= similarity - 1e-6)
                hub = np.zeros(len(known), bool)
                hub[place[rows["hub"].to_numpy(bool)]] = True
                order = np.lexsort((known, ~hub))
                rank = np.argsort(order)
                root = known[order[smallest_connected(place[alike[0]], place[alike[1]], rank)]]
                if (root != known).any():
                    yield pd.DataFrame({"src": known, "dst": root})[root != known]

    return by_block(members, key).mapInPandas(compare, "src long, dst long").distinct()


def _candidate_buckets(texts: DataFrame) -> DataFrame:
    """Per text the buckets it shares with others, without buckets that hold the same texts as another."""
    filed = texts.select("node", F.explode("bands").alias("key"))
    sets = filed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first"),
                                    F.bit_xor(F.xxhash64("node")).alias("members")).where("n > 1")
    kept = sets.groupBy("n", "first", "members").agg(F.min("key").alias("key")).select("key", "n")
    return filed.join(kept, "key").groupBy("node").agg(
        F.collect_list(F.struct("key", "n")).alias("buckets"))  # at most one a band


def _left_over(filed: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of buckets with several blocks: rows outside the bucket's largest component, and all rows."""
    joined = components(links)
    large = filed.where(F.col("blocks") > 1).join(joined, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    parts = large.groupBy("key", "component").agg(F.count(F.lit(1)).alias("rows"))
    largest = parts.groupBy("key").agg(
        F.max_by("component", F.struct("rows", "component")).alias("main"),
        F.sum("rows").alias("all"), F.max("rows").alias("most")).where("all > most").select(
        "key", "main", (F.col("all") - F.col("most")).alias("others"))
    large = large.drop("hub").join(largest, "key").withColumn("hub", F.col("component") == F.col("main"))
    return large.where(F.col("component") != F.col("main")), large


def near_duplicate_texts(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id",
                         text: str = "text", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per row of ``docs``: key, ``group_id`` (the group's smallest key) and ``kept``.

    Texts belong to one group when links of weighted Jaccard ``similarity`` or more
    connect them; texts with the same words in the same order always do. One row of
    each group is kept. Null and empty texts, texts without words and rows without
    a key link with nothing and are kept. Rows that repeat a key share its place.
    An empty table gives an empty result; other columns are ignored.

    Every row of a bucket is compared with its own block and with the bucket's first
    one. Only rows of large buckets that this leaves outside the bucket's largest
    component are then compared with all others, so a large family of copies costs
    in proportion to its size and no link is passed over. Only links that connect
    something new are stored: about one for each row of a bucket, at most.
    """
    rows = docs.select(F.col(key).cast("long").alias("k"), F.col(text).cast("string").alias("t"))
    usable = rows.where(F.col("k").isNotNull() & F.col("t").isNotNull())
    shared = docs.sparkSession.sparkContext.broadcast(idf_table(document_shares(usable)))
    signed = materialize(_signatures(usable, shared))
    texts = signed.groupBy("digest").agg(F.min("k").alias("node"), F.first("bands").alias("bands"))
    candidates = _candidate_buckets(texts)
    packed = _elements(usable.join(candidates, F.col("k") == F.col("node")), shared)
    blocks = block_count(F.col("bucket.n"), block_rows)
    filed = materialize(packed.withColumn("bucket", F.explode("buckets")).select(
        "node", "names", "steps", F.col("bucket.key").alias("key"), blocks.alias("blocks"),
        block_of(F.col("node"), blocks).alias("block")))

    filed = filed.withColumn("hub", F.col("block") == 0)
    with_first = filed.withColumn("component", F.col("node")).withColumn("part", F.explode(F.when(
        F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))))
    links = materialize(_verified_links(with_first, ["key", "part"], similarity))
    if not filed.where(F.col("blocks") > 1).isEmpty():
        others, everyone = _left_over(filed, links)
        groups = block_count(F.col("others"), block_rows)
        crossed = others.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
            "group", block_of(F.col("node"), groups)).unionByName(
            everyone.withColumn("part", F.col("block")).withColumn(
                "group", F.explode(F.sequence(F.lit(0), groups - 1))))
        again = _verified_links(crossed, ["key", "part", "group"], similarity)
        links = materialize(links.unionByName(again))
    joined = components(links)
    groups = texts.select("digest", "node").join(joined, "node", "left").select(
        F.col("digest").alias("d"), F.xxhash64("digest").alias("h"),
        F.coalesce("component", "node").alias("group_id"))
    found = signed.select("k", "digest").join(
        groups, (F.xxhash64("digest") == F.col("h")) & (F.col("digest") == F.col("d"))).groupBy("k").agg(
        F.min("group_id").alias("group_id")).withColumnRenamed("k", "found")
    return rows.select("k").join(found, F.col("k") == F.col("found"), "left").select(
        F.col("k").alias(key), F.coalesce("group_id", "k").alias("group_id"),
        F.coalesce(F.col("k") == F.coalesce("group_id", "k"), F.lit(True)).alias("kept"))
