"""Phrases: words that stand together more often than their own counts explain.

Counting every word sequence of a corpus would need a table about as large as the
corpus, although nearly all sequences are rare. Two passes avoid it:

1. Sequences are dealt by hash to parts. Each part keeps a Misra-Gries summary,
   merged from the summaries of slices of text. Its capacity exceeds the part's
   occurrences divided by ``min_count``, so the error stays below ``min_count`` and
   every frequent sequence survives. Survivors are marked in a bitmap of fixed size.
2. Only sequences marked there are counted, exactly and by their text. A rare one
   that shares a mark costs a row and is dropped by its exact count.

Texts are read as UTF-8 bytes: ASCII letters are lower-cased, and every separator
is one ASCII byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroute.llm.hashing import STEP, mix64
from skyroute.llm.linking import by_block, whole_groups
from skyroute.llm.token_counts import byte_slices
from skyroute.session import materialize

MIN_COUNT = 10
MAX_WORDS = 3
TOP = 2_000
COVERED_PERCENT = 50
UNKNOWN_LANG = "und"

SLICE_BYTES = 4 << 20    # text whose sequences a task holds at once
PART_BYTES = 16 << 20   # text per part: about 7 million sequences, of which a tenth must fit
MARK_BITS = 28          # the bitmap of survivors takes 32 MB, whatever the corpus
MARK_BLOCKS = 16
RANK_SALTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_WORD, _SPACE, _BREAK = range(3)
_KIND = np.full(256, _WORD, np.uint8)
_KIND[list(b" \t")] = _SPACE
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK


class Words:
    """The words of several texts: ``codes`` into the ``distinct`` ones, and the piece each stands in."""

    def __init__(self, texts: pa.Array):
        # A line end between texts keeps their pieces apart.
        whole = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
        data = _LOWER[np.frombuffer(pc.binary_join(whole, "\n")[0].as_buffer(), np.uint8)]
        kind = _KIND[data]
        inside = np.concatenate([[False], kind == _WORD, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        encoded = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]])).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.piece = np.searchsorted(np.flatnonzero(kind == _BREAK), starts)

    def sequences(self, lang: str, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length ``n``: where sequences of n words start, and a hash of language and words."""
        seed = pd.util.hash_array(np.array([lang], dtype=object), categorize=False)[0]
        words = pd.util.hash_array(self.distinct.to_numpy(zero_copy_only=False), categorize=False)[self.codes]
        rolled = words + seed
        for n in range(1, longest + 1):
            if n > 1:
                rolled = rolled[:-1] * STEP + words[n - 1:]
            starts = np.flatnonzero(self.piece[:len(rolled)] == self.piece[n - 1:])
            yield n, starts, mix64(rolled[starts])
            if len(rolled) < 2:
                return

    def count(self, starts: np.ndarray, n: int) -> tuple[pa.Array, np.ndarray]:
        """The distinct sequences of ``n`` words among those at ``starts``, as text, and their counts."""
        # Each step renumbers the sequences so far, so that codes never outgrow 64 bits.
        first, codes = starts, self.codes[starts].astype(np.int64)
        for i in range(1, n):
            codes = np.unique(codes, return_inverse=True)[1] * len(self.distinct) + self.codes[starts + i]
        _, at, counts = np.unique(codes, return_index=True, return_counts=True)
        words = [self.distinct.take(pa.array(self.codes[first[at] + i])) for i in range(n)]
        return (pc.binary_join_element_wise(*words, " ") if n > 1 else words[0]), counts


class Summary:
    """A mergeable Misra-Gries summary: at most ``capacity`` names, each count at most ``error`` too low."""

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.names, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, names: np.ndarray, counts: np.ndarray) -> None:
        names = np.concatenate([self.names, names])
        order = np.argsort(names, kind="stable")
        names, counts = names[order], np.concatenate([self.counts, counts])[order]
        new = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])[:len(names)])
        self.names, self.counts = names[new], np.add.reduceat(counts, new) if len(new) else counts
        if len(self.names) > self.capacity:
            spare = len(self.names) - self.capacity - 1
            taken = np.partition(self.counts, spare)[spare]
            kept = self.counts > taken
            self.names, self.counts, self.error = self.names[kept], self.counts[kept] - taken, self.error + taken


def _texts_by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    langs, texts = batch.column(0), batch.column(1)
    for lang in pc.unique(langs):
        for part in byte_slices(texts.filter(pc.equal(langs, lang)), SLICE_BYTES):
            yield lang.as_py(), Words(part)


def _marks(parts: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The bit that stands for each name of each part."""
    return mix64((parts.astype(np.uint64) << np.uint64(32)) | names) >> np.uint64(64 - MARK_BITS)


def _place(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part and the name in it of each hash."""
    return (hashes >> np.uint64(32)) % np.uint64(parts), hashes.astype(np.uint32)


def frequent_marks(texts: DataFrame, min_count: int, max_words: int, parts: int) -> np.ndarray:
    """A bitmap in which every sequence that occurs ``min_count`` times is marked, and few others."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words in _texts_by_lang(batch):
                hashes = np.concatenate([np.zeros(0, np.uint64),
                                         *[h for _, _, h in words.sequences(lang, max_words)]])
                part, name = _place(hashes, parts)
                placed, counts = np.unique((part << np.uint64(32)) | name, return_counts=True)
                part, name = (placed >> np.uint64(32)).astype(np.int32), placed.astype(np.uint32)
                cuts = np.searchsorted(part, np.arange(parts + 1))
                for p in np.flatnonzero(cuts[1:] > cuts[:-1]):
                    n, c = name[cuts[p]:cuts[p + 1]], counts[cuts[p]:cuts[p + 1]]
                    often = c > 1
                    # The row with the mass sorts first, so the capacity is known before any name arrives.
                    yield pa.RecordBatch.from_pylist([
                        {"part": int(p), "mass": int(c.sum())},
                        {"part": int(p), "once": n[~often].tobytes(), "often": n[often].tobytes(),
                         "counts": c[often].tobytes()}], summary_fields)

    def survivors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["part"]):
            summary = Summary(int(rows["mass"].sum()) // min_count + 1)
            names, counts, held = [], [], 0
            for row in rows[rows["mass"].isna()].itertuples(index=False):
                once, often = np.frombuffer(row.once, np.uint32), np.frombuffer(row.often, np.uint32)
                names += [once, often]
                counts += [np.ones(len(once), np.int64), np.frombuffer(row.counts, np.int64)]
                held += len(once) + len(often)
                if held > summary.capacity:
                    summary.merge(np.concatenate(names), np.concatenate(counts))
                    names, counts, held = [], [], 0
            if held:
                summary.merge(np.concatenate(names), np.concatenate(counts))
            found = summary.names[summary.counts + summary.error >= min_count]
            marks = np.unique(_marks(np.full(len(found), rows["part"].iloc[0]), found)).astype(np.uint32)
            cuts = np.searchsorted(marks, np.arange(MARK_BLOCKS + 1) * block_bits)
            yield pd.DataFrame({"block": range(MARK_BLOCKS),
                                "marks": [marks[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]})

    def unite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, marks in batch.itertuples(index=False):
                bits.setdefault(block, np.zeros(block_bits, bool))[
                    np.frombuffer(marks, np.uint32) - block * block_bits] = True
        if bits:
            yield pd.DataFrame({"block": list(bits), "marks": [np.packbits(b).tobytes() for b in bits.values()]})

    block_bits = (1 << MARK_BITS) // MARK_BLOCKS
    summary_fields = pa.schema([("part", pa.int32()), ("mass", pa.int64()), ("once", pa.binary()),
                                ("often", pa.binary()), ("counts", pa.binary())])
    sliced = texts.mapInArrow(summarise, "part int, mass long, once binary, often binary, counts binary")
    summaries = sliced.repartition(parts, "part").sortWithinPartitions("part", F.col("mass").asc_nulls_last())
    schema = "block int, marks binary"
    rows = (summaries.mapInPandas(survivors, schema).repartition(MARK_BLOCKS, "block")
            .mapInPandas(unite, schema).collect())  # MARK_BLOCKS rows of fixed size
    table = np.zeros((MARK_BLOCKS, block_bits // 8), np.uint8)
    for row in rows:
        table[row["block"]] = np.frombuffer(row["marks"], np.uint8)
    return table.reshape(-1)


def count_sequences(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                    text: str = "text", lang: str = "lang", part_bytes: int = PART_BYTES) -> DataFrame:
    """Every sequence of 1 to ``max_words`` words that occurs ``min_count`` times in its language.

    Columns ``lang``, ``words``, ``phrase`` and ``f``, its exact count; one more row a
    language, with 0 words and an empty phrase, counts all its words.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"),
                        F.col(text).cast("string").alias("t")).where("t is not null")
    size = texts.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    parts = size // part_bytes + 1
    shared = docs.sparkSession.sparkContext.broadcast(frequent_marks(texts, min_count, max_words, parts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = shared.value
        for batch in batches:
            for lang_name, words in _texts_by_lang(batch):
                found = [(0, pa.array([""]), np.array([len(words.codes)]))]
                for n, starts, hashes in words.sequences(lang_name, max_words):
                    bit = _marks(*_place(hashes, parts))
                    frequent = (marked[bit >> np.uint64(3)] << (bit & np.uint64(7)).astype(np.uint8)) & 128 != 0
                    found.append((n, *words.count(starts[frequent], n)))
                for n, phrases, counts in found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang_name, len(phrases)), pa.repeat(pa.scalar(n, pa.int32()), len(phrases)),
                         phrases, pa.array(counts, pa.int64())], names=["lang", "words", "phrase", "f"])

    return texts.mapInArrow(count, "lang string, words int, phrase string, f long").groupBy(
        "lang", "words", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= min_count) | (F.col("words") == 0))


def _parts_of(longest: int):
    """Every contiguous part of two words or more of ``w``, itself left out."""
    return F.expr(f"""flatten(transform(sequence(2, {longest - 1}), n -> if(n < size(w), transform(
        sequence(1, size(w) - n + 1), i -> array_join(slice(w, i, n), ' ')), array())))""")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP,
                 covered_percent: int = COVERED_PERCENT, text: str = "text", lang: str = "lang",
                 part_bytes: int = PART_BYTES) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``max_words`` words within one piece of text and occurs ``a``
    times, ``min_count`` or more. Cut in two, its parts occur ``l`` and ``r`` times;
    ``score`` is a million times a * a / (l * r), rounded down, at its lowest-scoring
    cut. ``n`` counts the language's words. A phrase that lies in a longer one is left
    out when ``covered_percent`` of its occurrences or more do. Equal scores rank by
    count, then phrase.

    Null and empty texts hold no words, a null language is ``und``, repeated rows
    count each time, other columns are ignored, and an empty table gives no row.
    Arithmetic is exact for counts below 10^15.
    """
    counted = materialize(count_sequences(docs, min_count, max_words, text, lang, part_bytes))
    phrases = counted.where("words > 1").withColumn("w", F.split("phrase", " "))
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", "phrase", F.col("f").alias("a"), "k",
        F.expr("array_join(slice(w, 1, k), ' ')").alias("left"),
        F.expr("array_join(slice(w, k + 1, words), ' ')").alias("right"))
    known = counted.where("words > 0")
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    a, l, r = [F.col(c).cast("decimal(15,0)") for c in "alr"]
    scored = cuts.select("lang", "phrase", "a", "k", "l", "r", (a * a * F.lit(1_000_000)).alias("over"),
                         (l * r).alias("under")).withColumn("score", F.expr("over div under"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("b"))
    if max_words > 2:
        longer = phrases.where("words > 2").select(
            "lang", "f", F.explode(_parts_of(max_words)).alias("phrase")).groupBy("lang", "phrase").agg(
            F.max("f").alias("within"))
        best = best.join(longer, ["lang", "phrase"], "left").where(
            F.coalesce(F.col("within") * 100 < F.col("a") * covered_percent, F.lit(True)))
    found = best.select("lang", "phrase", "a", "b.l", "b.r", "b.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # No task ranks a whole language: its phrases are first cut to the best of each share.
    share = F.pmod(F.xxhash64("phrase"), F.lit(RANK_SALTS))
    for keys in (["lang", share], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
            F.col("rank") <= top)
    totals = counted.where("words = 0").select("lang", F.col("f").alias("n"))
    return found.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
