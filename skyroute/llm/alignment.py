"""How two tokenizers cut the same texts: aligned tokens, and which ids stand for each other.

A byte-level tokenizer (A) and a SentencePiece model (B) encode every text. Where
tokens of both end at the same byte, the text is cut; between two cuts lies a group
of tokens that cover the same bytes, and the two tokens that end at a cut are linked.

Tasks work on slices of text in Arrow: token lists are flattened with their parents'
indices, a cumulative sum that restarts at each text gives the bytes at which tokens
end, a hash join on text and end finds the cuts, and grouping counts the linked ids.
Spark adds up the slices' counts, and hands each slice those of its own pairs, so no
task needs the whole table of pairs.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.llm.token_counts import ByteLevelCounter, byte_slices
from skyroute.session import checkpoint_dir, run_id

SLICE_BYTES = 4 << 20
MARK = "▁"

_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class Encoded:
    """Token ids of several texts: ``ids``, flattened, and how many each text has."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, surface: pa.Array):
        lists = pa.ListArray.from_arrays(pa.array(_starts(lengths), pa.int32()), pa.array(ids.astype(np.int32)))
        self.ids, self.text = pc.list_flatten(lists), pc.list_parent_indices(lists)
        self.lengths, self._surface = lengths, surface

    def spells(self, texts: list[bytes]) -> np.ndarray:
        """Per text, whether its tokens' bytes together are the text."""
        spelled = self._surface.take(self.ids)
        ends = np.frombuffer(spelled.buffers()[1], np.int32)[:len(spelled) + 1][_starts(self.lengths)]
        data = memoryview(spelled.buffers()[2] or b"").cast("B")
        return np.array([data[a:b] == t for a, b, t in zip(ends, ends[1:], texts)], bool)

    def ends(self, usable: np.ndarray, side: str) -> tuple[pa.Array, pa.Table]:
        """The tokens of usable texts, in order, and a table of their positions and where they end.

        An end is one number: the text's place in the upper 32 bits, the byte in it in the lower.
        """
        kept = pc.take(pa.array(usable), self.text)
        ids, text = self.ids.filter(kept), self.text.filter(kept)
        ends = np.cumsum(pc.binary_length(self._surface).take(ids).to_numpy().astype(np.int64))
        parent = text.to_numpy()
        first = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1]])[:len(parent)])
        before = np.concatenate([[0], ends])[first]
        ends -= np.repeat(before, np.diff(np.append(first, len(parent))))
        return ids, pa.table({"end": (parent.astype(np.int64) << 32) + ends, f"at_{side}": np.arange(len(ids))})


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


class Tokenizers:
    """Both tokenizers, with the bytes each of their ids stands for."""

    def __init__(self, vocabulary: bytes, model: bytes):
        import sentencepiece

        self._a = ByteLevelCounter(vocabulary)
        names = [b""] * (max(self._a.ranks.values()) + 1)
        for name, token in self._a.ranks.items():
            names[token] = name
        self.surface_a = pa.array(names, pa.binary())
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("the model has pieces that cross the start of a word")
        self.surface_b = pa.array([bytes.fromhex(m[1]) if (m := _BYTE_PIECE.fullmatch(p))
                                   else p.replace(MARK, " ").encode("utf-8") for p in pieces], pa.binary())
        self._lead = self._b.piece_to_id(MARK)

    def encode_a(self, spaced: list[bytes]) -> Encoded:
        found = [self._a.encode_plain(t.decode("utf-8")) if t else np.zeros(0, np.uint32) for t in spaced]
        return Encoded(np.concatenate(found), np.array([len(f) for f in found]), self.surface_a)

    def encode_b(self, spaced: list[bytes]) -> Encoded:
        """Texts are cut before each run of spaces, which no piece crosses, and each distinct word is encoded once."""
        data = np.frombuffer(b"".join(spaced), np.uint8)
        space = data == 0x20
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        texts = _starts(np.array([len(t) for t in spaced]))
        begins[texts[:-1][np.diff(texts) > 0]] = True
        starts = np.flatnonzero(begins)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)),
                                            pa.py_buffer(data)).dictionary_encode()
        # The library adds the first space itself; a lone one would be an empty text, without ids.
        pieces = [ids or [self._lead] for ids in
                  self._b.encode([w[1:] for w in words.dictionary.to_pylist()], num_threads=1)]
        taken = pa.array(pieces, pa.list_(pa.int32())).take(words.indices)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(taken).to_numpy())])
        lengths = np.diff(ends[np.searchsorted(starts, texts)])
        return Encoded(taken.flatten().to_numpy(), lengths, self.surface_b)


def align(tokenizers: Tokenizers, texts: list[str]) -> tuple[pa.Table, pa.Table]:
    """The ids linked at the cuts of several texts, in order, and a row of figures for each text."""
    spaced = [b" " + t.encode("utf-8") if t else b"" for t in texts]
    a, b = tokenizers.encode_a(spaced), tokenizers.encode_b(spaced)
    usable = a.spells(spaced) & b.spells(spaced) & np.array([bool(t) for t in spaced])
    (ids_a, ends_a), (ids_b, ends_b) = a.ends(usable, "a"), b.ends(usable, "b")
    cuts = ends_a.join(ends_b, "end", join_type="inner", use_threads=False).sort_by("at_a").combine_chunks()
    last_a, last_b = cuts["at_a"].chunk(0), cuts["at_b"].chunk(0)
    groups = [_grouped(ids_a, last_a), _grouped(ids_b, last_b)]
    n_groups = np.bincount(cuts["end"].to_numpy() >> 32, minlength=len(texts))
    lists = pa.ListArray.from_arrays(pa.array(_starts(n_groups), pa.int32()),
                                     pc.binary_join_element_wise(*groups, "|"))
    return pa.table({"id_a": ids_a.take(last_a), "id_b": ids_b.take(last_b)}), pa.table({
        "n_a": pa.array(np.where(usable, a.lengths, 0), pa.int64()),
        "n_b": pa.array(np.where(usable, b.lengths, 0), pa.int64()),
        "n_groups": pa.array(n_groups, pa.int64()), "groups": pc.binary_join(lists, ";")})


def _grouped(ids: pa.Array, last: pa.Array) -> pa.Array:
    """The ids between cuts, in decimal and joined by commas; ``last`` has each group's last position."""
    starts = pa.array(np.append(0, last.to_numpy() + 1), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(starts, ids.cast(pa.string())), ",")


def align_tokenizers(docs: DataFrame, vocabulary: bytes, model: bytes, key: str = "doc_id",
                     text: str = "text", keep_groups: bool = True) -> DataFrame:
    """One row per row of ``docs`` with its aligned tokens, and how usual its links are in the corpus.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the groups and ``n_links`` the links.
    ``count_sum`` adds up, over the links, how many links of all texts join the same two
    ids; ``n_best`` counts links whose B id is joined with no other A id more often.
    ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``, or with ``keep_groups=False``
    ``groups_sha256`` is its SHA-256 (empty without tokens).

    ``vocabulary`` is the content of a byte-level vocabulary's JSON file and ``model``
    that of a SentencePiece model. Special tokens' strings are ordinary text. Null and
    empty texts, and those that one of the two can't spell byte for byte, have no
    tokens. Repeated rows and null keys each give a row and count; other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((vocabulary, model))
    kept = docs.select(F.col(key).alias("k"), F.col(text).cast("string").alias("t"))
    kind = kept.schema["k"].dataType.simpleString()
    label = "groups" if keep_groups else "groups_sha256"
    figures = ["k", "n_a", "n_b", "n_groups", label]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*shared.value)
        width = len(tokenizers.surface_b)
        for batch in batches:
            done = 0
            for part in byte_slices(batch.column(1), SLICE_BYTES):
                cuts, found = align(tokenizers, part.to_pylist())
                pair = pc.add(pc.multiply(cuts["id_a"].cast(pa.int64()), width), cuts["id_b"])
                counts = pa.table({"pair": pair}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
                # A link is stored as the place of its pair among the slice's own.
                links = pc.index_in(pair, counts["pair"]).to_numpy().astype(np.int32)
                ends = _starts(found["n_groups"].to_numpy())
                groups = found["groups"]
                if not keep_groups:
                    groups = pa.array([hashlib.sha256(g.encode()).hexdigest() if g else ""
                                       for g in groups.to_pylist()], pa.string())
                name = uuid.uuid4().hex
                rows = pa.table({
                    "slice": pa.repeat(name, len(part)), "k": batch.column(0).slice(done, len(part)),
                    "n_a": found["n_a"], "n_b": found["n_b"], "n_groups": found["n_groups"], label: groups,
                    "links": pa.array([links[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())})
                pairs = pa.table({
                    "slice": pa.repeat(name, len(counts)), "pair": counts["pair"],
                    "b": pc.subtract(counts["pair"], pc.multiply(pc.divide(counts["pair"], width), width)),
                    "place": pa.array(np.arange(len(counts)), pa.int32()), "n": counts["count_all"]})
                done += len(part)
                for table in (rows, pairs):
                    full = pa.table([table[f.name].cast(f.type) if f.name in table.column_names
                                     else pa.nulls(len(table), f.type) for f in fields], schema=fields)
                    yield from full.combine_chunks().to_batches()

    fields = pa.schema([("slice", pa.string()), ("k", _arrow_type(kept)), ("n_a", pa.int64()), ("n_b", pa.int64()),
                        ("n_groups", pa.int64()), (label, pa.string()), ("links", pa.binary()),
                        ("pair", pa.int64()), ("b", pa.int64()), ("place", pa.int32()), ("n", pa.int64())])
    folder = f"{checkpoint_dir(spark)}/alignment-{run_id()}"
    kept.mapInArrow(encode, f"slice string, k {kind}, n_a long, n_b long, n_groups long, {label} string, "
                            "links binary, pair long, b long, place int, n long").write.parquet(folder)
    stored = spark.read.parquet(folder)
    pairs = stored.where("pair is not null").select("slice", "pair", "b", "place", "n")
    counts = pairs.groupBy("pair", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = pairs.select(F.col("slice").alias("home"), "pair", "place").join(judged, "pair").select(
        "home", "place", "count", "best")
    rows = stored.where("pair is null").select("slice", *figures, "links")

    def add_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("place")
        links = np.frombuffer(b"".join(rows["links"].to_pylist()), np.int32)
        ends = _starts(rows["n_groups"].to_numpy())
        sums = [np.diff(_starts(known[c].cast(pa.int64()).to_numpy()[links])[ends]) for c in ("best", "count")]
        return rows.select(figures).append_column("n_best", pa.array(sums[0], pa.int64())).append_column(
            "count_sum", pa.array(sums[1], pa.int64()))

    summed = rows.groupBy("slice").cogroup(known.groupBy("home")).applyInArrow(
        add_up, f"k {kind}, n_a long, n_b long, n_groups long, {label} string, n_best long, count_sum long")
    return summed.select(F.col("k").alias(key), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                         "n_best", "count_sum", label)


def _arrow_type(df: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema["k"].dataType)
