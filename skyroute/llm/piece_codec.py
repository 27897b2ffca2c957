"""SentencePiece encoding and decoding through a table of distinct words.

The model marks every space and never lets a piece run across the start of a
marked word. A text is therefore cut into marked words (a run of spaces and what
follows it up to the next space); each task segments a distinct word once, keeps
its ids and its decoded text in a table, and joins them back by position.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.llm.token_counts import byte_slices

MARK = "▁"
TABLE_WORDS = 1_000_000

_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class WordTable:
    """Ids and decoded text of each distinct marked word, segmented when first seen.

    At ``max_words`` entries the table starts afresh; words are then segmented
    again, which changes no result.
    """

    def __init__(self, model: bytes, max_words: int = TABLE_WORDS):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.max_words = max_words
        self.known: dict[str, tuple[str, int, str]] = {}
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("the model has pieces that cross the start of a word")
        self.lead = self.processor.piece_to_id(MARK)

    def _segment(self, words: list[str]) -> None:
        # Each word is given without its first mark, which the library adds again.
        encoded = self.processor.encode([w[1:].replace(MARK, " ") for w in words], num_threads=1)
        # A lone mark would be an empty text, which has no ids in the library.
        encoded = [ids or [self.lead] for ids in encoded]
        for word, ids, surface in zip(words, encoded, self.processor.decode(encoded, num_threads=1)):
            self.known[word] = (" ".join(map(str, ids)), len(ids), " " + surface)

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Per text ``(number of ids, ids joined by a space, decoded text)``, without an end id."""
        marked = [_WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        distinct = set().union(*marked)
        fresh = distinct.difference(self.known)
        if len(self.known) + len(fresh) > self.max_words:
            self.known.clear()
            fresh = distinct
        if fresh:
            self._segment(list(fresh))
        for words in marked:
            rows = [self.known[w] for w in words]
            yield (sum([r[1] for r in rows]), " ".join([r[0] for r in rows]),
                   "".join([r[2] for r in rows])[1:])


def encode_decode(docs: DataFrame, model: bytes, text: str = "text", key: str = "doc_id",
                  keep_ids: bool = True) -> DataFrame:
    """Per row: ``key``, ``n_tokens``, ``ids`` (decimal, joined by a space) and ``decoded`` text.

    ``model`` is the content of a SentencePiece model file. Ids end with the
    model's end id, which ``n_tokens`` counts and decoding leaves out. With
    ``keep_ids=False`` the two texts are replaced by their SHA-256
    (``ids_sha256``, ``decoded_sha256``), taken inside the task. Null texts count
    as empty: the end id alone and an empty text. Repeated rows each give a row;
    an empty table gives an empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(F.col(key).alias("k"), F.col(text).cast("string").alias("t"))
    names = ["ids", "decoded"] if keep_ids else ["ids_sha256", "decoded_sha256"]

    def convert(value: str) -> str:
        return value if keep_ids else hashlib.sha256(value.encode("utf-8")).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(shared.value)
        end = str(table.processor.eos_id())
        for batch in batches:
            done = 0
            for part in byte_slices(batch.column(1)):
                counts, ids, decoded = [], [], []
                for n, joined, surface in table.encode(part.to_pylist()):
                    counts.append(n + 1)
                    ids.append(convert(f"{joined} {end}" if n else end))
                    decoded.append(convert(surface))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(part)), pa.array(counts, pa.int64()),
                     pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                    names=["k", "n_tokens", *names])
                done += len(part)

    kind = kept.schema["k"].dataType.simpleString()
    result = kept.mapInArrow(run, f"k {kind}, n_tokens long, {names[0]} string, {names[1]} string")
    return result.withColumnRenamed("k", key)
