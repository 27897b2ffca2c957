"""Token counts of whole texts, without moving token ids out of the tasks.

Texts go through an Arrow function that returns lengths only. Inside a task,
texts are taken in slices of about equal bytes, so a slice of long texts needs
no more memory than a slice of short ones, and a long text is encoded in parts.
A part ends before a space that stands between a visible character and a letter:
the byte-level split pattern always starts a new piece there, so the parts'
counts add up to the count of the whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
PART_CHARS = 1 << 16
LONG_RUN = 2048

# How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_SAFE_CUT = re.compile(r"(?<=\S)(?= [^\W\d_])")


def vocabulary_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _long_run(text: str) -> bool:
    """Whether ``text`` may hold an unbroken run that is slow to merge."""
    runs = list(map(len, text.split()))
    return max(runs, default=0) > LONG_RUN or len(text) - sum(runs) - len(runs) > LONG_RUN


class ByteLevelCounter:
    """Counts tokens of a byte-level vocabulary given as the content of its JSON file.

    Merging runs in tiktoken, which gives the same tokens as the JSON file's own
    library and is several times faster. Its time grows with the square of an
    unbroken run, so texts with very long runs go to the file's own library.
    """

    def __init__(self, content: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(content)
        to_byte = _byte_of_symbol()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ranks = {bytes(to_byte[c] for c in piece): rank
                      for piece, rank in spec["model"]["vocab"].items() if piece not in special}
        self._fast = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN,
                                       mergeable_ranks=self.ranks, special_tokens=special)
        self._special = list(special)
        self._own = Tokenizer.from_str(content.decode("utf-8"))

    def _count_part(self, text: str) -> int:
        if _long_run(text):
            return len(self._own.encode(text, add_special_tokens=False))
        if any(s in text for s in self._special):
            return len(self._fast.encode(text, allowed_special="all"))
        return len(self._fast.encode_ordinary(text))

    def count(self, text: str) -> int:
        return sum(map(self._count_part, safe_parts(text)))

    def encode_plain(self, text: str) -> np.ndarray:
        """The token ids of ``text``, in which special tokens' strings are ordinary text."""
        found = []
        for part in safe_parts(text):
            if _long_run(part):
                self._own.encode_special_tokens = True
                found.append(np.array(self._own.encode(part, add_special_tokens=False).ids, np.uint32))
                self._own.encode_special_tokens = False
            else:
                found.append(self._fast.encode_to_numpy(part, disallowed_special=()))
        return np.concatenate(found)


def safe_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of at least ``part_chars`` characters, cut only where no token can cross."""
    start = 0
    while len(text) - start > part_chars:
        cut = _SAFE_CUT.search(text, start + part_chars)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def byte_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a string column, each of about ``slice_bytes`` (one row at least)."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    start = size = 0
    for row, length in enumerate(lengths):
        if size and size + length > slice_bytes:
            yield column.slice(start, row - start)
            start, size = row, 0
        size += length
    if start < len(column):
        yield column.slice(start)


def count_tokens(docs: DataFrame, vocabulary: bytes, text: str = "text",
                 carry: Iterable[str] = ("doc_id",)) -> DataFrame:
    """``carry`` columns plus ``n_bytes`` and ``n_tokens`` of each whole text.

    ``vocabulary`` is the content of a byte-level vocabulary's JSON file. No begin
    or end token is counted; a special token's string inside a text counts as that
    token. Null texts count as empty (0 and 0); every row, repeated ones too, gives
    one row; an empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    carry = list(carry)
    kept = docs.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(carry)],
                       F.col(text).cast("string").alias("t"))

    names = [*kept.columns[:-1], "n_bytes", "n_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ByteLevelCounter(shared.value)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            tokens = [counter.count(t) if t else 0
                      for part in byte_slices(texts) for t in part.to_pylist()]
            n_bytes = pc.cast(pc.fill_null(pc.binary_length(texts), 0), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], n_bytes, pa.array(tokens, pa.int64())],
                names=names)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    counted = kept.mapInArrow(count, f"{fields}, n_bytes long, n_tokens long")
    return counted.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(carry)],
                          "n_bytes", "n_tokens")
