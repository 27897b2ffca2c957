"""Text quality without labels: weak labellers, their accuracies by expectation-maximisation, a linear scorer.

Each labeller objects to a document or stays silent, and several overlap on each
kind of defect. How often each combination of objections occurs is all that
expectation-maximisation needs to estimate how far to trust each labeller, and so
how likely a document with given objections is good. A linear scorer on hashed
tokens learns these likelihoods and then judges every text.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.llm.hashing import hash_share

FIT_ROWS = 3_000
FEATURE_BITS = 16
KEEP_FROM = 0.5
TABLE_WORDS = 500_000


_SYMBOL = re.compile(r"[^\w.,;:!?'\"()-]")
_FIELD_BITS = 32


def _token_marks(token: str) -> int:
    """What the labellers count in a token, as fields of one number, so that a text's counts are one sum."""
    wordless = not any(map(str.isalnum, token))
    fields = [
        len(_SYMBOL.findall(token)),
        len(token) > 3 and not any(map(str.isalnum, token[-3:])),
        token[0] in "|\t",
        wordless,
        len(token) > 1 and token[:2].isupper() and token[:2].isalpha(),
        sum(map(str.isupper, token)),
        token[-1] in ".!?",
        "!!" in token or "??" in token,
        len(token),
    ]
    return sum(int(n) << (_FIELD_BITS * i) for i, n in enumerate(fields))


class Labellers(dict):
    """The labellers, which object (1) to a text or don't (0); their limits needn't always be right."""

    def __missing__(self, token: str) -> int:
        if len(self) >= TABLE_WORDS:
            self.clear()
        self[token] = marks = _token_marks(token)
        return marks

    def objections(self, text: str) -> str:
        tokens = text.split()
        total = sum(map(self.__getitem__, tokens))
        symbols, tails, cells, wordless, capitals, upper, stops, shouts, size = (
            (total >> (_FIELD_BITS * i)) & ((1 << _FIELD_BITS) - 1) for i in range(9))
        words, twice = len(tokens), _repeats(tokens)
        thrice = sum(a == b == c for a, b, c in zip(tokens, tokens[1:], tokens[2:])) if twice else 0
        return "".join("01"[objects] for objects in (
            symbols > 0.05 * size + 1, tails > 0.1 * words + 1,
            cells > 0.1 * words + 1, wordless > 0.15 * words + 1,
            twice > 0.2 * words + 1, thrice > 0.1 * words + 1,
            capitals > 0.5 * words + 1, upper > 0.5 * size + 1,
            stops > 0.5 * words + 1, shouts > 0.2 * words + 1,
        ))


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """The chance to be good for each pattern of objections (patterns x labellers), which occurs ``counts`` times.

    Labellers are taken as independent given the truth. Texts without objections
    start as good, which settles which of the two classes is the good one.
    """
    said = patterns.astype(float)
    good = np.where(said.any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        logs = []
        for weight in (counts * (1 - good), counts * good):
            objects = (weight @ said + 1) / (weight.sum() + 2)
            logs.append(np.log(weight.sum() + 1) + said @ np.log(objects) + (1 - said) @ np.log(1 - objects))
        before, good = good, 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        if np.abs(good - before).max() < 1e-9:
            break
    return good


def token_features(token: str) -> tuple[int, int]:
    """Hashed features of a token: itself, and its shape (runs of letters, digits and each symbol)."""
    shape = []
    for c in token[:64]:
        kind = ("A" if c.isupper() else "a") if c.isalpha() else "0" if c.isdigit() else c
        if not shape or shape[-1] != kind:
            shape.append(kind)
    return tuple(zlib.crc32(t.encode("utf-8", "replace")) >> (32 - FEATURE_BITS)
                 for t in ("t" + token.lower(), "s" + "".join(shape)))


_REPEAT = zlib.crc32(b"repeat") >> (32 - FEATURE_BITS)


def _repeats(tokens: list[str]) -> int:
    return sum(map(str.__eq__, tokens, tokens[1:]))


class LinearScorer:
    """A logistic model on the mean of a text's hashed token features."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table: dict[str, float] = {}
        for batch in texts:
            sums = []
            for text in batch:
                tokens = text.split() if text else []
                fresh = set(tokens).difference(table)
                if len(table) + len(fresh) > TABLE_WORDS:
                    table.clear()
                    fresh = set(tokens)
                for t in fresh:
                    a, b = token_features(t)
                    table[t] = self.weights[a] + self.weights[b]
                total = sum(map(table.__getitem__, tokens)) + self.weights[_REPEAT] * _repeats(tokens)
                sums.append(total / max(len(tokens), 1))
            yield pd.Series(1 / (1 + np.exp(-np.array(sums, float) - self.bias)), index=batch.index)


def fit_scorer(texts: list[str], good: np.ndarray, steps: int = 200, rate: float = 0.5,
               ridge: float = 1e-6) -> LinearScorer:
    """Fit a scorer to texts and how likely each is good."""
    row, column, value = [], [], []
    features = functools.cache(token_features)
    for i, text in enumerate(texts):
        tokens = text.split()
        found, times = np.unique([f for t in tokens for f in features(t)] + [_REPEAT] * _repeats(tokens),
                                 return_counts=True)
        row.append(np.full(len(found), i))
        column.append(found.astype(int))
        value.append(times / max(len(tokens), 1))
    row, column, value = (np.concatenate(x) if x else np.zeros(0, int) for x in (row, column, value))
    size = 1 << FEATURE_BITS
    weights, bias, square, square_bias = np.zeros(size), 0.0, np.full(size, 1e-8), 1e-8
    for _ in range(steps):
        sums = np.bincount(row, value * weights[column], len(texts)) + bias
        error = (1 / (1 + np.exp(-np.clip(sums, -50, 50))) - good) / max(len(texts), 1)
        slope = np.bincount(column, value * error[row], size) + ridge * weights
        square += slope ** 2
        square_bias += error.sum() ** 2
        weights -= rate * slope / np.sqrt(square)
        bias -= rate * error.sum() / np.sqrt(square_bias)
    return LinearScorer(weights, float(bias))


def score_quality(docs: DataFrame, keep_from: float = KEEP_FROM, fit_rows: int = FIT_ROWS,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, ``quality`` (0 to 1) and ``kept`` (``quality`` >= ``keep_from``).

    The objections to all documents are counted; the linear scorer is fitted to at most
    ``fit_rows`` texts, in hash order. Null and empty texts have quality 0 and aren't
    kept. An empty table gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("k"), F.col(text).cast("string").alias("t"))
    filled = rows.where(F.length("t") > 0)

    def object_to(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labellers, seen = Labellers(), Counter()
        for batch in batches:
            seen.update(map(labellers.objections, batch["t"]))
        if seen:
            yield pd.DataFrame({"votes": list(seen), "n": list(seen.values())})

    counted = filled.select("t").mapInPandas(object_to, "votes string, n long").groupBy(
        "votes").agg(F.sum("n").alias("n")).collect()  # at most 2 ** labellers rows
    if not counted:
        return rows.select(F.col("k").alias(key), F.lit(0.0).alias("quality"), F.lit(False).alias("kept"))
    patterns = np.array([[vote == "1" for vote in r["votes"]] for r in counted])
    good = label_model(patterns, np.array([r["n"] for r in counted], float))
    likely = {r["votes"]: chance for r, chance in zip(counted, good)}
    place = hash_share(fit_rows, sum(r["n"] for r in counted))
    sample = [r["t"] for r in filled.withColumn("h", F.xxhash64("k", "t")).where(F.col("h") <= place)
              .groupBy("h").agg(F.first("t").alias("t")).orderBy("h").limit(fit_rows).collect()]
    labellers = Labellers()
    scorer = fit_scorer(sample, np.array([likely[labellers.objections(t)] for t in sample]))
    score = F.pandas_udf(scorer.score, "double")
    return rows.select(F.col("k").alias(key), F.when(F.length("t") > 0, score("t")).otherwise(
        F.lit(0.0)).alias("quality")).withColumn("kept", F.col("quality") >= keep_from)
