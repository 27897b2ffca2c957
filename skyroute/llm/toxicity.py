"""Toxic severity by cumulative-link ordinal regression on sparse text features.

A text's features are the words and word beginnings that labelled toxic texts
use far more often than others. One weight a feature serves all severity grades:
the chance of a grade above k is a logistic function of the weighted sum minus
the k-th of several ordered thresholds. The score is the expected grade.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 20_000
MAX_FEATURES = 20_000
MIN_EVIDENCE = 25.0
GRADES = 3
REJECT_FROM = 0.5
BEGINNINGS = (4, 5, 6)
TABLE_WORDS = 500_000

_WORD = re.compile(r"\w+")


def word_features(word: str) -> list[str]:
    """The word and its beginnings, which languages that inflect or compound words share."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


def words_of(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


class _Table(dict):
    """For each word the positions of its features in the model; grows as words are met."""

    def __init__(self, positions: dict[str, int]):
        super().__init__()
        self.positions = positions

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= TABLE_WORDS:
            self.clear()
        found = tuple(p for f in word_features(word) if (p := self.positions.get(f)) is not None)
        self[word] = found
        return found

    def count(self, text: str | None) -> Counter:
        """How often each of the model's features occurs in the text."""
        return Counter(p for found in map(self.__getitem__, words_of(text)) if found for p in found)


@dataclass
class SeverityModel:
    """Features with one weight each, and the ordered thresholds between the grades."""

    features: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, sums: np.ndarray) -> np.ndarray:
        """The expected grade: the sum over thresholds of the chance to be above each."""
        return (1 / (1 + np.exp(self.thresholds[None] - sums[:, None]))).sum(axis=1)

    def score(self, texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = _Table({f: i for i, f in enumerate(self.features)})
        for batch in texts:
            sums = [sum(self.weights[p] * np.log1p(n) for p, n in table.count(t).items())
                    for t in batch]
            yield pd.Series(self.expected(np.array(sums, float)), index=batch.index)


def fit_severity(rows: list[dict[int, int]], grades: np.ndarray, features: list[str],
                 steps: int = 400, rate: float = 0.05, ridge: float = 1e-4) -> SeverityModel:
    """Fit weights and thresholds to feature counts (position to count, a row each) and grades from 0."""
    top = int(grades.max(initial=1))
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.array([p for r in rows for p in r], int)
    value = np.log1p(np.array([n for r in rows for n in r.values()], float))
    # Thresholds are a first one and positive gaps, so they stay in order.
    state = np.r_[np.zeros(len(features)), 1.0, np.zeros(top - 1)]
    mean, square = np.zeros_like(state), np.zeros_like(state)
    share = 1 / max(len(rows), 1)
    for step in range(1, steps + 1):
        weights, gaps = state[:len(features)], np.exp(state[len(features) + 1:])
        thresholds = np.cumsum(np.r_[state[len(features)], gaps])
        sums = np.bincount(row, value * weights[column], len(rows))
        above = 1 / (1 + np.exp(np.clip(np.r_[-np.inf, thresholds, np.inf][None] - sums[:, None], -500, 500)))
        above[:, 0], above[:, -1] = 1, 0
        a, b = above[np.arange(len(rows)), grades], above[np.arange(len(rows)), grades + 1]
        chance = np.maximum(a - b, 1e-12)
        by_sum = 1 - a - b
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grades, -a * (1 - a) / chance)
        np.add.at(by_threshold, grades + 1, b * (1 - b) / chance)
        by_threshold = by_threshold[1:-1]
        later = np.cumsum(by_threshold[::-1])[::-1]
        slope = -share * np.r_[np.bincount(column, value * by_sum[row], len(features)),
                               later[0], later[1:] * gaps]
        slope[:len(features)] += ridge * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        state = state - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return SeverityModel(features, state[:len(features)],
                         np.cumsum(np.r_[state[len(features)], np.exp(state[len(features) + 1:])]))


def telling_features(labelled: DataFrame, max_features: int = MAX_FEATURES,
                     min_evidence: float = MIN_EVIDENCE) -> list[str]:
    """Features that texts with ``y`` = 1 hold more often than others (``t``, ``y``), strongest first.

    Most of the texts that hold a feature must have ``y`` = 1. The strength is the
    log-likelihood ratio between one and two shares of texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, flag in zip(*(column.to_pylist() for column in batch.columns)):
                held = {f for w in set(words_of(text)) for f in word_features(w)}
                seen[flag].update([*held, ""])  # the empty feature counts texts
        names = list(seen[0].keys() | seen[1].keys())
        yield from pa.table({
            "feature": pa.array(names, pa.string()),
            "without": pa.array([seen[0][n] for n in names], pa.int64()),
            "within": pa.array([seen[1][n] for n in names], pa.int64()),
        }).to_batches(max_chunksize=10_000)

    counts = labelled.select("t", "y").mapInArrow(
        count, "feature string, without long, within long").groupBy("feature").agg(
        F.sum("without").alias("b"), F.sum("within").alias("a"))
    totals = counts.where("feature = ''").select(F.col("a").alias("na"), F.col("b").alias("nb"))

    def gain(part: str, of: str) -> Column:
        share = F.try_divide(F.col(part), F.col(of))
        common = (F.col("a") + F.col("b")) / (F.col("na") + F.col("nb"))
        return (F.when(F.col(part) > 0, F.col(part) * F.log(share / common)).otherwise(0.0)
                + F.when(F.col(part) < F.col(of), (F.col(of) - F.col(part))
                         * F.log((1 - share) / (1 - common))).otherwise(0.0))

    strong = (
        counts.where("feature != '' and a > 2 and a > b").crossJoin(F.broadcast(totals))  # one row
        .where("a * nb > b * na").withColumn("gain", 2 * (gain("a", "na") + gain("b", "nb")))
        .where(F.col("gain") >= min_evidence)
        .orderBy(F.desc("gain"), "feature").limit(max_features))
    return [r["feature"] for r in strong.select("feature").collect()]  # at most max_features


def fit_from_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    flag: str = "toxic", fit_rows: int = FIT_ROWS) -> SeverityModel:
    """Fit a model from labels that only say whether a text is toxic.

    At most ``fit_rows`` labelled texts are used, in hash order. Clean texts have
    grade 0; toxic ones are graded 1 to GRADES by how much telling language they
    hold, in equal parts. Without toxic labels, or without features that tell, the
    model has no features and scores every text near 0.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(flag).isin(0, 1))
              .select(F.col(key).alias("k"), F.col(flag).cast("int").alias("y")).distinct()
              .orderBy(F.xxhash64("k"), "y").limit(fit_rows))
    labelled = docs.select(F.col(key).alias("k"), F.col(text).cast("string").alias("t")).join(
        F.broadcast(chosen), "k")  # at most fit_rows rows of two numbers
    features = telling_features(labelled)
    if not features:
        return SeverityModel([], np.zeros(0), np.full(GRADES, 10.0))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _Table({f: i for i, f in enumerate(features)})
        for batch in batches:
            found = [table.count(t) for t in batch["t"]]
            yield pd.DataFrame({"y": batch["y"], "positions": [list(c) for c in found],
                                "counts": [list(c.values()) for c in found]})

    rows = labelled.select("t", "y").mapInPandas(
        extract, "y int, positions array<int>, counts array<int>").collect()  # at most fit_rows
    toxic = np.array([r["y"] for r in rows]) == 1
    held = np.array([sum(r["counts"]) for r in rows])
    edges = np.quantile(held[toxic], np.arange(1, GRADES) / GRADES)
    grades = np.where(toxic, 1 + np.searchsorted(edges, held, side="left"), 0)
    return fit_severity([dict(zip(r["positions"], r["counts"])) for r in rows], grades, features)


def severity(text: Column, model: SeverityModel) -> Column:
    """The expected severity grade of each whole text, from 0; null and empty texts score as clean."""
    return F.pandas_udf(model.score, "double")(text.cast("string"))


def score_toxicity(docs: DataFrame, model: SeverityModel, reject_from: float = REJECT_FROM,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, ``severity`` and ``kept`` (severity below ``reject_from``)."""
    return docs.select(F.col(key), severity(F.col(text), model).alias("severity")).withColumn(
        "kept", F.col("severity") < reject_from)
