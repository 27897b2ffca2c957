"""Comparing groups of any size in blocks, and joining the links found to components.

A group is dealt out to blocks of bounded size, so that no task holds a whole
large group. A task sends on one link per row of its block (to the smallest
row it is connected with there), never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.operators.graph import connected_components


def block_count(rows: Column, block_rows: int) -> Column:
    """How many blocks of about ``block_rows`` a group of ``rows`` is dealt to."""
    return F.ceil(rows / F.lit(block_rows)).cast("int")


def block_of(node: Column, blocks: Column) -> Column:
    """The block, from 0, that a row belongs to."""
    return F.pmod(F.xxhash64(node, F.lit("block")), blocks).cast("int")


def by_block(rows: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` with those of one ``key`` together and next to each other, for ``whole_groups``."""
    return rows.repartition(*key).sortWithinPartitions(*key)


def whole_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of consecutive rows with equal ``key``, also across batch ends."""
    held = None
    for batch in batches:
        if batch.empty:
            continue
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        values = batch[key].to_numpy()
        starts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1)]
        for start, end in zip(starts, starts[1:]):
            yield batch.iloc[start:end]
        held = batch.iloc[starts[-1]:]
    if held is not None:
        yield held


def smallest_connected(rows: np.ndarray, others: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Per row the smallest of ``ids`` that it reaches through the links from ``rows`` to ``others``."""
    rows, others = np.r_[rows, others], np.r_[others, rows]
    smallest = ids.copy()
    while True:
        before = smallest.copy()
        np.minimum.at(smallest, rows, before[others])
        if (smallest == before).all():
            return smallest


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links`` (``src``, ``dst``): the smallest node reachable."""
    return connected_components(links.distinct()).select(
        F.col("airport_id").alias("node"), "component")
