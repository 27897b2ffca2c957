"""Null tokens: whole-field text that stands for a missing value."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.schemas import NULL_TOKENS


def null_token(col: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The value, or null when the whole field equals a token (case-sensitive)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*[F.lit(t) for t in tokens]), c)


def is_present(col: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when the field is neither null nor a null token."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~c.isin(*[F.lit(t) for t in tokens])


def normalize_nulls(df: DataFrame, columns: Iterable[str] | None = None,
                    tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Every listed column (default: all) with null tokens turned into nulls, in one projection.

    Other text is kept byte for byte, so ' NA' and 'na' stay. Applying it twice
    changes nothing.
    """
    tokens = tuple(tokens)
    targets = set(df.columns if columns is None else columns)
    return df.select(*[
        null_token(F.col(c), tokens).alias(c) if c in targets else F.col(c)
        for c in df.columns
    ])
