"""Label and number formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut_label(col: Column | str, width: int) -> Column:
    """The first ``width`` characters (Unicode code points), no padding."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, width)


def padded_label(col: Column | str, width: int) -> Column:
    """Cut to ``width`` characters, then padded on the right with spaces to exactly ``width``."""
    return F.rpad(cut_label(col, width), width, " ")


def thousands(col: Column | str) -> Column:
    """A number rounded half to even to a whole number, with commas every three digits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c, 0)


def one_decimal(col: Column | str) -> Column:
    """A number rounded half to even to one decimal, without separators."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.format_number(c, 1), ",", "")
