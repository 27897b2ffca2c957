"""Lenient number parsing for the text fields of the raw files.

A number is a decimal literal: optional sign, digits with an optional fraction
(or a bare fraction such as ``.5``), an optional exponent, and optional spaces
around it. Anything else, and any literal whose value is not finite, is
unparseable and gives null. The regex guard keeps Spark from accepting forms
like ``12d``, ``7F`` or ``Infinity`` that its own cast allows. No null token is
a decimal literal, so parsing raw text and parsing it after null tokens are
removed give the same result; callers need not normalise first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_PLAIN_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
_SIGNED_INTEGER_PART = r"^ *([+-]?[0-9]*)"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_double(col: Column | str) -> Column:
    """The text as a finite double, or null when it is not a number."""
    c = _col(col)
    d = F.when(c.rlike(NUMBER_PATTERN), F.trim(c).try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def parse_truncated_long(col: Column | str) -> Column:
    """The number truncated toward zero as a long, or null when unparseable or out of range.

    Plain digit strings (the usual id) are cast directly; other literals without
    an exponent are truncated on their digits, so ids past 2^53 stay exact;
    exponent forms go through a double.
    """
    c = _col(col)
    digits_only = c.rlike(r"^[0-9]{1,18}\z")
    integer_part = F.regexp_extract(c, _SIGNED_INTEGER_PART, 1)
    from_digits = F.when(
        integer_part.rlike("[0-9]"), integer_part.try_cast("decimal(38,0)").try_cast("long")
    ).otherwise(F.lit(0).cast("long"))
    return (
        F.when(digits_only, c.cast("long"))
        .when(c.rlike(_PLAIN_PATTERN), from_digits)
        .otherwise(parse_double(c).try_cast("long"))
    )
