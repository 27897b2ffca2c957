"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from skyroute.functions.geo import haversine_km
from skyroute.functions.nulls import null_token, normalize_nulls
from skyroute.functions.numbers import NUMBER_PATTERN, parse_double, parse_truncated_long
from skyroute.functions.text import cut_label, padded_label, thousands, one_decimal

__all__ = [
    "haversine_km", "null_token", "normalize_nulls", "NUMBER_PATTERN", "parse_double",
    "parse_truncated_long", "cut_label", "padded_label", "thousands", "one_decimal",
]
