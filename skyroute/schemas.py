"""Schemas of the raw, cleaned and published route tables, and the null tokens.

Raw files are read with every field as text; cleaning assigns the types below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of the 14-field airport file, in file order.
AIRPORT_RAW_COLUMNS = [
    "airport_id", "name", "city", "country", "iata", "icao",
    "latitude", "longitude", "altitude", "timezone", "dst",
    "tz_database", "type", "source",
]

# Column names of the 9-field route file, in file order.
ROUTE_RAW_COLUMNS = [
    "airline", "airline_id", "source_airport", "source_airport_id",
    "dest_airport", "dest_airport_id", "codeshare", "stops", "equipment",
]

AIRPORTS_RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in AIRPORT_RAW_COLUMNS]
)
ROUTES_RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ROUTE_RAW_COLUMNS]
)

# Text that stands for a missing value when it is the whole field (case-sensitive):
# the file's own marker \N, the empty string, and the default missing-value
# spellings of the CSV reader the route files were designed for.
NULL_TOKENS = (
    "\\N", "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The file's own markers alone, for text columns where words such as NA are real values.
FILE_NULL_TOKENS = ("\\N", "")

AIRPORTS_SCHEMA = T.StructType([
    T.StructField("airport_id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("city", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("iata", T.StringType(), True),
    T.StructField("icao", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), False),
    T.StructField("longitude", T.DoubleType(), False),
    T.StructField("altitude", T.DoubleType(), True),
])

ROUTES_SCHEMA = T.StructType([
    T.StructField("airline", T.StringType(), False),
    T.StructField("airline_id", T.LongType(), True),
    T.StructField("source_airport_id", T.LongType(), False),
    T.StructField("dest_airport_id", T.LongType(), False),
    T.StructField("stops", T.LongType(), False),
    T.StructField("equipment", T.StringType(), True),
])

AIRPORT_COLUMNS = [f.name for f in AIRPORTS_SCHEMA.fields]
ROUTE_COLUMNS = [f.name for f in ROUTES_SCHEMA.fields]

# Airport columns copied onto each end of a route, and the name they take there.
ROLE_COLUMNS = [
    ("name", "airport_name"), ("city", "city"), ("country", "country"),
    ("iata", "iata"), ("icao", "icao"), ("latitude", "latitude"),
    ("longitude", "longitude"), ("altitude", "altitude"),
]

MERGED_COLUMNS = (
    ROUTE_COLUMNS
    + [f"source_{alias}" for _, alias in ROLE_COLUMNS]
    + [f"dest_{alias}" for _, alias in ROLE_COLUMNS]
)

_AIRPORT_TYPES = {f.name: f.dataType for f in AIRPORTS_SCHEMA.fields}

MERGED_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType, True) for f in ROUTES_SCHEMA.fields]
    + [T.StructField(f"source_{alias}", _AIRPORT_TYPES[src], True) for src, alias in ROLE_COLUMNS]
    + [T.StructField(f"dest_{alias}", _AIRPORT_TYPES[src], True) for src, alias in ROLE_COLUMNS]
)

PUBLISHED_TABLE = "airport_routes_merged"
