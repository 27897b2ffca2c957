"""Readers for the raw airport and route files.

The raw inputs arrive either as headerless CSV files (the format the mirrors
serve) or as all-text Parquet tables holding the same fields. Every field is
read as text; typing happens in cleaning. Missing or empty inputs fail early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroute.functions.csv_line import clean_line, raw_fields
from skyroute.schemas import (
    AIRPORT_RAW_COLUMNS, AIRPORTS_RAW_SCHEMA, ROUTE_RAW_COLUMNS, ROUTES_RAW_SCHEMA,
)

AIRPORTS_TABLE = "airports_dat"
ROUTES_TABLE = "routes_dat"
_WHOLE_LINE = "_whole_line"
FETCHES_TABLE = "feed_fetches"
LINES_TABLE = "feed_lines"


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project the named columns in order, as strings (missing columns become null)."""
    present = set(df.columns)
    return df.select(*[
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in columns
    ])


# Raise this when cleaning or joining changes, so that tables built by older rules are rebuilt.
BUILD_RULES = 2

# Inputs of up to this many splits (half a gigabyte by default) are dealt over all cores.
FEW_SPLITS = 4


def input_stamp(spark: SparkSession, paths: list[str]) -> str:
    """One text naming the build's rules, the inputs and their files' sizes and modification times."""
    return f"rules {BUILD_RULES};" + ";".join(f"{p}|{'|'.join(map(str, _file_stamp(spark, p)))}" for p in paths)


def _file_stamp(spark: SparkSession, path: str) -> tuple:
    """Size and modification time of the files under ``path``, without reading their content."""
    meta = spark.read.format("binaryFile").load(path).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
        F.max("modificationTime").alias("modified")).first()
    return (int(meta["files"]), int(meta["bytes"] or 0), str(meta["modified"]))


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt over every core when its scan yields only a few splits.

    A small file stored as one Parquet row group scans as a single task, and every
    later parse and join would run on one core. The bound is a fixed number of
    splits, so at most that many are ever moved, and only the columns in use.
    """
    if df.rdd.getNumPartitions() > FEW_SPLITS:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def read_airports_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw airport fields from an all-text Parquet table."""
    return spread(_as_text(spark.read.parquet(path), AIRPORT_RAW_COLUMNS))


def read_routes_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw route fields from an all-text Parquet table."""
    return spread(_as_text(spark.read.parquet(path), ROUTE_RAW_COLUMNS))


def load_raw_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(airports_raw, routes_raw)`` from a folder holding airports_dat and routes_dat."""
    return (
        read_airports_table(spark, table_path(base_dir, AIRPORTS_TABLE)),
        read_routes_table(spark, table_path(base_dir, ROUTES_TABLE)),
    )


def _read_headerless_csv(spark: SparkSession, path: str, schema, multi_line: bool) -> DataFrame:
    # Quotes are doubled inside quoted fields, so the escape character is the
    # quote itself; spaces are kept as they are. Short lines pad with nulls.
    whole = T.StructType([*schema.fields, T.StructField(_WHOLE_LINE, T.StringType())])
    lines = (
        spark.read.schema(whole)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _WHOLE_LINE)
        .option("columnPruning", "false")  # else fields beyond the columns in use go unnoticed
        .option("multiLine", str(multi_line).lower())
        .option("encoding", "UTF-8")
        .csv(path)
    )
    # Spark keeps the whole line where the number of fields is wrong. Short lines are
    # fine; a line with too many fields has lost some, so it stops the read.
    line = F.col(_WHOLE_LINE)
    spoiled = line.isNotNull() & (F.size(raw_fields(clean_line(line))) > len(schema))
    # Naming the first field also keeps Spark from reading nothing but whole lines, which it refuses.
    stop = F.raise_error(F.concat(F.lit(f"more than {len(schema)} fields in the line of "),
                                  F.coalesce(F.col(schema.names[0]), F.lit("?")), F.lit(": "), line))
    return lines.where(F.when(spoiled, stop.cast("boolean")).otherwise(F.lit(True))).select(*schema.names)


def scan_airports_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The 14-field headerless airport file, every field as text."""
    return _read_headerless_csv(spark, path, AIRPORTS_RAW_SCHEMA, multi_line)


def scan_routes_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The 9-field headerless route file, every field as text."""
    return _read_headerless_csv(spark, path, ROUTES_RAW_SCHEMA, multi_line)
