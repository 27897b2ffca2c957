"""Headed CSV staging files: written between steps and read back with declared types.

Fields are quoted with double quotes and inner quotes are doubled; nulls are
written as empty fields and spaces are never trimmed. Reading back uses the
declared schema, so no type inference pass runs; an empty-string text value may
come back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_staged_csv(df: DataFrame, path: str) -> None:
    """Replace the staging folder at ``path`` with ``df`` as headed CSV."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_staged_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a staging folder, typed by ``schema`` (or inferred when none is given).

    ``multiLine`` is on so that a quoted field holding a line break survives;
    each part file is still its own task.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)
