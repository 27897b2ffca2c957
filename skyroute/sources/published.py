"""Publishing tables by full replacement, reading them back, and their metadata.

A publish writes the whole table into a new version folder and only then commits
it with a marker file of its own. Nothing is ever overwritten, so builds may run
at the same time: a run that fails or stops midway has no marker, and rows of two
runs never mix. A marker records which inputs the version was built from; readers
take the newest version, or the newest one of their own inputs. Row counts come from
an ``Observation`` on the write itself, so counting costs no second pass.
Old versions are kept; removing them is left to the storage retention policy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyroute.session import run_id


class TableMissingError(LookupError):
    """Raised when a published table has no committed version."""


@dataclass
class Published:
    """Where one publish went and how many rows it wrote."""

    name: str
    path: str
    version: str
    rows: int
    stamp: str = ""


def _markers(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/_commits"


def publish_table(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                  stamp: str = "", check=None) -> Published:
    """Write ``df`` as a new version of table ``name`` under ``root`` and commit it.

    ``stamp`` records which inputs the version was built from, so that readers can
    reuse the table instead of rebuilding it. ``check``, given the number of rows
    written, runs before the commit; if it raises, the version is never read.
    """
    spark = df.sparkSession
    version = run_id()
    path = f"{root.rstrip('/')}/{name}/version={version}"
    obs = Observation(f"publish_{name}_{version.replace('-', '_')}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(fmt).save(path)
    rows = int(obs.get["rows"])
    if check is not None:
        check(rows)
    (spark.createDataFrame([(f"{version}\t{stamp}",)], "value string")
     .coalesce(1).write.mode("errorifexists").text(f"{_markers(root, name)}/{version}"))
    return Published(name, path, version, rows, stamp)


def current_path(spark: SparkSession, root: str, name: str, stamp: str | None = None) -> str:
    """The folder of the newest committed version, of those built from ``stamp`` if given."""
    try:
        marks = spark.read.text(f"{_markers(root, name)}/*")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise TableMissingError(f"table {name} has not been published under {root}") from exc
    mark = F.split("value", "\t", 2)
    fitting = marks.select(mark[0].alias("version"), mark[1].alias("stamp"))
    if stamp is not None:
        fitting = fitting.where(F.col("stamp") == stamp)
    version = fitting.agg(F.max("version")).first()[0]
    if version is None:
        raise TableMissingError(f"table {name} has no fitting version under {root}")
    return f"{root.rstrip('/')}/{name}/version={version}"


def read_published(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The newest version of a published table."""
    return spark.read.format(fmt).load(current_path(spark, root, name))


def column_metadata(df: DataFrame) -> DataFrame:
    """One row per column of a table: ``position`` from 1, ``column_name`` and ``data_type``."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 1000) -> None:
    """Replace a database table with ``df`` over JDBC, one connection per partition."""
    (df.write.mode("overwrite").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read a database table over JDBC, split on a numeric column when one is given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions,
                               properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
