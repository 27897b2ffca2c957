"""Session helpers: a tuned local session, and the shared folders jobs write to.

Jobs never invent machine-local folders. Published and staged tables live under
the session's warehouse folder (``spark.sql.warehouse.dir``), and lineage is cut
with ``DataFrame.checkpoint()`` into the cluster's ``spark.checkpoint.dir``. Both
are cluster settings; a folder is only chosen here when the session has none.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "skyroute",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and the UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The session's table folder, where published and staged tables go."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; set under the warehouse folder only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    target = (configured or f"{warehouse_dir(spark)}/_checkpoints").rstrip("/")
    sc.setCheckpointDir(target)
    return (sc.getCheckpointDir() or target).rstrip("/")


def materialize(df):
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it back.

    Used where a small projection is read several times: it is computed once,
    lineage is cut, and a lost executor costs a re-read rather than a recompute.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_id() -> str:
    """A sortable id for one run: UTC time plus a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
