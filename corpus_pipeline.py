"""A training corpus from raw documents: the stages, in order, and a job that runs them all.

Each stage takes (spark, docs, sf_dir), with ``docs`` what the stage before it kept
and ``sf_dir`` the folder of tables. ``run`` writes each stage's result as Parquet
under the session's checkpoint folder and reads it back as the next one's input,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyroute.llm import stages
from skyroute.session import checkpoint_dir, run_id
from skyroute.sources.raw import table_path

STAGES = [
    ("reject toxic documents", stages.reject_toxic),
    ("drop exact duplicates", stages.drop_exact_duplicates),
    ("drop near duplicates", stages.drop_near_duplicates),
    ("mix sources", stages.mix),
    ("encode and decode", stages.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``; the result is the last stage's."""
    folder = f"{checkpoint_dir(spark)}/corpus-{run_id()}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
