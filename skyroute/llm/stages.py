"""Corpus operators as filtering stages: documents in, the documents that stay out, columns unchanged.

Every function takes (spark, docs, folder); ``folder`` holds the other tables.
Ids may be null or repeated: the duplicate stages tell documents apart by id and
text together. An empty table gives an empty result, and any other columns of the
documents are handed on, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.llm.exact_dedup import exact_duplicates, normalised
from skyroute.llm.near_dedup import near_duplicate_texts
from skyroute.llm.piece_codec import encode_decode
from skyroute.llm.source_mix import repeat_documents
from skyroute.llm.token_counts import read_vocabulary, vocabulary_path
from skyroute.llm.toxicity import REJECT_FROM, fit_from_labels, severity
from skyroute.session import materialize
from skyroute.sources.raw import table_path


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose expected severity, by a model fitted to the labelled ones, is low."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = fit_from_labels(docs, labels)
    return docs.where(severity(F.col("text"), model) < REJECT_FROM)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal ones, also where the one that stays is delivered repeatedly."""
    judged = materialize(
        exact_duplicates(docs).groupBy(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest"))
        .agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
        .where("not kept or rows > 1"))
    same = (F.col("row.doc_id").eqNullSafe(F.col("id"))
            & (F.sha2(normalised(F.col("row.text")), 256) == F.col("digest")))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    single = rows.join(judged, same, "left_anti").select("row.*")
    repeated = judged.where("kept")
    if repeated.isEmpty():
        return single
    once = rows.join(repeated, same).dropDuplicates(["id", "digest"]).select("row.*")
    return single.unionByName(once)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one whose hash of id and text is smallest."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    place = F.xxhash64("row.doc_id", "row.text")
    found = near_duplicate_texts(rows.select(place.alias("place"), "row.text"), key="place")
    dropped = found.where("not kept").select("place")
    return rows.join(dropped, place == F.col("place"), "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice."""
    return repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and the text decoded from them."""
    return encode_decode(docs, read_vocabulary(vocabulary_path("piece_bpe_32k.model")))
