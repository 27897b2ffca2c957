"""The corpus jobs: each takes a session and a folder of tables and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.llm.alignment import align_tokenizers
from skyroute.llm.embedding_dedup import near_duplicates
from skyroute.llm.exact_dedup import exact_duplicates
from skyroute.llm.licenses import find_notices
from skyroute.llm.near_dedup import near_duplicate_texts
from skyroute.llm.phrases import mine_phrases
from skyroute.llm.piece_codec import encode_decode
from skyroute.llm.quality import score_quality
from skyroute.llm.sharding import shard_documents
from skyroute.llm.source_mix import mix_sources
from skyroute.llm.token_counts import count_tokens, read_vocabulary, vocabulary_path
from skyroute.llm.toxicity import fit_from_labels, score_toxicity
from skyroute.sources.raw import table_path

CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token context."""
    counted = count_tokens(read_table(spark, folder, "documents"),
                           read_vocabulary(vocabulary_path()))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that holds 150% of all words, sources weighed 5, 2, 1."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids and decoded text, as a count and two digests."""
    return encode_decode(read_table(spark, folder, "documents"),
                         read_vocabulary(vocabulary_path("piece_bpe_32k.model")), keep_ids=False)


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents equal but for ASCII case, and the one that stays of each."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more, and the one that stays of each."""
    return near_duplicates(read_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with a weighted Jaccard similarity of 0.8 or more, and the one that stays of each."""
    return near_duplicate_texts(read_table(spark, folder, "documents"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxic severity of every document, and whether it is low enough to keep the document."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, fit_from_labels(docs, read_table(spark, folder, "labels")))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, learned from the votes of simple rules."""
    return score_quality(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return find_notices(read_table(spark, folder, "documents"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two or three words."""
    return mine_phrases(read_table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, and how usual their linked ids are."""
    return align_tokenizers(read_table(spark, folder, "documents"), read_vocabulary(vocabulary_path()),
                            read_vocabulary(vocabulary_path("piece_bpe_32k.model")), keep_groups=False)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes, equal texts together.

    ``law`` names what the shards balance; places change when shards are added, so
    ``grown_shard`` is null.
    """
    placed = shard_documents(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
