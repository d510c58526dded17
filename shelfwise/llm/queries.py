"""The corpus operators with production parameters, over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.backoff import backoff_scores
from shelfwise.llm.contamination import contained_items
from shelfwise.llm.exact import exact_groups
from shelfwise.llm.jaccard import jaccard_groups
from shelfwise.llm.language import identify_language, learn_profiles
from shelfwise.llm.passages import drop_repeated_passages
from shelfwise.llm.pieces import decode_pieces, encode_pieces
from shelfwise.llm.quality import learn_quality, score_quality
from shelfwise.llm.sharding import ordered_number, place_documents
from shelfwise.llm.suffixes import drop_repeated_bytes


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(parts: int, id_column: str = "doc_id") -> Column:
    """A stable part from 0 for every document, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(parts))


def piece_model_file() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that is in it, by five-word shingles."""
    return contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four parts of them."""
    documents = _table(spark, tables_dir, "documents")
    profiles = learn_profiles(documents.where(fold(4) != 2))
    return identify_language(documents, profiles).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score"
    )


def piece_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids, with length and checksum of the text they decode to."""
    encoded = encode_pieces(_table(spark, tables_dir, "documents"), piece_model_file())
    return decode_pieces(encoded, piece_model_file()).select(
        "doc_id",
        "ids",
        F.array_size("ids").alias("n_pieces"),
        F.length("text").alias("decoded_chars"),
        F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_groups(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_groups(_table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards along a curve over text length, language and source."""
    dimensions = {
        "n_chars": F.col("n_chars"),
        "lang": ordered_number(F.col("lang")),
        "source": ordered_number(F.col("source")),
    }
    return place_documents(_table(spark, tables_dir, "documents"), dimensions, shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the corpus's own word pairs predict every document."""
    return backoff_scores(_table(spark, tables_dir, "documents"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stand earlier."""
    return drop_repeated_passages(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document, learned from two of three parts of the labels."""
    documents = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    model = learn_quality(documents.select("doc_id", "text").join(labels, "doc_id"))
    return score_quality(documents, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that stand elsewhere too."""
    return drop_repeated_bytes(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
