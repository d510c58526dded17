"""From raw documents to token ids: the corpus pipeline.

Each stage takes the documents that its predecessor kept, and all but the last
return them with the columns they came with. ``run`` stores every stage's
result as Parquet in the shared checkpoint folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.contamination import contained_items
from shelfwise.llm.exact import exact_groups
from shelfwise.llm.jaccard import jaccard_groups
from shelfwise.llm.language import UNKNOWN, identify_language, learn_profiles
from shelfwise.llm.pieces import encode_pieces
from shelfwise.llm.queries import piece_model_file
from shelfwise.session import new_work_dir, store_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are in no language: NULL texts and those without a letter.

    Without any ``lang`` value there is nothing to tell languages by; the same documents go.
    """
    found = identify_language(docs, learn_profiles(docs))
    return docs.join(found.where(found.lang_pred == UNKNOWN).select("doc_id"), "doc_id", "left_anti")


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every text."""
    return docs.join(exact_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group that shares four fifths of its five-word shingles."""
    groups = jaccard_groups(docs, percent=80, words=5)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.join(contained_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and the piece ids of every text."""
    return encode_pieces(docs, piece_model_file())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_distinct_texts),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = store_table(stage(spark, docs, sf_dir), f"{work}/{number}")
    return docs
