"""The text pipeline: from crawled documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and its decisions
hold for all later ones.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm.common import saved, table
from covisit.llm.decontaminate import drop_contaminated
from covisit.llm.language import keep_identified, learn_languages
from covisit.llm.overlap import keep_one_of_each
from covisit.llm.packing import pack_documents
from covisit.llm.suffixes import shorten_texts
from covisit.llm.tokens import tokenizer_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fit none of the labelled languages, and those without letters."""
    return keep_identified(docs, "text", learn_languages(docs, "doc_id", "text", "lang", F.lit(True)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return keep_one_of_each(docs, "doc_id", "text")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of the texts that stood in an earlier document."""
    return shorten_texts(docs, "doc_id", "text", 100).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, "text", table(spark, sf_dir, "benchmark"), "item_id", "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in training sequences of at most 4096 tokens."""
    return pack_documents(docs, "doc_id", "text", tokenizer_path(), 1, 4096)


STAGES = [
    ("language identification", identify_language),
    ("near copies", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", decontaminate),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written as Parquet and read again."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "pipeline")
    return docs
