"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet in between, and
returns them with the columns they came with. The last stage returns the places of their pieces in
sequences of 2048 token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm import line_dedup, packing, repeated_passages, shingle_join, toxicity
from cellcast.llm.tables import read_table, stored


def with_length(documents: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date where the table has it."""
    return documents.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in documents.columns else documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the table ``labels`` finds toxic go."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out())
    return toxicity.drop_toxic(docs, labels)


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of equal or similar lines stays; documents all stay."""
    return with_length(line_dedup.remove_similar_lines(docs).select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return shingle_join.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 35 words or more that stand elsewhere too are cut; documents all stay."""
    return with_length(repeated_passages.remove_repeated_passages(docs).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_similar_lines", drop_similar_lines),
    ("drop_near_copies", drop_near_copies),
    ("drop_repeated_passages", drop_repeated_passages),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
