"""Turns a table of documents into packed training sequences.

Each stage works on what the one before it kept, written as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.llm import classifier, decontaminate, neardup, packing, rules
from tablesync.llm.storage import new_folder, written
from tablesync.llm.tokens import vocabulary


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, fitted on the labelled ones, finds good."""
    return classifier.good_documents(docs, classifier.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and are no outliers of their language and source."""
    return rules.passing(docs)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts share four fifths of their shingles."""
    return neardup.one_of_each(docs, 80)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of at most 4096."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", within_rules),
    ("near-duplicates", distinct),
    ("benchmark decontamination", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    folder, docs = new_folder(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
