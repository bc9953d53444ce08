"""From raw documents to packed training sequences.

``run`` applies the stages in order to the ``documents`` table of a folder.
Each stage gets all rows that the one before it kept; its result is written
and read back, so a stage never repeats the work before it. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm import line_dedup, packing, quality_classifier, quality_rules, simhash_dedup
from wellspark.llm.common import read_table, written


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the folder's labels, rejects."""
    return quality_classifier.keep_good(docs, read_table(spark, folder, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the lines that a source repeats across its documents."""
    lines = line_dedup.drop_boilerplate(docs, "source")
    return lines.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.keep_one(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in training sequences; one row per piece of a document, with its token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
