"""Preparation of a document corpus for training, stage by stage.

Each stage takes a session, the documents that the stage before it kept, and
the folder of the input tables, and returns a DataFrame.  ``run`` writes every
stage's result and reads it again, so that no stage repeats earlier work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import packing, personal_data, quality_model, reports, simhash, substrings
from martlake.llm.storage import unused_name, written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = reports.fitted_quality_model(spark, docs, sf_dir)
    return quality_model.accepted(docs, model, reports.QUALITY_BAR)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=2)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has.  A
    document of which nothing is left goes."""
    before, removed = counts = unused_name(docs, "words_before"), unused_name(docs, "words_removed")
    cut = substrings.cut_repeats(docs, 50, counts).filter((F.col(removed) < F.col(before)) | (F.col(removed) == 0))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return personal_data.masked(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences beside similar documents."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), window=1024)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
