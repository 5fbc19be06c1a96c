"""Runnable jobs: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import (digests, filter_audit, packing, quality_model, rules, segmentation, simhash, substrings, toxicity,
                          url_filter)
from martlake.llm import personal_data as pii

# words as the reports count them: runs of anything but space and tab to carriage return
BLANKS = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return (simhash.near_duplicate_groups(documents(spark, folder), shingle_words=3, max_bits=2)
            .select("doc_id", "fingerprint", "component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier documents,
    and a digest of the words that remain."""
    left = substrings.cut_repeats(documents(spark, folder), window=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in each document, by kind, and a digest of
    the spans that have a fixed form."""
    found = pii.personal_spans(documents(spark, folder))

    def count(kind: str) -> F.Column:
        number = pii.KINDS.index(kind)
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS),
                        F.sha2(pii.span_text(F.col("base")), 256).alias("base_sha256"),
                        pii.span_text(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed token sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (packing.pack(documents(spark, folder), tokenizer, window=1024)
            .withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


QUALITY_BAR = 0.3


def held_out(doc_id: F.Column) -> F.Column:
    """Every fifth document by checksum; the quality model never learns from these."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fitted_quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality_model.QualityModel:
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return quality_model.trained(docs, labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out part."""
    docs = documents(spark, folder)
    scores = quality_model.scored(docs, fitted_quality_model(spark, docs, folder))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_BAR).cast("int").alias("predicted"))


def rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    entries = rules.ledger(documents(spark, folder))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (~rules.passes(F.col("failures"), "base")).alias("base_failed"),
                          rules.passes(F.col("failures"), "v1").alias("kept"), "failures")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of an edited copy, with their likeness."""
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (digests.compared_with_edit(documents(spark, folder), parts)
            .withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return toxicity.severity(docs, toxicity.trained(docs, labels))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces drawn for every document, and whether they spell the text again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentation.sampled_pieces(documents(spark, folder), model).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "restored")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in every order, by language."""
    return filter_audit.filter_audit(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every page is allowed, by rule or by what the rules teach."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    model = url_filter.trained(url_filter.labelled_by_rules(pages, URL_RULES))
    return url_filter.judged(pages, URL_RULES, model)
