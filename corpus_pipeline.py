"""Prepare a corpus for language-model training.

The stages run in order, each on all that the one before it kept; every
stage's result is written to the shared checkpoint folder and read back, so a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.config import scratch_folder
from meteolake.llm.contamination import contamination_report
from meteolake.llm.labelled import labelled_sample
from meteolake.llm.line_dedup import drop_repeated_lines
from meteolake.llm.near_duplicates import near_duplicates
from meteolake.llm.pieces import encode_documents, read_model
from meteolake.llm.textscan import documents
from meteolake.llm.toxicity import SAMPLE_ROWS, drop_toxic
from meteolake.sources.raw import table_path

BROADCAST_IDS = 2_000_000


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in ``rejected``, which is broadcast only if it is small."""
    rejected = rejected.select("doc_id").checkpoint()
    if rejected.count() <= BROADCAST_IDS:
        rejected = F.broadcast(rejected)
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the labelled documents of the corpus."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return drop_toxic(docs, labelled_sample(docs, labels, "toxic", F.lit(True), SAMPLE_ROWS))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one occurrence of every line that repeats across the corpus."""
    cleaned = drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of every group of near duplicates."""
    return without(docs, near_duplicates(docs).where("doc_id != component_id"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return without(docs, contamination_report(docs, benchmark).where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of every document with the byte spans they come from, checked by decoding."""
    return encode_documents(docs, read_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the encoded corpus."""
    folder, docs = scratch_folder(spark, "corpus"), documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
