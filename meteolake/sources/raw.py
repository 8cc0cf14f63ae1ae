"""Readers for the raw logs and the landing folder listing.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a directory of files). Each reader declares its schema so that
nothing is inferred, and reading stays a plain Parquet scan that Catalyst can
prune and push filters into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def observation_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw observation log: (ingested_at, dt, hour, payload), one row per landed poll."""
    return read_table(spark, table_path(data_dir, "observation_polls"), schemas.OBSERVATION_POLLS)


def station_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw station log: (ingested_at, dt, payload), one row per landed poll."""
    return read_table(spark, table_path(data_dir, "station_polls"), schemas.STATION_POLLS)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files waiting in the landing folder: (path, feed, modified_at, body)."""
    return read_table(spark, table_path(data_dir, "landing_files"), schemas.LANDING_FILES)


def late_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station files that arrived late: (path, feed, modified_at, body)."""
    return read_table(spark, table_path(data_dir, "late_station_files"), schemas.LANDING_FILES)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A raw table read as a stream of arriving Parquet files.

    The path is given as a one-character glob so that both a single file and
    a folder of files named ``<name>.parquet`` can be followed.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(data_dir, name)[:-1] + "[t]")


def spread_documents(docs: DataFrame) -> DataFrame:
    """Deal documents to ``spark.meteolake.parsePartitions`` tasks before parsing.

    Parsing dominates the cost of a poll, and a scan has one task per file
    split. Set this for inputs of a few large row groups; without it, documents
    are parsed where they are read.
    """
    partitions = docs.sparkSession.conf.get("spark.meteolake.parsePartitions", None)
    return docs.repartition(int(partitions)) if partitions and not docs.isStreaming else docs
