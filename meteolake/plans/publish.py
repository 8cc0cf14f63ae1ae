"""Publishing: per-day exports of the hourly fact and compaction of the raw logs."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.config import scratch_folder
from meteolake.plans import delivery
from meteolake.sources import raw
from meteolake.sources.store import publish_pointer, read_versioned

# Upper bound on rows per compacted file, so that one busy day becomes
# several files instead of one unbounded file.
MAX_ROWS_PER_FILE = 2_000


def export_by_day(df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Write ``df`` as one folder per ``dt``, replacing only the dates it holds; return it read back."""
    (
        df.select(*columns)
        .hint("rebalance", "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.select(*columns).schema).parquet(path).select(*columns)


def compact_log(spark: SparkSession, log: DataFrame, table_path: str, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Rewrite a raw log into a new version grouped by ingest date, then switch readers to it.

    Rows are range-partitioned on (dt, ingested_at) and a hash of the payload,
    so each task writes the files of a contiguous stretch of dates, and a bulk
    load under one stamp is spread over several tasks. The number of ranges follows the input's
    split count, which the file sizes determine. No row is dropped or merged.
    """
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    ranges = max(1, log.rdd.getNumPartitions())
    (
        log.repartitionByRange(ranges, "dt", "ingested_at", F.xxhash64("payload"))
        .sortWithinPartitions("dt", "ingested_at")
        .write.mode("error")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("dt")
        .parquet(f"{table_path}/{version}")
    )
    publish_pointer(spark, table_path, version)
    return read_versioned(spark, table_path, log.schema).select(*log.columns)


def export_hourly_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target = scratch_folder(spark, "export-hourly")
    return export_by_day(delivery.hourly_from(spark, data_dir), target, schemas.HOURLY_COLUMNS)


def raw_log_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both raw logs into a fresh location; return the compacted observation log."""
    root = scratch_folder(spark, "compaction")
    compact_log(spark, raw.station_polls(spark, data_dir), f"{root}/raw/station_polls")
    return compact_log(spark, raw.observation_polls(spark, data_dir), f"{root}/raw/observation_polls").select(
        "ingested_at", "dt", "hour", "payload"
    )


# Equivalent SQL (DuckDB dialect): exports and compaction change no row.

EXPORT_HOURLY_BY_DAY_SQL = delivery.FACT_OBSERVATION_HOURLY_SQL
RAW_LOG_COMPACTION_SQL = "SELECT ingested_at, dt, hour, payload FROM observation_polls"
