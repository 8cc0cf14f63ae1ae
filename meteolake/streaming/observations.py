"""Streaming maintenance of curated, daily, latest and ingest-monitor tables.

The raw observation log is read as a stream in any order and any batch
sizes. Nothing is dropped for lateness, so no watermark is used:

* The curated table is upserted per micro-batch by (station, time) with
  the curated winner rule. Keeping the greatest version is idempotent, so a
  batch replayed after a restart changes nothing.
* The daily table is recomputed for the observation dates a batch touches,
  from the stored curated rows of those dates, so revisions replace earlier
  values and are never added to them.
* Latest conditions and hourly ingest counts are stateful streaming
  aggregations whose state has one row per station or per ingest hour; each
  batch's updated rows replace the stored rows with the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.config import scratch_folder
from meteolake.operators.cleaning import null_sentinels
from meteolake.operators.upsert import replace_rows_by_key
from meteolake.plans import delivery, monitoring, observations
from meteolake.plans.refresh import merge_curated, refresh_daily_for
from meteolake.sources import raw
from meteolake.sources.store import Warehouse

LATEST_COLUMNS = ["station_id", "ts_hour", "ingested_at", *schemas.FACT_MEASURES]


def _run(query) -> None:
    query.awaitTermination()


def start_curated_merge(polls: DataFrame, warehouse: Warehouse, checkpoint: str, with_daily: bool = False):
    def apply(batch: DataFrame, batch_id: int) -> None:
        days = merge_curated(warehouse, batch)
        if with_daily:
            refresh_daily_for(warehouse, days)

    return (
        polls.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_state(polls: DataFrame) -> DataFrame:
    """Streaming aggregate: per station, the newest reading by time, then stamp, then tie rule."""
    typed = observations.type_entries(observations.raw_entries(polls)).where(~F.col("null_reading"))
    best = F.max(F.struct("observation_ts", "ingested_at", *schemas.MEASURES)).alias("b")
    latest = typed.groupBy("station_id").agg(best)
    flat = latest.select(
        "station_id",
        F.col("b.observation_ts").alias("ts_hour"),
        F.col("b.ingested_at").alias("ingested_at"),
        *[F.col(f"b.{m}").alias(m) for m in schemas.MEASURES],
    )
    return null_sentinels(flat, schemas.MEASURES, schemas.SENTINEL).select(*LATEST_COLUMNS)


def start_latest_conditions(polls: DataFrame, warehouse: Warehouse, checkpoint: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        replace_rows_by_key(warehouse, "delivery", "latest_conditions", batch, keys=["station_id"])

    return (
        latest_state(polls)
        .writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def poll_counts_per_row(polls: DataFrame) -> DataFrame:
    """Per poll row, without exploding it: ingest hour, entries and JSON-null readings."""
    return monitoring.poll_entry_counts(polls).select("window_start", "entries", "null_readings")


def poll_counts_state(polls: DataFrame) -> DataFrame:
    counts = poll_counts_per_row(polls).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("polls"),
        F.sum("entries").alias("entries"),
        F.sum("null_readings").alias("null_readings"),
    )
    return counts.select(
        "window_start",
        F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
        "polls",
        "entries",
        "null_readings",
    )


def start_poll_counts(polls: DataFrame, warehouse: Warehouse, checkpoint: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        replace_rows_by_key(warehouse, "delivery", "ingest_hourly_counts", batch, keys=["window_start"])

    return (
        poll_counts_state(polls)
        .writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Jobs over a data folder: the raw observation log is followed as a stream.

FILES_PER_BATCH = 1_000  # bounds what a batch reads when a long backlog waits


def _stream_setup(spark: SparkSession, data_dir: str, purpose: str) -> tuple[DataFrame, Warehouse, str]:
    root = scratch_folder(spark, purpose)
    polls = raw.stream_table(spark, data_dir, "observation_polls", schemas.OBSERVATION_POLLS, FILES_PER_BATCH)
    return polls, Warehouse(spark, f"{root}/warehouse"), f"{root}/checkpoint"


def streaming_curated_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    polls, warehouse, checkpoint = _stream_setup(spark, data_dir, "stream-curated")
    _run(start_curated_merge(polls, warehouse, checkpoint))
    return warehouse.read("curated", "curated_observations").select(*schemas.CURATED_OBSERVATION_COLUMNS)


def streaming_daily_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    polls, warehouse, checkpoint = _stream_setup(spark, data_dir, "stream-daily")
    _run(start_curated_merge(polls, warehouse, checkpoint, with_daily=True))
    return warehouse.read("delivery", "fact_station_daily").select(*schemas.DAILY_COLUMNS)


def streaming_latest_conditions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    polls, warehouse, checkpoint = _stream_setup(spark, data_dir, "stream-latest")
    _run(start_latest_conditions(polls, warehouse, checkpoint))
    return warehouse.read("delivery", "latest_conditions").select(*LATEST_COLUMNS)


def streaming_poll_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    polls, warehouse, checkpoint = _stream_setup(spark, data_dir, "stream-poll-counts")
    _run(start_poll_counts(polls, warehouse, checkpoint))
    return warehouse.read("delivery", "ingest_hourly_counts").select(
        "window_start", "window_end", "polls", "entries", "null_readings"
    )


# Equivalent SQL (DuckDB dialect): the streamed tables equal their batch
# definitions over the whole raw observation log.

STREAMING_CURATED_MERGE_SQL = observations.CURATED_OBSERVATIONS_SQL
STREAMING_DAILY_ROLLUP_SQL = delivery.FACT_STATION_DAILY_SQL
STREAMING_LATEST_CONDITIONS_SQL = f"""
SELECT {", ".join(LATEST_COLUMNS)} FROM ({delivery.FACT_STATION_LATEST_SQL})
"""
STREAMING_POLL_COUNTS_SQL = """
WITH w AS (SELECT date_trunc('hour', ingested_at) AS window_start, count(*) AS polls FROM observation_polls GROUP BY 1),
e AS (
  SELECT date_trunc('hour', p.ingested_at) AS window_start, count(*) AS entries,
         count(*) FILTER (WHERE s.type = 'NULL') AS null_readings
  FROM observation_polls p, json_each(p.payload) t, json_each(t.value) s GROUP BY 1
)
SELECT w.window_start, w.window_start + INTERVAL 1 HOUR AS window_end, w.polls,
       coalesce(e.entries, 0) AS entries, coalesce(e.null_readings, 0) AS null_readings
FROM w LEFT JOIN e USING (window_start)
"""
