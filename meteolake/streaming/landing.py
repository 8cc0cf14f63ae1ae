"""Continuous landing of the landing folder.

Arriving files are read as a stream and each micro-batch goes through the
same validation and idempotent append as batch landing. Progress is kept in
the stream's checkpoint; a replayed batch after a restart appends nothing
twice, because landing skips files already in the raw logs. When a batch
holds valid observations, also if they landed before a stop, the optional
``on_new_observations`` callback gets them, to refresh the derived tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.config import scratch_folder
from meteolake.plans.refresh import checked_refresh, refresh_touched_days
from meteolake.sources import landing, raw
from meteolake.sources.store import Warehouse

FILES_PER_BATCH = 100  # of the listing; bounds what one batch lands and refreshes


def start_landing_stream(
    files: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    on_new_observations: Callable[[Warehouse, DataFrame], None] | None = None,
    available_now: bool = True,
):
    """Start the landing stream over ``files`` (path, feed, modified_at, body); returns the query."""

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        observed = landing.land_files(warehouse, batch, "observations")
        landing.land_files(warehouse, batch, "stations")
        if on_new_observations is not None and not observed.isEmpty():
            on_new_observations(warehouse, observed)

    writer = files.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_rows(warehouse: Warehouse) -> DataFrame:
    """All rows landed into both raw logs: feed, path, stamp, date, hour and payload."""
    obs = landing.read_raw_log(warehouse, "observations").select(
        F.lit("observations").alias("feed"), F.col("source_path").alias("path"), "ingested_at", "dt", "hour", "payload"
    )
    st = landing.read_raw_log(warehouse, "stations").select(
        F.lit("stations").alias("feed"),
        F.col("source_path").alias("path"),
        "ingested_at",
        "dt",
        F.lit(None).cast("string").alias("hour"),
        "payload",
    )
    return obs.unionByName(st)


def stream_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables once, then land the landing folder listing as a stream, refreshing what each batch touches."""
    root = scratch_folder(spark, "stream-landing")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    polls = raw.observation_polls(spark, data_dir)
    station_polls = raw.station_polls(spark, data_dir)

    if not checked_refresh(warehouse, polls, station_polls).passed:
        raise RuntimeError("a declared check failed; later tables were not rebuilt")

    def refresh(wh: Warehouse, landed: DataFrame) -> None:
        if not refresh_touched_days(wh, landed).passed:
            raise RuntimeError("a declared check failed; later tables were not refreshed")

    files = raw.stream_table(spark, data_dir, "landing_files", schemas.LANDING_FILES, FILES_PER_BATCH)
    query = start_landing_stream(files, warehouse, f"{root}/checkpoint", on_new_observations=refresh)
    query.awaitTermination()
    return landed_rows(warehouse)
