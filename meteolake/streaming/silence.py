"""Alerts for stations that fall silent, from the raw observation log read as a stream.

A poll brings news of a station if it has a later reading of it than every poll
before. Each micro-batch is reduced to one row per station and poll, which is
merged into a stored table by arrival date; batches may hold polls in any order,
and one that is replayed changes nothing. The alerts are then derived from that
small table, so a station that is still silent has an open alert, which closes
when it returns. Polls are never parsed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.config import scratch_folder
from meteolake.operators.upsert import merge_into_partitions
from meteolake.plans.observations import OBSERVATION_ENTRIES_CTE, flatten_observations
from meteolake.sources import raw
from meteolake.sources.store import Warehouse

SILENT_AFTER_HOURS = 3
FILES_PER_BATCH = 1_000
ALERT_COLUMNS = ["station_id", "last_news_at", "last_ts", "alert_at", "back_at"]


def station_polls_seen(polls: DataFrame) -> DataFrame:
    """(station_id, ingested_at, last_ts, dt): the newest reading of each station in each poll.

    A row without station stands for the poll itself, as one without readings also moves the clock.
    """
    readings = flatten_observations(polls).groupBy("station_id", "ingested_at").agg(F.max("observation_ts").alias("last_ts"))
    arrivals = polls.select(F.lit(None).cast("long").alias("station_id"), "ingested_at", F.lit(None).cast("timestamp_ntz").alias("last_ts")).distinct()
    return readings.unionByName(arrivals).withColumn("dt", F.to_date("ingested_at"))


def silences(seen: DataFrame, hours: int = SILENT_AFTER_HOURS) -> DataFrame:
    """One row per stretch of more than ``hours`` without news of a station; ``back_at`` is NULL while it lasts."""
    in_order = Window.partitionBy("station_id").orderBy("ingested_at")
    newest_before = F.max("last_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    of_stations = seen.where("station_id is not null").withColumn("before", newest_before)
    news = of_stations.where("before is null or last_ts > before").withColumn("back_at", F.lead("ingested_at").over(in_order))
    clock = seen.agg(F.max("ingested_at").alias("now"))
    alert_at = F.timestamp_add("HOUR", F.lit(hours), F.col("ingested_at"))
    found = news.join(F.broadcast(clock)).where(alert_at < F.coalesce("back_at", "now"))
    return found.select("station_id", F.col("ingested_at").alias("last_news_at"), "last_ts", alert_at.alias("alert_at"), "back_at")


def start_silence_alerts(polls: DataFrame, warehouse: Warehouse, checkpoint: str):
    """Keep the stored alerts current from a stream of polls; returns the streaming query."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        seen = station_polls_seen(batch)
        merge_into_partitions(warehouse, "curated", "station_polls_seen", seen, ["station_id", "ingested_at"], ["last_ts"], "dt")
        warehouse.replace(silences(warehouse.read("curated", "station_polls_seen", seen.schema)), "delivery", "station_silence_alerts")

    return polls.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def station_silence_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the raw observation log to its end and return the alerts raised."""
    root = scratch_folder(spark, "station-silence")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    polls = raw.stream_table(spark, data_dir, "observation_polls", schemas.OBSERVATION_POLLS, FILES_PER_BATCH)
    start_silence_alerts(polls, warehouse, f"{root}/checkpoint").awaitTermination()
    return warehouse.read("delivery", "station_silence_alerts").select(*ALERT_COLUMNS)


# Equivalent SQL (DuckDB dialect) over the whole raw log.
STATION_SILENCE_ALERTS_SQL = f"""
WITH {OBSERVATION_ENTRIES_CTE},
seen AS (
  SELECT station_id, ingested_at, max(observation_ts) AS last_ts FROM typed_entries WHERE NOT null_reading GROUP BY ALL
),
news AS (
  SELECT s.* FROM seen s WHERE NOT EXISTS (
    FROM seen e WHERE e.station_id = s.station_id AND e.ingested_at < s.ingested_at AND e.last_ts >= s.last_ts)
),
gaps AS (SELECT *, lead(ingested_at) OVER (PARTITION BY station_id ORDER BY ingested_at) AS back_at FROM news)
SELECT station_id, ingested_at AS last_news_at, last_ts, ingested_at + INTERVAL {SILENT_AFTER_HOURS} HOUR AS alert_at, back_at
FROM gaps
WHERE ingested_at + INTERVAL {SILENT_AFTER_HOURS} HOUR < coalesce(back_at, (SELECT max(ingested_at) FROM observation_polls))
"""
