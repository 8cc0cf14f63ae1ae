"""Observations labelled with the station name and position of their own date.

The station dimension holds current values only, so a rename would relabel the
past. Here each reading takes the version of its station's history that was
valid on its date. Versions are spread over the months they cover, which makes
the interval join an equality join on station and month: a station with much of
the data is spread over many tasks, and no reading meets a version of another year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.config import scratch_folder
from meteolake.plans import delivery
from meteolake.plans.station_geo import STATION_HISTORY_SQL, station_history
from meteolake.sources import raw
from meteolake.sources.store import Warehouse

TABLE = "fact_observation_point_in_time"
VERSION_COLUMNS = ["station_name", "longitude", "latitude", "station_valid_from"]
COLUMNS = [*schemas.ENRICHED_COLUMNS, "station_valid_from"]


def label_point_in_time(hourly: DataFrame, history: DataFrame) -> DataFrame:
    """Hourly readings with the station version valid on their ``dt``; none before the first one.

    ``history`` holds versions that do not overlap: valid from a date up to, not including, another or NULL.
    """
    no_stations = hourly.sparkSession.createDataFrame([], "station_id long, station_name string, longitude double, latitude double")
    labelled = delivery.fact_observation_enriched(hourly, no_stations).drop("station_name", "longitude", "latitude")
    return with_station_versions(labelled, history).select(*COLUMNS)


def with_station_versions(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Rows of (station_id, dt, ...) with the name, position and ``station_valid_from`` of the version valid on ``dt``."""
    last_day = F.broadcast(rows.agg(F.max("dt").alias("last_day")))
    until = F.coalesce(F.date_sub("valid_to_dt", 1), "last_day")
    month = lambda day: F.trunc(day, "month")
    versions = history.join(last_day).where(F.col("valid_from_dt") <= until).select(
        F.col("station_id").cast("long").alias("listed_id"),
        "station_name",
        "longitude",
        "latitude",
        F.col("valid_from_dt").alias("station_valid_from"),
        until.alias("until"),
        F.explode(F.sequence(month("valid_from_dt"), month(until), F.expr("interval 1 month"))).alias("month"),
    )
    valid = (F.col("station_id") == F.col("listed_id")) & (month(F.col("dt")) == F.col("month")) & F.col("dt").between(F.col("station_valid_from"), F.col("until"))
    return rows.join(versions, valid, "left").select(*rows.columns, *VERSION_COLUMNS)


def refresh_point_in_time(warehouse: Warehouse, station_polls: DataFrame) -> DataFrame:
    """Replace the stored point-in-time table from the stored hourly observations, and return it."""
    hourly = warehouse.read("delivery", "fact_observation_hourly").select(*schemas.HOURLY_COLUMNS)
    return warehouse.replace(label_point_in_time(hourly, station_history(station_polls)), "delivery", TABLE, ["dt"])


def fact_observation_point_in_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hourly observations, then label them from the station history."""
    warehouse = Warehouse(spark, scratch_folder(spark, "point-in-time"))
    warehouse.replace(delivery.hourly_from(spark, data_dir), "delivery", "fact_observation_hourly", ["dt"])
    return refresh_point_in_time(warehouse, raw.station_polls(spark, data_dir))


# Equivalent SQL (DuckDB dialect) over the raw tables.
FACT_OBSERVATION_POINT_IN_TIME_SQL = f"""
SELECT e.* EXCLUDE (station_name, longitude, latitude, wind_dir_label, has_precip),
       h.station_name, h.longitude, h.latitude, e.wind_dir_label, e.has_precip, h.valid_from_dt AS station_valid_from
FROM ({delivery.FACT_OBSERVATION_ENRICHED_SQL}) e
LEFT JOIN ({STATION_HISTORY_SQL}) h
  ON h.station_id = e.station_id AND h.valid_from_dt <= e.dt AND (e.dt < h.valid_to_dt OR h.valid_to_dt IS NULL)
"""
