"""Delivery facts: hourly, enriched, daily and latest conditions.

All four are plain projections, one left join and grouped aggregates. The
join to the dimension is left to Spark's planner: with adaptive execution it
becomes a broadcast join once the dimension's measured size is under the
broadcast threshold, and a shuffled join with skew splitting otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.operators.cleaning import null_sentinels
from meteolake.operators.latest import latest_per_key
from meteolake.plans.observations import (
    CURATED_OBSERVATIONS_CTE,
    OBSERVATION_ENTRIES_CTE,
    curated_observations,
    flatten_observations,
    with_time_parts,
)
from meteolake.plans.stations import CURATED_STATIONS_CTE, curated_stations, dim_station
from meteolake.sources import raw
from meteolake.sources.store import Warehouse


def compass_label(code: Column) -> Column:
    """Compass label of a wind direction code; 0, NULL and unknown codes give NULL."""
    label = None
    for value, name in schemas.COMPASS_LABELS.items():
        label = (F.when(code == value, F.lit(name)) if label is None else label.when(code == value, F.lit(name)))
    return label


def fact_observation_hourly(curated: DataFrame) -> DataFrame:
    """Curated readings with the -99 code made NULL in every measure and time columns renamed."""
    cleaned = null_sentinels(curated, schemas.MEASURES, schemas.SENTINEL)
    return cleaned.select(
        "ingested_at",
        F.col("observation_ts").alias("ts_hour"),
        "dt",
        F.col("hour_of_day").alias("hour"),
        "station_id",
        *schemas.FACT_MEASURES,
    )


def fact_observation_enriched(hourly: DataFrame, dim: DataFrame) -> DataFrame:
    """Hourly fact with the station's current name and position, compass label and rain flag."""
    stations = dim.select(
        F.col("station_id").cast("long").alias("dim_station_id"),
        "station_name",
        "longitude",
        "latitude",
    )
    joined = hourly.join(stations, hourly["station_id"] == stations["dim_station_id"], "left")
    return joined.select(
        *schemas.HOURLY_COLUMNS,
        "station_name",
        "longitude",
        "latitude",
        compass_label(F.col("id_direcc_vento")).alias("wind_dir_label"),
        F.coalesce(F.col("prec_acumulada") > 0, F.lit(False)).alias("has_precip"),
    )


def fact_station_daily(hourly: DataFrame) -> DataFrame:
    """Per observation date and station: rows present and daily aggregates, NULLs skipped."""
    return hourly.groupBy("dt", "station_id").agg(
        F.count(F.lit(1)).alias("hours_present"),
        F.avg("temperatura").alias("temp_avg"),
        F.min("temperatura").alias("temp_min"),
        F.max("temperatura").alias("temp_max"),
        F.sum("prec_acumulada").alias("prec_sum"),
        F.avg("intensidade_vento").alias("wind_avg"),
        F.avg("humidade").alias("hum_avg"),
        F.avg("pressao").alias("pressure_avg"),
        F.sum("radiacao").alias("radiation_sum"),
    )


def fact_station_latest(enriched: DataFrame) -> DataFrame:
    """Each station's enriched row with the greatest ts_hour, then ingested_at; rn is 1."""
    latest = latest_per_key(
        enriched,
        keys=["station_id"],
        order=["ts_hour", "ingested_at"],
        carry=[c for c in schemas.ENRICHED_COLUMNS if c != "station_id"],
    )
    return latest.select(*schemas.ENRICHED_COLUMNS, F.lit(1).cast("long").alias("rn"))


def newest_hourly(entries: DataFrame) -> DataFrame:
    """The hourly fact's newest row per station, taken straight from the entries.

    The newest reading of a station is also the winning version of its time, so
    the history need not be deduplicated first.
    """
    order = ["observation_ts", "ingested_at", *schemas.MEASURES]
    return fact_observation_hourly(with_time_parts(latest_per_key(entries, keys=["station_id"], order=order, carry=order)))


# Jobs over a data folder, which holds the raw logs or is a warehouse with stored tables.


def stored_or(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The delivery table ``name`` as stored in ``data_dir``, or as ``build`` derives it where none is stored."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.read("delivery", name) if warehouse.exists("delivery", name) else build()


def hourly_from(spark: SparkSession, data_dir: str) -> DataFrame:
    build = lambda: fact_observation_hourly(curated_observations(raw.observation_polls(spark, data_dir)))
    return stored_or(spark, data_dir, "fact_observation_hourly", build).select(*schemas.HOURLY_COLUMNS)


def dim_from(spark: SparkSession, data_dir: str) -> DataFrame:
    build = lambda: dim_station(curated_stations(raw.station_polls(spark, data_dir)))
    return stored_or(spark, data_dir, "dim_station", build).select(*schemas.DIM_STATION_COLUMNS)


def enriched_from(spark: SparkSession, data_dir: str) -> DataFrame:
    build = lambda: fact_observation_enriched(hourly_from(spark, data_dir), dim_from(spark, data_dir))
    return stored_or(spark, data_dir, "fact_observation_enriched", build).select(*schemas.ENRICHED_COLUMNS)


def daily_from(spark: SparkSession, data_dir: str) -> DataFrame:
    build = lambda: fact_station_daily(hourly_from(spark, data_dir))
    return stored_or(spark, data_dir, "fact_station_daily", build).select(*schemas.DAILY_COLUMNS)


def fact_observation_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_from(spark, data_dir)


def fact_observation_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_from(spark, data_dir)


def fact_station_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_from(spark, data_dir)


def fact_station_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    newest = newest_hourly(flatten_observations(raw.observation_polls(spark, data_dir)))
    return fact_observation_enriched(newest, dim_from(spark, data_dir)).withColumn("rn", F.lit(1).cast("long"))


# Equivalent SQL (DuckDB dialect) over the raw tables registered under their
# names, built on the curated and station statements.

_COMPASS_SQL = " ".join(f"WHEN {code} THEN '{label}'" for code, label in schemas.COMPASS_LABELS.items())

HOURLY_CTE = f"""
{OBSERVATION_ENTRIES_CTE}, {CURATED_OBSERVATIONS_CTE},
hourly AS (
  SELECT ingested_at, observation_ts AS ts_hour, dt, hour_of_day AS hour, station_id,
    {", ".join(f"nullif({c}, -99) AS {c}" for c in schemas.FACT_MEASURES)}
  FROM curated
),
daily AS (
  SELECT dt, station_id, count(*) AS hours_present, avg(temperatura) AS temp_avg,
    min(temperatura) AS temp_min, max(temperatura) AS temp_max, sum(prec_acumulada) AS prec_sum,
    avg(intensidade_vento) AS wind_avg, avg(humidade) AS hum_avg, avg(pressao) AS pressure_avg,
    sum(radiacao) AS radiation_sum
  FROM hourly GROUP BY dt, station_id
)"""

ENRICHED_CTE = f"""
{HOURLY_CTE}, {CURATED_STATIONS_CTE},
enriched AS (
  SELECT h.*, d.station_name, d.longitude, d.latitude,
    CASE h.id_direcc_vento {_COMPASS_SQL} END AS wind_dir_label,
    coalesce(h.prec_acumulada > 0, FALSE) AS has_precip
  FROM hourly h LEFT JOIN dim_station d ON h.station_id = d.station_id
)"""

FACT_OBSERVATION_HOURLY_SQL = f"WITH {HOURLY_CTE} SELECT * FROM hourly"
FACT_STATION_DAILY_SQL = f"WITH {HOURLY_CTE} SELECT * FROM daily"
FACT_OBSERVATION_ENRICHED_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"
FACT_STATION_LATEST_SQL = f"""
WITH {ENRICHED_CTE}
SELECT *, CAST(1 AS BIGINT) AS rn FROM enriched
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts_hour DESC, ingested_at DESC) = 1
"""
