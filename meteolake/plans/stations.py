"""Station-list documents to a typed station list and the station dimension.

A station poll is a JSON array of features
``{"properties": {"idEstacao", "localEstacao"}, "geometry": {"coordinates": [lon, lat]}}``.
Only each ingest day's last poll counts for that day; a station is then known
by its newest appearance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.functions.jsondoc import STRICT_JSON, STRICT_JSON_FAILFAST, typed_number
from meteolake.operators.latest import latest_per_key
from meteolake.sources import raw

FEATURE_TYPE = "properties string, geometry string"
PROPERTIES_TYPE = "idEstacao string, localEstacao string"
GEOMETRY_TYPE = "coordinates array<string>"


def flatten_stations(polls: DataFrame, *carried: Column) -> DataFrame:
    """One typed row per feature that carries a station id, with its array position.

    An element that is not an object has no id and is skipped.
    The id accepts a number or a numeric string and fails on anything else
    or on a value outside the 32-bit range (ANSI casts). A geometry that is not
    an object with coordinates gives a NULL position.
    """
    features = polls.select(
        "ingested_at",
        "dt",
        *carried,
        F.posexplode(F.from_json("payload", "array<string>", STRICT_JSON_FAILFAST)).alias("position", "element"),
    )
    features = features.withColumn("f", F.from_json("element", FEATURE_TYPE, STRICT_JSON)).select(
        "*",
        F.from_json("f.properties", PROPERTIES_TYPE, STRICT_JSON).alias("properties"),
        F.from_json("f.geometry", GEOMETRY_TYPE, STRICT_JSON).alias("geometry"),
    )
    coords = F.col("geometry.coordinates")
    return features.where(F.col("properties.idEstacao").isNotNull()).select(
        *[c for c in features.columns if c not in ("position", "element", "f", "properties", "geometry")],
        F.col("position").cast("int").alias("position"),
        typed_number(F.col("properties.idEstacao"), integer=True, what="station id", required=True).alias("station_id"),
        F.col("properties.localEstacao").alias("station_name"),
        typed_number(F.get(coords, 0)).alias("longitude"),
        typed_number(F.get(coords, 1)).alias("latitude"),
    )


def daily_station_snapshot(polls: DataFrame) -> DataFrame:
    """The last poll of each ingest day; equal stamps fall to the greatest payload."""
    last = latest_per_key(polls, keys=["dt"], order=["ingested_at", "payload"], carry=["ingested_at", "payload"])
    return last.select(
        "dt", "ingested_at", F.json_array_length("payload").cast("int").alias("features"), "payload"
    )


def curated_stations(polls: DataFrame) -> DataFrame:
    """Newest name and position of every station, from each day's last poll.

    Newest means greatest ``ingested_at``, then ``dt``, then array position,
    so a station listed twice keeps its later element.
    """
    snapshots = daily_station_snapshot(polls).select("ingested_at", "dt", "payload")
    features = flatten_stations(snapshots)
    newest = latest_per_key(
        features,
        keys=["station_id"],
        order=["ingested_at", "dt", "position"],
        carry=["station_name", "longitude", "latitude", "dt", "ingested_at", "position"],
    )
    return newest.select(*schemas.CURATED_STATION_COLUMNS)


def dim_station(stations: DataFrame) -> DataFrame:
    """Station dimension: the current row per station, marked current, open-ended.

    The input is ranked again (newest ``dt``, then ``ingested_at``) so the
    dimension has one row per station whatever it is given.
    """
    current = latest_per_key(
        stations,
        keys=["station_id"],
        order=["dt", "ingested_at"],
        carry=["station_name", "longitude", "latitude", "dt", "ingested_at"],
    )
    return current.select(
        "station_id",
        "station_name",
        "longitude",
        "latitude",
        F.col("dt").alias("valid_from_dt"),
        F.lit(None).cast("date").alias("valid_to_dt"),
        F.lit(True).alias("is_current"),
    )


# Jobs over a data folder holding the raw logs.


def flatten_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_stations(raw.station_polls(spark, data_dir)).select(
        "ingested_at", "dt", "position", "station_id", "station_name", "longitude", "latitude"
    )


def daily_station_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_station_snapshot(raw.station_polls(spark, data_dir))


def curated_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_stations(raw.station_polls(spark, data_dir))


def dim_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_station(curated_stations(raw.station_polls(spark, data_dir)))


# Equivalent SQL (DuckDB dialect) over the raw station log registered as
# ``station_polls``.

STATION_SNAPSHOT_CTE = """
snapshot AS (
  SELECT dt, ingested_at, CAST(json_array_length(payload) AS INTEGER) AS features, payload
  FROM station_polls
  QUALIFY row_number() OVER (PARTITION BY dt ORDER BY ingested_at DESC, payload DESC) = 1
)"""


def station_features_cte(source: str) -> str:
    return f"""
station_features AS (
  SELECT p.ingested_at, p.dt, CAST(f.key AS INTEGER) AS position,
    CAST(CAST(json_extract_string(f.value, '$.properties.idEstacao') AS DOUBLE) AS INTEGER) AS station_id,
    json_extract_string(f.value, '$.properties.localEstacao') AS station_name,
    CAST(json_extract_string(f.value, '$.geometry.coordinates[0]') AS DOUBLE) AS longitude,
    CAST(json_extract_string(f.value, '$.geometry.coordinates[1]') AS DOUBLE) AS latitude
  FROM {source} p, json_each(p.payload) f
  WHERE json_extract_string(f.value, '$.properties.idEstacao') IS NOT NULL
)"""


CURATED_STATIONS_CTE = (
    STATION_SNAPSHOT_CTE
    + ","
    + station_features_cte("snapshot")
    + """,
curated_stations AS (
  SELECT station_id, station_name, longitude, latitude, dt, ingested_at
  FROM station_features
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ingested_at DESC, dt DESC, position DESC) = 1
),
dim_station AS (
  SELECT station_id, station_name, longitude, latitude, dt AS valid_from_dt,
         CAST(NULL AS DATE) AS valid_to_dt, TRUE AS is_current
  FROM curated_stations
)"""
)

FLATTEN_STATIONS_SQL = f"""
WITH {station_features_cte("station_polls")}
SELECT ingested_at, dt, position, station_id, station_name, longitude, latitude FROM station_features
"""

DAILY_STATION_SNAPSHOT_SQL = f"""
WITH {STATION_SNAPSHOT_CTE}
SELECT dt, ingested_at, features, payload FROM snapshot
"""

CURATED_STATIONS_SQL = f"""
WITH {CURATED_STATIONS_CTE}
SELECT * FROM curated_stations
"""

DIM_STATION_SQL = f"""
WITH {CURATED_STATIONS_CTE}
SELECT * FROM dim_station
"""
