"""Station history, changes, duplicate listings and spatial relations.

History works on each day's last station poll: one appearance per station
and day, so the per-station windows hold one row per listed day. Spatial
queries use the grid neighbour search and never compare all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.functions.geo import haversine_km
from meteolake.operators.components import connected_components
from meteolake.operators.latest import latest_per_key
from meteolake.operators.neighbours import nearest, pairs_within
from meteolake.plans import delivery, stations
from meteolake.sources import raw

NEAREST_COUNT = 3
PROXIMITY_KM = 10.0
OUTLIER_RADIUS_KM = 50.0
OUTLIER_MIN_NEIGHBOURS = 3
OUTLIER_DEVIATION = 8.0


def daily_appearances(station_polls: DataFrame) -> DataFrame:
    """One row per station and ingest day from that day's last poll (later element wins)."""
    snapshots = stations.daily_station_snapshot(station_polls).select("ingested_at", "dt", "payload")
    features = stations.flatten_stations(snapshots)
    return latest_per_key(
        features,
        keys=["station_id", "dt"],
        order=["position"],
        carry=["station_name", "longitude", "latitude"],
    )


def station_history(station_polls: DataFrame) -> DataFrame:
    """One version per stretch of appearances with the same name and position."""
    seen = daily_appearances(station_polls)
    by_station = Window.partitionBy("station_id").orderBy("dt")
    same = (
        F.lag("station_name").over(by_station).eqNullSafe(F.col("station_name"))
        & F.lag("longitude").over(by_station).eqNullSafe(F.col("longitude"))
        & F.lag("latitude").over(by_station).eqNullSafe(F.col("latitude"))
    )
    first = F.lag("dt").over(by_station).isNull()
    flagged = seen.withColumn("_new", (first | ~same).cast("int"))
    flagged = flagged.withColumn("_version", F.sum("_new").over(by_station))
    versions = flagged.groupBy("station_id", "_version").agg(
        F.min("dt").alias("valid_from_dt"),
        F.first("station_name").alias("station_name"),
        F.first("longitude").alias("longitude"),
        F.first("latitude").alias("latitude"),
    )
    by_version = Window.partitionBy("station_id").orderBy("valid_from_dt")
    nxt = F.lead("valid_from_dt").over(by_version)
    return versions.select(
        "station_id",
        "station_name",
        "longitude",
        "latitude",
        "valid_from_dt",
        nxt.alias("valid_to_dt"),
        nxt.isNull().alias("is_current"),
    )


def station_changes(history: DataFrame) -> DataFrame:
    """Every rename or move between consecutive versions of a station."""
    by_station = Window.partitionBy("station_id").orderBy("valid_from_dt")
    prev = {c: F.lag(c).over(by_station) for c in ("station_name", "longitude", "latitude", "valid_from_dt")}
    return (
        history.select(
            "station_id",
            F.col("valid_from_dt").alias("dt"),
            prev["valid_from_dt"].alias("prev_dt"),
            prev["station_name"].alias("old_name"),
            F.col("station_name").alias("new_name"),
            prev["longitude"].alias("old_lon"),
            prev["latitude"].alias("old_lat"),
            "longitude",
            "latitude",
        )
        .where(F.col("prev_dt").isNotNull())
        .select(
            "station_id",
            "dt",
            "old_name",
            "new_name",
            (~F.col("old_name").eqNullSafe(F.col("new_name"))).alias("renamed"),
            (~(F.col("old_lon").eqNullSafe(F.col("longitude")) & F.col("old_lat").eqNullSafe(F.col("latitude")))).alias(
                "moved"
            ),
            haversine_km(F.col("old_lat"), F.col("old_lon"), F.col("latitude"), F.col("longitude")).alias("distance_km"),
        )
    )


def station_network_changes(station_polls: DataFrame) -> DataFrame:
    """Per snapshot day: stations listed, stations listed for the first time, and
    stations listed on the previous snapshot day but not on this one."""
    snapshot_days = stations.daily_station_snapshot(station_polls).select("dt")
    seen = daily_appearances(station_polls).select("station_id", "dt")
    by_day = Window.orderBy("dt")
    following = snapshot_days.select(F.col("dt"), F.lead("dt").over(by_day).alias("next_dt"))
    first_seen = seen.groupBy("station_id").agg(F.min("dt").alias("dt"))
    listed = seen.groupBy("dt").agg(F.count(F.lit(1)).alias("stations"))
    new = first_seen.groupBy("dt").agg(F.count(F.lit(1)).alias("new_stations"))
    dropped = (
        seen.join(following, "dt")
        .where(F.col("next_dt").isNotNull())
        .join(seen.select("station_id", F.col("dt").alias("next_dt")), ["station_id", "next_dt"], "left_anti")
        .groupBy(F.col("next_dt").alias("dt"))
        .agg(F.count(F.lit(1)).alias("dropped_stations"))
    )
    return (
        snapshot_days.join(listed, "dt", "left")
        .join(new, "dt", "left")
        .join(dropped, "dt", "left")
        .select(
            "dt",
            F.coalesce("stations", F.lit(0)).alias("stations"),
            F.coalesce("new_stations", F.lit(0)).alias("new_stations"),
            F.coalesce("dropped_stations", F.lit(0)).alias("dropped_stations"),
        )
    )


def duplicate_station_features(station_polls: DataFrame) -> DataFrame:
    """Polls listing a station more than once, with the names given in array order."""
    distinct = station_polls.dropDuplicates(["ingested_at", "payload"])
    features = stations.flatten_stations(distinct, F.sha2("payload", 256).alias("_poll"))
    return (
        features.groupBy("ingested_at", "dt", "_poll", "station_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list(F.struct("position", "station_name"))).alias("_named"),
        )
        .where(F.col("copies") >= 2)
        .select("ingested_at", "dt", "station_id", "copies", F.col("_named.station_name").alias("names"))
    )


def positioned(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        F.col("station_id").alias("id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )


def nearest_neighbours(dim: DataFrame, k: int = NEAREST_COUNT) -> DataFrame:
    """The k nearest other stations of each positioned station (ties to the smaller id)."""
    return nearest(positioned(dim), k).select(
        F.col("id").alias("station_id"), "rank", F.col("other_id").alias("neighbour_id"), "distance_km"
    )


def station_proximity_groups(dim: DataFrame, radius_km: float = PROXIMITY_KM) -> DataFrame:
    """Clusters of stations linked by chains of stations at most ``radius_km`` apart.

    Stations sharing an exact position are one site (named by their smallest
    id), so many stations at one place add no pairs; links are searched
    between sites and every station takes its site's group.
    """
    points = positioned(dim)
    sites = points.groupBy("lat", "lon").agg(F.min("id").alias("id")).checkpoint(eager=True)
    edges = pairs_within(sites, radius_km).select(F.col("id").alias("src"), F.col("other_id").alias("dst"))
    site_groups = connected_components(sites.select("id"), edges)
    located = sites.join(site_groups, "id").select("lat", "lon", "component")
    groups = points.join(located, ["lat", "lon"]).select("id", "component")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("id").alias("station_id"), F.col("component").cast("int").alias("group_id"), "group_size"
    )


def neighbour_temperature_outliers(
    enriched: DataFrame,
    dim: DataFrame,
    radius_km: float = OUTLIER_RADIUS_KM,
    min_neighbours: int = OUTLIER_MIN_NEIGHBOURS,
    deviation: float = OUTLIER_DEVIATION,
) -> DataFrame:
    """Hourly temperatures far from the median of stations within ``radius_km`` at the same time.

    Station pairs are found once from dimension positions; each hourly row is
    then matched to its neighbours' rows by (station, time) equi-joins.
    """
    readings = enriched.where(
        F.col("temperatura").isNotNull() & F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    ).select("station_id", "ts_hour", "temperatura")
    pairs = pairs_within(positioned(dim), radius_km).select(
        F.col("id").cast("long").alias("station_id"), F.col("other_id").cast("long").alias("neighbour_id")
    )
    others = readings.select(
        F.col("station_id").alias("neighbour_id"), "ts_hour", F.col("temperatura").alias("neighbour_temp")
    )
    matched = readings.join(pairs, "station_id").join(others, ["neighbour_id", "ts_hour"])
    stats = matched.groupBy("station_id", "ts_hour", "temperatura").agg(
        F.median("neighbour_temp").alias("neighbour_median"), F.count(F.lit(1)).cast("int").alias("neighbours")
    )
    return stats.where(
        (F.col("neighbours") >= min_neighbours) & (F.abs(F.col("temperatura") - F.col("neighbour_median")) > deviation)
    ).select("station_id", "ts_hour", "temperatura", "neighbour_median", "neighbours")


# Jobs over a data folder holding the raw logs.


def station_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_history(raw.station_polls(spark, data_dir))


def station_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_changes(station_history(raw.station_polls(spark, data_dir)))


def station_network_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_network_changes(raw.station_polls(spark, data_dir))


def duplicate_station_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_station_features(raw.station_polls(spark, data_dir))


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_neighbours(delivery.dim_from(spark, data_dir))


def station_proximity_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_proximity_groups(delivery.dim_from(spark, data_dir))


def neighbour_temperature_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = delivery.dim_from(spark, data_dir)
    return neighbour_temperature_outliers(delivery.fact_observation_enriched(delivery.hourly_from(spark, data_dir), dim), dim)


# Equivalent SQL (DuckDB dialect) over the raw tables registered under their
# names. Distances compare every pair, which is fine for a test-sized network.

_HAVERSINE = (
    "2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
    "cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
)

_APPEARANCES_CTE = (
    stations.STATION_SNAPSHOT_CTE
    + ","
    + stations.station_features_cte("snapshot")
    + """,
appearances AS (
  SELECT station_id, dt, station_name, longitude, latitude FROM station_features
  QUALIFY row_number() OVER (PARTITION BY station_id, dt ORDER BY position DESC) = 1
),
flagged AS (
  SELECT *, CASE WHEN lag(dt) OVER w IS NULL
                   OR lag(station_name) OVER w IS DISTINCT FROM station_name
                   OR lag(longitude) OVER w IS DISTINCT FROM longitude
                   OR lag(latitude) OVER w IS DISTINCT FROM latitude THEN 1 ELSE 0 END AS new_version
  FROM appearances WINDOW w AS (PARTITION BY station_id ORDER BY dt)
),
numbered AS (SELECT *, sum(new_version) OVER (PARTITION BY station_id ORDER BY dt) AS version FROM flagged),
versions AS (
  SELECT station_id, version, min(dt) AS valid_from_dt,
         arg_min(station_name, dt) AS station_name, arg_min(longitude, dt) AS longitude, arg_min(latitude, dt) AS latitude
  FROM numbered GROUP BY 1, 2
),
history AS (
  SELECT station_id, station_name, longitude, latitude, valid_from_dt,
         lead(valid_from_dt) OVER (PARTITION BY station_id ORDER BY valid_from_dt) AS valid_to_dt,
         lead(valid_from_dt) OVER (PARTITION BY station_id ORDER BY valid_from_dt) IS NULL AS is_current
  FROM versions
)"""
)

STATION_HISTORY_SQL = f"WITH {_APPEARANCES_CTE} SELECT * FROM history"

STATION_CHANGES_SQL = f"""
WITH {_APPEARANCES_CTE},
c AS (
  SELECT station_id, valid_from_dt AS dt, lag(valid_from_dt) OVER w AS prev_dt,
         lag(station_name) OVER w AS old_name, station_name AS new_name,
         lag(longitude) OVER w AS old_lon, lag(latitude) OVER w AS old_lat, longitude, latitude
  FROM history WINDOW w AS (PARTITION BY station_id ORDER BY valid_from_dt)
)
SELECT station_id, dt, old_name, new_name, old_name IS DISTINCT FROM new_name AS renamed,
       (old_lon IS DISTINCT FROM longitude OR old_lat IS DISTINCT FROM latitude) AS moved,
       {_HAVERSINE.format(lat1="old_lat", lon1="old_lon", lat2="latitude", lon2="longitude")} AS distance_km
FROM c WHERE prev_dt IS NOT NULL
"""

STATION_NETWORK_CHANGES_SQL = f"""
WITH {_APPEARANCES_CTE},
days AS (SELECT dt, lead(dt) OVER (ORDER BY dt) AS next_dt FROM snapshot),
listed AS (SELECT dt, count(*) AS n FROM appearances GROUP BY dt),
firsts AS (SELECT dt, count(*) AS n FROM (SELECT station_id, min(dt) AS dt FROM appearances GROUP BY 1) GROUP BY dt),
dropped AS (
  SELECT d.next_dt AS dt, count(*) AS n FROM appearances a JOIN days d ON a.dt = d.dt
  WHERE d.next_dt IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM appearances b WHERE b.station_id = a.station_id AND b.dt = d.next_dt)
  GROUP BY 1
)
SELECT s.dt, coalesce(l.n, 0) AS stations, coalesce(f.n, 0) AS new_stations, coalesce(x.n, 0) AS dropped_stations
FROM snapshot s LEFT JOIN listed l USING (dt) LEFT JOIN firsts f USING (dt) LEFT JOIN dropped x USING (dt)
"""

DUPLICATE_STATION_FEATURES_SQL = f"""
WITH {stations.station_features_cte("(SELECT DISTINCT ingested_at, dt, payload FROM station_polls)")}
SELECT ingested_at, dt, station_id, count(*) AS copies, list(station_name ORDER BY position) AS names
FROM station_features GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

_POSITIONED_CTE = f"""
{stations.CURATED_STATIONS_CTE},
pts AS (SELECT station_id AS id, latitude AS lat, longitude AS lon FROM dim_station
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a.id, b.id AS other_id, {_HAVERSINE.format(lat1="a.lat", lon1="a.lon", lat2="b.lat", lon2="b.lon")} AS distance_km
  FROM pts a JOIN pts b ON a.id <> b.id
)"""

NEAREST_NEIGHBOURS_SQL = f"""
WITH {_POSITIONED_CTE}
SELECT id AS station_id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance_km, other_id) AS INTEGER) AS rank,
       other_id AS neighbour_id, distance_km
FROM pairs QUALIFY rank <= 3
"""

NEIGHBOUR_TEMPERATURE_OUTLIERS_SQL = f"""
WITH {delivery.ENRICHED_CTE},
pts AS (SELECT station_id AS id, latitude AS lat, longitude AS lon FROM dim_station
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a.id, b.id AS other_id FROM pts a JOIN pts b ON a.id <> b.id
  WHERE {_HAVERSINE.format(lat1="a.lat", lon1="a.lon", lat2="b.lat", lon2="b.lon")} <= 50.0
),
r AS (SELECT station_id, ts_hour, temperatura FROM enriched
      WHERE temperatura IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL),
m AS (
  SELECT r.station_id, r.ts_hour, r.temperatura, median(o.temperatura) AS neighbour_median,
         CAST(count(*) AS INTEGER) AS neighbours
  FROM r JOIN pairs p ON r.station_id = p.id JOIN r o ON o.station_id = p.other_id AND o.ts_hour = r.ts_hour
  GROUP BY 1, 2, 3
)
SELECT * FROM m WHERE neighbours >= 3 AND abs(temperatura - neighbour_median) > 8
"""

STATION_PROXIMITY_GROUPS_SQL = f"""
WITH RECURSIVE {stations.CURATED_STATIONS_CTE},
pts AS (SELECT station_id AS id, latitude AS lat, longitude AS lon FROM dim_station
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
links AS (
  SELECT a.id AS src, b.id AS dst FROM pts a JOIN pts b ON a.id <> b.id
  WHERE {_HAVERSINE.format(lat1="a.lat", lon1="a.lon", lat2="b.lat", lon2="b.lon")} <= 10.0
),
reach(src, dst) AS (
  SELECT id, id FROM pts
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
g AS (SELECT src AS station_id, CAST(min(dst) AS INTEGER) AS group_id FROM reach GROUP BY src)
SELECT station_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""
