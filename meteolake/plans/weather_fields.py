"""Weather over the whole area: rain systems that move across stations, and temperature between stations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.timecols import hour_index
from meteolake.operators.components import connected_components
from meteolake.operators.neighbours import pairs_within
from meteolake.plans import climate, delivery
from meteolake.schemas import EARTH_RADIUS_KM

RAIN_RADIUS_KM = 100.0
DENSE_NEIGHBOURS = 3


def rain_systems(enriched: DataFrame, radius_km: float = RAIN_RADIUS_KM, min_near: int = DENSE_NEIGHBOURS) -> DataFrame:
    """Connected areas of rain in space and time, by density-based clustering of wet station hours.

    Wet hours are near each other within ``radius_km`` and one hour. Those with
    at least ``min_near`` others near them are dense, and chains of near dense
    ones form a system. Which stations are near is found once per station, not
    per hour; hours then meet by equality on station and time.
    """
    placed = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    # Hour first, then station: the smallest id of a system is its first hour and station there.
    place = F.col("h") * F.lit(1 << 32) + F.col("station_id") + F.lit(1 << 31)
    wet = (
        climate.on_the_hour(enriched)
        .where(placed & (F.col("prec_acumulada") > 0))
        .select("station_id", "ts_hour", hour_index(F.col("ts_hour")).alias("h"), "prec_acumulada", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
        .withColumn("id", place)
        .checkpoint()
    )
    stations = wet.select(F.col("station_id").alias("id"), "lat", "lon").distinct()
    near_stations = pairs_within(stations, radius_km).select(F.col("id").alias("station_id"), F.col("other_id").alias("near_id"))
    near_stations = near_stations.unionByName(stations.select(F.col("id").alias("station_id"), F.col("id").alias("near_id"))).checkpoint()

    def near(rows: DataFrame) -> DataFrame:
        """(src, dst) for every two different rows near each other, in both directions."""
        around = rows.join(near_stations, "station_id").select(
            F.col("id").alias("src"), F.col("near_id").alias("station_id"), F.explode(F.array(F.col("h") - 1, F.col("h"), F.col("h") + 1)).alias("h")
        )
        return around.join(rows.select("station_id", "h", F.col("id").alias("dst")), ["station_id", "h"]).where("src != dst").select("src", "dst")

    dense_ids = near(wet).groupBy(F.col("src").alias("id")).count().where(F.col("count") >= min_near).select("id")
    dense = wet.join(dense_ids, "id", "left_semi").checkpoint()
    systems = connected_components(dense.select("id"), near(dense).where("src < dst"))
    return (
        dense.join(systems, "id")
        .groupBy("component")
        .agg(
            F.min("ts_hour").alias("start_ts"),
            F.min_by("station_id", "id").alias("first_station"),
            F.max("ts_hour").alias("end_ts"),
            F.count_distinct("station_id").alias("stations"),
            F.count(F.lit(1)).alias("readings"),
            F.sum("prec_acumulada").alias("prec_total"),
        )
        .drop("component")
    )


def distances_km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Great-circle distances of every first position to every second one."""
    p1, l1, p2, l2 = (np.radians(v) for v in (lat1[:, None], lon1[:, None], lat2[None, :], lon2[None, :]))
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((l2 - l1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(a)))


def _pair_sums(day: pd.DataFrame) -> pd.DataFrame:
    """What a day adds to the slope of the semivariance."""
    lat, lon, temp = (day[c].to_numpy() for c in ("lat", "lon", "temp"))
    h = np.triu(distances_km(lat, lon, lat, lon), 1)
    return pd.DataFrame({"hd": [float((h * (temp[:, None] - temp[None, :]) ** 2).sum() / 2)], "hh": [float((h**2).sum())]})


def krige(lat: np.ndarray, lon: np.ndarray, temp: np.ndarray, at_lat: np.ndarray, at_lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ordinary kriging with a semivariance equal to the distance: estimates and their variances."""
    n = len(temp)
    system = np.ones((n + 1, n + 1))
    system[:n, :n] = distances_km(lat, lon, lat, lon)
    system[n, n] = 0.0
    target = np.ones((n + 1, len(at_lat)))
    target[:n] = distances_km(lat, lon, at_lat, at_lon)
    weights = np.linalg.lstsq(system, target, rcond=None)[0]
    return temp @ weights[:n], np.maximum((weights * target).sum(axis=0), 0.0)


def temperature_map(daily: DataFrame, dim: DataFrame, step: float = climate.GRID_STEP_DEGREES) -> DataFrame:
    """Daily mean temperature at the centre of every grid cell of the network's area, with its standard error.

    Each day is interpolated on its own, from one value per station position;
    how fast temperatures diverge with distance is measured over all days. A
    task holds the distances between the positions of one day. Days with a
    single position have no map.
    """
    positions = dim.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        F.col("station_id").cast("long").alias("station_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    values = daily.where(F.col("temp_avg").isNotNull()).join(positions, "station_id").groupBy("dt", "lat", "lon").agg(F.avg("temp_avg").alias("temp")).checkpoint()
    cell = lambda c: F.floor(F.col(c) / F.lit(step))
    edges = [edge(cell(c)).alias(f"{name}_{c}") for c in ("lat", "lon") for name, edge in (("first", F.min), ("last", F.max))]
    area = values.agg(*edges)
    slope = values.groupBy("dt").applyInPandas(_pair_sums, "hd double, hh double").agg((F.try_divide(F.sum("hd"), F.sum("hh"))).alias("slope"))

    def map_day(day: pd.DataFrame) -> pd.DataFrame:
        if len(day) < 2:
            return pd.DataFrame(columns=["dt", "cell_lon", "cell_lat", "temp_est", "variance"])
        lats, lons = (np.arange(day[f"first_{c}"][0], day[f"last_{c}"][0] + 1) * step for c in ("lat", "lon"))
        cell_lat, cell_lon = (grid.ravel() for grid in np.meshgrid(lats, lons))
        estimate, variance = krige(*(day[c].to_numpy() for c in ("lat", "lon", "temp")), cell_lat + step / 2, cell_lon + step / 2)
        return pd.DataFrame({"dt": day["dt"][0], "cell_lon": cell_lon, "cell_lat": cell_lat, "temp_est": estimate, "variance": variance})

    # Both joined tables are aggregates of one row.
    days = values.join(F.broadcast(area)).groupBy("dt").applyInPandas(map_day, "dt date, cell_lon double, cell_lat double, temp_est double, variance double")
    return days.join(F.broadcast(slope)).select("dt", "cell_lon", "cell_lat", "temp_est", F.sqrt(F.col("slope") * F.col("variance")).alias("error_sd"))


# Jobs over a data folder, which holds the raw logs or is a warehouse with stored tables.


def rain_systems_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rain_systems(delivery.enriched_from(spark, data_dir))


def temperature_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_map(delivery.daily_from(spark, data_dir), delivery.dim_from(spark, data_dir))
