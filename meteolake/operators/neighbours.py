"""Spatial neighbour search without comparing all pairs.

Positions are mapped to unit vectors and binned in a cubic grid whose cell
edge is the chord length of the search radius. Two points within the radius
lie in the same or adjacent cells, so each point probes its 27 surrounding
cells through an equi-join and only nearby candidates are ever compared.

``pairs_within`` returns every ordered pair within a radius. ``nearest``
finds each point's k nearest others exactly: it searches a small radius
first and doubles it only for points that have not yet found k neighbours
inside the searched radius, until the radius covers the whole sphere.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.geo import chord_for, haversine_km, unit_vector
from meteolake.schemas import EARTH_RADIUS_KM


def _offsets():
    return F.array(*[F.lit(i) for i in (-1, 0, 1)])


def _cells(points: DataFrame, radius_km: float) -> DataFrame:
    size = chord_for(radius_km)
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    return points.select(
        "id",
        "lat",
        "lon",
        F.floor(x / size).alias("cx"),
        F.floor(y / size).alias("cy"),
        F.floor(z / size).alias("cz"),
    )


def pairs_within(points: DataFrame, radius_km: float, probes: DataFrame | None = None) -> DataFrame:
    """Ordered pairs (id, other_id, distance_km) of distinct points at most ``radius_km`` apart.

    ``points`` has columns id, lat, lon with non-NULL positions. ``probes``
    (same columns) restricts the left side; it defaults to all points.
    """
    home = _cells(points, radius_km).select(
        F.col("id").alias("other_id"), F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"), "cx", "cy", "cz"
    )
    probing = _cells(probes if probes is not None else points, radius_km)
    probing = (
        probing.withColumn("dx", F.explode(_offsets()))
        .withColumn("dy", F.explode(_offsets()))
        .withColumn("dz", F.explode(_offsets()))
        .select(
            "id",
            "lat",
            "lon",
            (F.col("cx") + F.col("dx")).alias("cx"),
            (F.col("cy") + F.col("dy")).alias("cy"),
            (F.col("cz") + F.col("dz")).alias("cz"),
        )
    )
    candidates = probing.join(home, ["cx", "cy", "cz"]).where(F.col("id") != F.col("other_id"))
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon"))
    return candidates.select("id", "other_id", distance.alias("distance_km")).where(
        F.col("distance_km") <= F.lit(radius_km)
    )


def nearest(points: DataFrame, k: int, start_radius_km: float = 25.0) -> DataFrame:
    """The k nearest other points of every point: (id, rank, other_id, distance_km).

    Ties on distance go to the smaller id. A point whose k-th neighbour lies
    within the searched radius is final, because every point inside that
    radius has been compared. The others search again with twice the radius.
    """
    whole_sphere = math.pi * EARTH_RADIUS_KM
    radius = start_radius_km
    points = points.select("id", "lat", "lon").checkpoint(eager=True)
    pending = points
    # Stations at one exact position are equally far from everyone else and
    # ties go to the smaller id, so only the k + 1 smallest ids of a position
    # can be anyone's neighbour. Searching among those alone keeps the result
    # exact and stops a crowded position from multiplying the pairs.
    by_position = Window.partitionBy("lat", "lon").orderBy("id")
    searchable = (
        points.withColumn("_r", F.row_number().over(by_position))
        .where(F.col("_r") <= k + 1)
        .drop("_r")
        .checkpoint(eager=True)
    )
    found: DataFrame | None = None
    by_point = Window.partitionBy("id").orderBy(F.col("distance_km"), F.col("other_id"))
    while True:
        last_round = radius >= whole_sphere
        pairs = pairs_within(searchable, min(radius, whole_sphere), probes=pending)
        ranked = pairs.withColumn("rank", F.row_number().over(by_point)).where(F.col("rank") <= k)
        counts = ranked.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        if last_round:
            done = ranked
        else:
            complete = counts.where(F.col("n") >= k).select("id")
            done = ranked.join(complete, "id", "left_semi")
        done = done.select("id", F.col("rank").cast("int").alias("rank"), "other_id", "distance_km").checkpoint(eager=True)
        found = done if found is None else found.unionByName(done)
        if last_round:
            break
        pending = pending.join(done.select("id").distinct(), "id", "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
        radius *= 2
    return found
