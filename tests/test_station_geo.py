"""Station history, changes, duplicates and spatial queries."""

from __future__ import annotations

import math

import pytest

from meteolake import schemas
from meteolake.operators.neighbours import nearest, pairs_within
from meteolake.plans import delivery, station_geo
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [
    (station_geo.station_history_job, station_geo.STATION_HISTORY_SQL),
    (station_geo.station_changes_job, station_geo.STATION_CHANGES_SQL),
    (station_geo.duplicate_station_features_job, station_geo.DUPLICATE_STATION_FEATURES_SQL),
    (station_geo.station_network_changes_job, station_geo.STATION_NETWORK_CHANGES_SQL),
    (station_geo.nearest_neighbours_job, station_geo.NEAREST_NEIGHBOURS_SQL),
    (station_geo.neighbour_temperature_outliers_job, station_geo.NEIGHBOUR_TEMPERATURE_OUTLIERS_SQL),
    (station_geo.station_proximity_groups_job, station_geo.STATION_PROXIMITY_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


def _haversine(a, b):
    (lat1, lon1), (lat2, lon2) = a, b
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * schemas.EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def _groups_brute_force(points, radius):
    parent = {i: i for i in points}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    ids = sorted(points)
    for i in ids:
        for j in ids:
            if i < j and _haversine(points[i], points[j]) <= radius:
                parent[find(j)] = find(i)
    members: dict = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    return {i: (min(m), len(m)) for m in members.values() for i in m}


def test_proximity_groups_brute_force(spark):
    folder = data_dir("sf0.1")
    dim = delivery.dim_from(spark, folder)
    points = {r.station_id: (r.latitude, r.longitude) for r in dim.collect() if r.latitude is not None and r.longitude is not None}
    want = _groups_brute_force(points, station_geo.PROXIMITY_KM)
    got = {r.station_id: (r.group_id, r.group_size) for r in station_geo.station_proximity_groups(dim).collect()}
    assert got == want


# Made-up positions: a dense cluster, a chain of stations 8 km apart, exact
# duplicates of one position, and isolated stations far from all others.
SYNTHETIC = (
    [(i, 38.0 + 0.001 * i, -9.0) for i in range(1, 8)]
    + [(100 + i, 40.0 + 0.072 * i, -8.0) for i in range(6)]
    + [(200 + i, 41.0, -7.0) for i in range(6)]
    + [(250, 41.0005, -7.0)]
    + [(300, -45.0, 170.0), (301, 10.0, 100.0)]
)


def test_synthetic_neighbours_and_groups(spark):
    df = spark.createDataFrame(SYNTHETIC, "id int, lat double, lon double")
    points = {i: (lat, lon) for i, lat, lon in SYNTHETIC}
    got = {(r.id, r.rank): (r.other_id, round(r.distance_km, 6)) for r in nearest(df, 3).collect()}
    for i in points:
        ranked = sorted((_haversine(points[i], points[j]), j) for j in points if j != i)[:3]
        for rank, (d, j) in enumerate(ranked, start=1):
            assert got[(i, rank)] == (j, round(d, 6))
    pairs = {(r.id, r.other_id) for r in pairs_within(df, 10.0).collect()}
    assert pairs == {(i, j) for i in points for j in points if i != j and _haversine(points[i], points[j]) <= 10.0}
    dim = df.select(
        df.id.alias("station_id"), df.lat.alias("latitude"), df.lon.alias("longitude")
    )
    groups = {r.station_id: (r.group_id, r.group_size) for r in station_geo.station_proximity_groups(dim).collect()}
    assert groups == _groups_brute_force(points, 10.0)
