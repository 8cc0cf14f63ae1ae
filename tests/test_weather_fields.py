"""Rain systems and temperature maps against plain Python over the same stored rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np

from meteolake.plans import climate, delivery, weather_fields
from tests.conftest import data_dir
from tests.test_station_geo import _haversine

HOUR = dt.timedelta(hours=1)


def _systems(rows):
    """All pairs compared, then chains of dense rows followed."""
    near = defaultdict(list)
    by_hour = defaultdict(list)
    for r in rows:
        by_hour[r[1]].append(r)
    for a in rows:
        for t in (a[1] - HOUR, a[1], a[1] + HOUR):
            near[a] += [b for b in by_hour.get(t, []) if a != b and _haversine(a[2:4], b[2:4]) <= 100.0]
    dense = {r for r in rows if len(near[r]) >= 3}
    found = []
    while dense:
        system, pending = [], [dense.pop()]
        while pending:
            row = pending.pop()
            system.append(row)
            reached = [b for b in near[row] if b in dense]
            dense.difference_update(reached)
            pending += dict.fromkeys(reached)
        start = min(r[1] for r in system)
        first = min(r[0] for r in system if r[1] == start)
        found.append((start, first, max(r[1] for r in system), len({r[0] for r in system}), len(system), round(sum(r[4] for r in system), 6)))
    return sorted(found)


def test_rain_systems_equal_comparing_all_hours(spark):
    enriched = delivery.enriched_from(spark, data_dir("sf0.1")).checkpoint()
    wet = climate.on_the_hour(enriched).where("prec_acumulada > 0 AND longitude IS NOT NULL AND latitude IS NOT NULL")
    rows = [tuple(r) for r in wet.select("station_id", "ts_hour", "latitude", "longitude", "prec_acumulada").collect()]
    found = sorted((*tuple(r)[:5], round(r.prec_total, 6)) for r in weather_fields.rain_systems(enriched).collect())
    assert found and found == _systems(rows)
    assert weather_fields.rain_systems(enriched.limit(0)).collect() == []


def test_map_meets_the_kriging_conditions(spark):
    """Made-up means: two stations share a position, one has none, and the third day has a single position."""
    places = {1: (38.25, -9.25), 2: (38.25, -9.25), 3: (39.75, -8.25), 4: (38.9, -7.1), 5: (None, -8.0)}
    dim = spark.createDataFrame([(s, *p) for s, p in places.items()], "station_id int, latitude double, longitude double")
    day = lambda n: dt.date(2025, 3, n)
    rows = [(1, day(1), 10.0), (2, day(1), 12.0), (3, day(1), 15.0), (4, day(1), 20.0), (5, day(1), 99.0), (1, day(2), 7.0), (3, day(2), 7.0), (4, day(3), 1.0)]
    daily = spark.createDataFrame(rows, "station_id long, dt date, temp_avg double")
    found = {(r.dt.day, r.cell_lat, r.cell_lon): (r.temp_est, r.error_sd) for r in weather_fields.temperature_map(daily, dim).collect()}
    assert len(found) == 2 * 4 * 5 and {k[0] for k in found} == {1, 2}
    # At a cell centre with a station the map has its value, without error.
    assert np.allclose(found[1, 38.0, -9.5], (11.0, 0.0), atol=1e-3) and np.allclose(found[1, 39.5, -8.5], (15.0, 0.0), atol=1e-3)
    assert all(abs(estimate - 7.0) < 1e-9 for (d, *_), (estimate, _) in found.items() if d == 2)

    # A cell between two positions, from the equations solved by hand.
    a, b, at = places[1], places[3], (38.75, -8.75)
    h, ha, hb = _haversine(a, b), _haversine(a, at), _haversine(b, at)
    share = (h + hb - ha) / (2 * h)
    pairs = [(places[1], places[3], 4.0), (places[1], places[4], 9.0), (places[3], places[4], 5.0), (places[1], places[3], 0.0)]
    slope = sum(_haversine(p, q) * d * d / 2 for p, q, d in pairs) / sum(_haversine(p, q) ** 2 for p, q, _ in pairs)
    variance = 2 * (share * ha + (1 - share) * hb) - 2 * share * (1 - share) * h
    assert abs(found[2, 38.5, -9.0][1] - (slope * variance) ** 0.5) < 1e-6
    assert weather_fields.temperature_map(daily.limit(0), dim).collect() == []


def test_every_day_is_mapped(spark):
    folder = data_dir("sf0.01")
    daily = delivery.daily_from(spark, folder)
    found = weather_fields.temperature_map_job(spark, folder).groupBy("dt").count().collect()
    assert {r.dt for r in found} <= {r.dt for r in daily.select("dt").distinct().collect()} and len({r["count"] for r in found}) == 1
