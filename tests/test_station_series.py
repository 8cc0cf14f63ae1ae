"""Station series against plain Python over the same hourly table."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

import numpy as np
import pytest

from meteolake.plans import climate, delivery, station_geo, station_series
from tests.conftest import data_dir

HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def tables(spark):
    folder = data_dir("sf0.1")
    hourly = delivery.hourly_from(spark, folder).checkpoint()
    return hourly, delivery.fact_station_daily(hourly).checkpoint(), station_geo.nearest_neighbours(delivery.dim_from(spark, folder)).checkpoint()


def test_departures_are_the_least_squares_fit(spark, tables):
    by_station = defaultdict(list)
    for r in tables[0].where("temperatura IS NOT NULL").collect():
        by_station[r.station_id].append((r.ts_hour, r.temperatura))
    found = defaultdict(dict)
    for r in station_series.temperature_departures(tables[0], min_dates=7).collect():
        found[r.station_id][r.ts_hour] = (r.typical, r.departure)
    kept = {s: rows for s, rows in by_station.items() if len({t.date() for t, _ in rows}) >= 7}
    assert found.keys() == kept.keys() and kept
    for station, rows in list(kept.items())[:20]:
        hours = np.array([(t - dt.datetime(2025, 1, 1)) / HOUR for t, _ in rows])
        angles = [2 * np.pi * hours / period for period in (24, 12, 8766)]
        terms = np.column_stack([np.ones(len(hours))] + [f(a) for a in angles for f in (np.sin, np.cos)])
        values = np.array([v for _, v in rows])
        typical = terms @ np.linalg.lstsq(terms, values, rcond=None)[0]
        assert np.allclose([found[station][t][0] for t, _ in rows], typical, atol=1e-5)
        assert abs(sum(d for _, d in found[station].values())) < 1e-5


def _breaks(days, values):
    """The definition, segment by segment."""
    n = len(values)
    if n < 2 or statistics.variance(values) < 1e-15:
        return []
    m, v, mean = statistics.mean(values), statistics.variance(values), statistics.mean
    t = {k: (k * (mean(values[:k]) - m) ** 2 + (n - k) * (mean(values[k:]) - m) ** 2) / v for k in range(1, n)}
    k = max(t, key=lambda k: (round(t[k], 9), -k))
    if t[k] < 10:
        return []
    return [(days[k], round(t[k], 6), round(mean(values[k:]) - mean(values[:k]), 6)), *_breaks(days[:k], values[:k]), *_breaks(days[k:], values[k:])]


def test_breaks_of_a_moved_station(spark):
    """Made-up means: station 1 turns 3 degrees warmer on day 30 and back on day 45; 2 to 4 share the weather."""
    start = dt.date(2025, 1, 1)
    weather = np.random.default_rng(5).normal(10, 4, 60)
    noise = np.random.default_rng(6).normal(0, 0.2, (5, 60))
    rows = [(s, start + d * DAY, float(weather[d] + noise[s, d] + (3 if s == 1 and 30 <= d < 45 else 0))) for s in (1, 2, 3, 4) for d in range(60) if (s + d) % 17]
    daily = spark.createDataFrame([*rows, (9, start, 1.0), (2, start + 70 * DAY, None)], "station_id long, dt date, temp_avg double")
    pairs = [(a, b) for a in (1, 2, 3, 4) for b in (1, 2, 3, 4) if a != b]
    neighbours = spark.createDataFrame(pairs, "station_id int, neighbour_id int")
    found = sorted((r.station_id, r.break_dt, round(r.statistic, 6), round(r["shift"], 6)) for r in station_series.station_record_breaks(daily, neighbours).collect())

    mean = {s: statistics.mean(t for i, _, t in rows if i == s) for s in (1, 2, 3, 4)}
    anomaly = {(s, d): t - mean[s] for s, d, t in rows}
    expected = []
    for s in mean:
        days = [d for d in sorted({d for _, d, _ in rows}) if (s, d) in anomaly and any((o, d) in anomaly for o in mean if o != s)]
        around = {d: statistics.mean(anomaly[o, d] for o in mean if o != s and (o, d) in anomaly) for d in days}
        expected += [(s, *b) for b in _breaks(days, [anomaly[s, d] - around[d] for d in days])]
    assert found == sorted(expected)
    assert {(start + 30 * DAY), (start + 45 * DAY)} <= {d for s, d, *_ in found if s == 1}
    assert station_series.find_breaks(np.full(20, 0.1)) == station_series.find_breaks(np.array([])) == []


def test_travel_times_equal_correlations_of_every_lag(spark, tables):
    hourly, _, neighbours = tables
    pressure = {(r.station_id, r.ts_hour): r.pressao for r in climate.on_the_hour(hourly).where("pressao IS NOT NULL").collect()}
    change = defaultdict(dict)
    for (s, t), p in pressure.items():
        if (s, t - HOUR) in pressure:
            change[s][t] = p - pressure[s, t - HOUR]
    expected = {}
    for r in neighbours.collect():
        own, other, best = change[r.station_id], change[r.neighbour_id], None
        for lag in range(-12, 13):
            both = [(v, other[t + lag * HOUR]) for t, v in own.items() if t + lag * HOUR in other]
            if len(both) >= 24 and all(np.std(c) > 1e-9 for c in zip(*both)):
                candidate = (round(float(np.corrcoef(*zip(*both))[0, 1]), 9), -abs(lag), lag, len(both))
                best = max(best or candidate, candidate)
        if best:
            expected[r.station_id, r.neighbour_id] = (best[2], best[0], best[3])
    found = {(r.station_id, r.neighbour_id): (r.lag_hours, round(r.correlation, 9), r.hours) for r in station_series.weather_travel_times(hourly, neighbours).collect()}
    assert expected and found.keys() == expected.keys()
    assert all(found[k][::2] == e[::2] and abs(found[k][1] - e[1]) < 1e-8 for k, e in expected.items())


def _warped(a, b):
    least = {(0, 0): abs(a[0] - b[0])}
    for i in range(24):
        for j in range(24):
            if (i or j) and abs(i - j) <= 3:
                least[i, j] = abs(a[i] - b[j]) + min(least.get(p, float("inf")) for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1)))
    return round(least[23, 23], 6)


def test_similar_days_equal_all_comparisons(spark, tables):
    hourly, daily, _ = tables
    series = defaultdict(dict)
    known = climate.on_the_hour(hourly).where("temperatura IS NOT NULL").select("station_id", "ts_hour", "temperatura")
    for s, t, v in known.unionByName(climate.gap_interpolation(hourly)).collect():
        series[s, t.date()][t.hour] = v
    means = {(r.station_id, r.dt): r.temp_avg for r in daily.collect()}
    complete = defaultdict(dict)
    for (s, d), hours in series.items():
        if len(hours) == 24:
            complete[s][d] = [hours[h] for h in range(24)]
    expected = set()
    for s, days in complete.items():
        last = max(days)
        ranked = sorted((_warped(days[last], v), -d.toordinal()) for d, v in days.items() if d < last)[:5]
        for rank, (distance, day) in enumerate(ranked, 1):
            similar = dt.date.fromordinal(-day)
            expected.add((s, rank, last, similar, distance, means.get((s, similar + DAY))))
    assert expected and {tuple(r) for r in station_series.similar_past_days(hourly, daily).collect()} == expected


def test_no_readings_give_no_rows(spark, tables):
    hourly, daily, neighbours = (t.limit(0) for t in tables)
    assert station_series.temperature_departures(hourly).collect() == []
    assert station_series.station_record_breaks(daily, neighbours).collect() == []
    assert station_series.weather_travel_times(hourly, neighbours).collect() == []
    assert station_series.similar_past_days(hourly, daily).collect() == []
