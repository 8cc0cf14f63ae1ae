"""Periods answered from stored sketches against exact figures of the hourly table."""

from __future__ import annotations

import datetime as dt
import math

from meteolake.plans import delivery, summaries


def test_periods_are_within_the_stated_bounds(spark, sf001):
    hourly = delivery.hourly_from(spark, sf001).select("dt", "station_id", "temperatura").collect()
    found = {r.dt: r for r in summaries.period_climate_from_summaries_job(spark, sf001).collect()}
    assert set(found) == {r.dt for r in hourly}
    for day, r in found.items():
        rows = [h for h in hourly if day - dt.timedelta(days=29) <= h.dt <= day]
        stations, values = len({h.station_id for h in rows}), sorted(h.temperatura for h in rows if h.temperatura is not None)
        assert r.n == len(values) and abs(r.stations_est - stations) <= 0.05 * stations
        exact = lambda p: values[max(math.ceil(min(max(p, 0), 1) * len(values)), 1) - 1]
        for name, p in summaries.QUANTILES.items():
            assert exact(p - 0.01) <= r[name] <= exact(p + 0.01) if values else r[name] is None


def test_periods_without_temperatures_and_gaps(spark):
    # Made-up readings: the second date lies outside the first one's period.
    rows = [(dt.date(2025, 1, 1), 1, 5.0), (dt.date(2025, 1, 1), 2, None), (dt.date(2025, 1, 31), 1, None)]
    hourly = spark.createDataFrame(rows, "dt date, station_id long, temperatura double")
    found = {r.dt.day: tuple(r)[1:] for r in summaries.trailing_climate(summaries.daily_summaries(hourly)).collect()}
    assert found == {1: (2, 1, 5.0, 5.0, 5.0), 31: (1, 0, None, None, None)}
    assert summaries.trailing_climate(summaries.daily_summaries(hourly.limit(0))).collect() == []
