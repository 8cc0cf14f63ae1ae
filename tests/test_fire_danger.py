"""Fire weather codes against the worked first day of the published system."""

from __future__ import annotations

import datetime as dt

import pytest

from meteolake.plans import fire_danger

HOURLY = "station_id long, ts_hour timestamp_ntz, dt date, temperatura double, humidade double, intensidade_vento_km double, prec_acumulada double"


def _row(day, hour, temp=17.0, humidity=42.0, wind=25.0, rain=0.0, station=1):
    return station, dt.datetime(2025, 4, day, hour), dt.date(2025, 4, day), temp, humidity, wind, rain


def test_first_day_and_skipped_days(spark):
    rows = [
        _row(13, 12),
        _row(14, 12, temp=None),  # no temperature: the day is skipped
        _row(14, 13, rain=1.5),
        _row(15, 12, temp=20.0, humidity=21.0, rain=0.9),
        _row(15, 13, rain=50.0),  # after noon: rain of the next day
        _row(16, 11),
        _row(13, 12, humidity=101.0, station=2),
    ]
    got = fire_danger.daily_fire_danger(spark.createDataFrame(rows, HOURLY)).orderBy("dt").collect()
    assert [r.dt.day for r in got] == [13, 15]
    first = (87.692980, 8.5450511, 19.013999, 10.853661, 8.4904265, 10.096371)
    assert got[0][2:] == pytest.approx(first, rel=1e-5)
    assert got[1].ffmc == pytest.approx(fire_danger.fine_fuel_moisture(got[0].ffmc, 20.0, 21.0, 25.0, 2.4))


def test_no_rows(spark):
    assert fire_danger.daily_fire_danger(spark.createDataFrame([], HOURLY)).count() == 0
