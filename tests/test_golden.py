"""Hand-worked cases: small raw polls built here, expected tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from meteolake import schemas
from meteolake.plans import delivery, monitoring, observations, refresh, stations

# Made-up observation polls: null readings, an empty reading, a quoted number,
# the -99 code, direction codes 9 and 10, and a correction in the second poll.
O1 = {
    "2024-03-05T22:00": {
        "101": {"temperatura": 10.0, "humidade": 80.0, "pressao": 1010.0, "radiacao": 0.0,
                "precAcumulada": 0.0, "intensidadeVento": 2.5, "intensidadeVentoKM": 9.0, "idDireccVento": 1},
        "102": None,
    },
    "2024-03-05T23:00": {
        "101": {"temperatura": 11.0, "pressao": 1012.0, "precAcumulada": 0.5, "idDireccVento": 2},
        "102": {"temperatura": -99.0, "humidade": -99.0, "pressao": -99.0, "radiacao": -99.0,
                "precAcumulada": -99.0, "intensidadeVento": -99.0, "intensidadeVentoKM": -99.0, "idDireccVento": -99},
        "999": {"temperatura": "7.5", "idDireccVento": 0},
    },
}
O2 = {
    "2024-03-05T23:00": {
        "101": {"temperatura": 12.0, "humidade": 90.0, "precAcumulada": 1.5, "idDireccVento": 9},
        "999": None,
    },
    "2024-03-06T00:00": {"101": {"temperatura": -99.0, "precAcumulada": 0.25, "idDireccVento": 10}, "102": {}},
    "2024-03-06T01:00": None,
}
# Made-up station polls: a draft replaced the same day, a feature without an
# id, a name with non-ASCII letters, and a station without geometry.
S1 = [
    {"properties": {"idEstacao": 101, "localEstacao": "Draft"}, "geometry": {"coordinates": [-8.0, 40.0]}},
    {"properties": {"idEstacao": 103, "localEstacao": "Morning only"}, "geometry": {"coordinates": [-7.0, 39.0]}},
]
S2 = [
    {"properties": {"idEstacao": 101, "localEstacao": "Alto"}, "geometry": {"coordinates": [-8.0, 40.0]}},
    {"properties": {"idEstacao": 102, "localEstacao": "Ribeira d'Água"}, "geometry": {"coordinates": [-9.25, 38.5]}},
    {"properties": {"localEstacao": "No id"}, "geometry": {"coordinates": [0.0, 0.0]}},
]
S3 = [
    {"properties": {"idEstacao": 101, "localEstacao": "Alto Norte"}, "geometry": {"coordinates": [-8.5, 40.25]}},
    {"properties": {"idEstacao": 104, "localEstacao": "No position"}},
]

T = dt.datetime


@pytest.fixture(scope="module")
def polls(spark):
    obs = spark.createDataFrame(
        [
            (T(2024, 3, 6, 0, 15), dt.date(2024, 3, 6), "00", json.dumps(O1, ensure_ascii=False)),
            (T(2024, 3, 6, 1, 15), dt.date(2024, 3, 6), "01", json.dumps(O2, ensure_ascii=False)),
        ],
        schemas.OBSERVATION_POLLS,
    )
    st = spark.createDataFrame(
        [
            (T(2024, 3, 4, 2, 0), dt.date(2024, 3, 4), json.dumps(S1, ensure_ascii=False)),
            (T(2024, 3, 4, 14, 0), dt.date(2024, 3, 4), json.dumps(S2, ensure_ascii=False)),
            (T(2024, 3, 5, 2, 0), dt.date(2024, 3, 5), json.dumps(S3, ensure_ascii=False)),
        ],
        schemas.STATION_POLLS,
    )
    return obs, st


def test_dimension(polls):
    _, st = polls
    dim = {r.station_id: r for r in stations.dim_station(stations.curated_stations(st)).collect()}
    assert sorted(dim) == [101, 102, 104]
    assert (dim[101].station_name, dim[101].longitude, dim[101].latitude, dim[101].valid_from_dt) == (
        "Alto Norte", -8.5, 40.25, dt.date(2024, 3, 5))
    assert (dim[102].station_name, dim[102].valid_from_dt) == ("Ribeira d'Água", dt.date(2024, 3, 4))
    assert (dim[104].longitude, dim[104].latitude) == (None, None)
    assert all(r.valid_to_dt is None and r.is_current for r in dim.values())


def test_enriched_and_latest(polls):
    obs, st = polls
    tables = refresh.derived_tables(obs, st)
    rows = {(r.station_id, r.ts_hour): r for r in tables["fact_observation_enriched"].collect()}
    expect = {
        (101, T(2024, 3, 5, 22)): (10.0, 1010.0, 0.0, 1, "N", False, "Alto Norte"),
        (101, T(2024, 3, 5, 23)): (12.0, None, 1.5, 9, "N", True, "Alto Norte"),
        (101, T(2024, 3, 6, 0)): (None, None, 0.25, 10, None, True, "Alto Norte"),
        (102, T(2024, 3, 5, 23)): (None, None, None, None, None, False, "Ribeira d'Água"),
        (102, T(2024, 3, 6, 0)): (None, None, None, None, None, False, "Ribeira d'Água"),
        (999, T(2024, 3, 5, 23)): (7.5, None, None, 0, None, False, None),
    }
    got = {
        k: (r.temperatura, r.pressao, r.prec_acumulada, r.id_direcc_vento, r.wind_dir_label, r.has_precip, r.station_name)
        for k, r in rows.items()
    }
    assert got == expect
    latest = {(r.station_id, r.ts_hour, r.rn) for r in tables["fact_station_latest"].collect()}
    assert latest == {(101, T(2024, 3, 6, 0), 1), (102, T(2024, 3, 6, 0), 1), (999, T(2024, 3, 5, 23), 1)}


def test_daily(polls):
    obs, st = polls
    daily = {(r.dt, r.station_id): r for r in refresh.derived_tables(obs, st)["fact_station_daily"].collect()}
    d5, d6 = dt.date(2024, 3, 5), dt.date(2024, 3, 6)
    r = daily[(d5, 101)]
    assert (r.hours_present, r.temp_avg, r.temp_min, r.temp_max, r.prec_sum, r.wind_avg, r.hum_avg, r.pressure_avg, r.radiation_sum) == (
        2, 11.0, 10.0, 12.0, 1.5, 2.5, 85.0, 1010.0, 0.0)
    assert daily[(d5, 102)].hours_present == 1 and daily[(d5, 102)].prec_sum is None
    assert (daily[(d5, 999)].temp_avg, daily[(d5, 999)].hours_present) == (7.5, 1)
    assert (daily[(d6, 101)].prec_sum, daily[(d6, 101)].temp_avg) == (0.25, None)
    assert daily[(d6, 102)].hours_present == 1
    assert len(daily) == 5


def test_keep_null_readings_variant(polls):
    obs, _ = polls
    hourly = delivery.fact_observation_hourly(observations.curated_observations(obs, drop_null_readings=False))
    rows = {(r.station_id, r.ts_hour): r for r in hourly.collect()}
    assert len(rows) == 7
    assert (102, T(2024, 3, 5, 22)) in rows
    assert rows[(999, T(2024, 3, 5, 23))].temperatura is None
    assert rows[(999, T(2024, 3, 5, 23))].ingested_at == T(2024, 3, 6, 1, 15)


def test_all_checks_pass(polls, spark):
    obs, st = polls
    checks = refresh.quality_checks(spark, refresh.derived_tables(obs, st)).collect()
    assert len(checks) == 10 and all(r.passed for r in checks)


def test_bad_values_fail_loudly(spark):
    # Made-up payloads whose values the feed must never send.
    for payload in ['{"2024-03-05T22:00": {"1": {"temperatura": "abc"}}}', '{"not a time": {"1": {}}}', '{"2024-03-05T22:00": {"x1": {}}}']:
        df = spark.createDataFrame([(T(2024, 3, 6), dt.date(2024, 3, 6), "00", payload)], schemas.OBSERVATION_POLLS)
        with pytest.raises(Exception):
            observations.curated_observations(df).collect()


def test_object_values_and_repeated_keys(spark):
    # Made-up payload: an object-valued measure is absent; a repeated key counts at its last occurrence.
    payload = (
        '{"2024-03-05T22:00": {"1": {"temperatura": {"v": 8.8}, "humidade": 50}, "1": {"temperatura": 3.5}},'
        ' "2024-03-05T22:00": {"2": {"pressao": "1001.5"}}}'
    )
    df = spark.createDataFrame([(T(2024, 3, 6), dt.date(2024, 3, 6), "00", payload)], schemas.OBSERVATION_POLLS)
    rows = observations.flatten_observations(df).collect()
    assert [(r.station_id, r.temperatura, r.humidade, r.pressao) for r in rows] == [(2, None, None, 1001.5)]
    payload = '{"2024-03-05T22:00": {"1": {"temperatura": {"v": 8.8}, "humidade": 50}, "1": {"temperatura": 3.5}}}'
    df = spark.createDataFrame([(T(2024, 3, 6), dt.date(2024, 3, 6), "00", payload)], schemas.OBSERVATION_POLLS)
    rows = observations.flatten_observations(df).collect()
    assert [(r.station_id, r.temperatura, r.humidade) for r in rows] == [(1, 3.5, None)]


def test_bad_values_fail_without_ansi_mode(spark):
    # Made-up payloads whose values the feed must never send, checked with ANSI casts off.
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for payload in [
            '{"2024-03-05T22:00": {"1": {"temperatura": "abc"}}}',
            '{"not a time": {"1": {}}}',
            '{"2024-03-05T22:00": {"x1": {}}}',
        ]:
            df = spark.createDataFrame([(T(2024, 3, 6), dt.date(2024, 3, 6), "00", payload)], schemas.OBSERVATION_POLLS)
            with pytest.raises(Exception):
                observations.curated_observations(df).collect()
        big = '[{"properties": {"idEstacao": 3000000007}}]'
        df = spark.createDataFrame([(T(2024, 3, 6), dt.date(2024, 3, 6), big)], schemas.STATION_POLLS)
        with pytest.raises(Exception):
            stations.flatten_stations(df).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_geometry_that_is_no_object_gives_no_position(spark):
    stamp = dt.datetime(2025, 3, 1, 2)
    payload = '[{"properties": {"idEstacao": 101, "localEstacao": "Alto"}, "geometry": "POINT(-8 40)"}]'
    polls = spark.createDataFrame([(stamp, stamp.date(), payload)], schemas.STATION_POLLS)
    (row,) = stations.flatten_stations(polls).collect()
    assert (row.station_id, row.station_name, row.longitude, row.latitude) == (101, "Alto", None, None)


def test_odd_values_cost_no_other_reading(spark):
    """Made-up polls in which a reading, a time or a station is not an object."""
    odd = '{"2024-03-05T10:00": {"1": 5, "2": {"temperatura": 1.5}, "3": null, "4": {"temperatura": {"a": 1}}}, "2024-03-05T11:00": 7, "2024-03-05T12:00": {"2": [1]}}'
    polls = spark.createDataFrame([(T(2024, 3, 5, 12), dt.date(2024, 3, 5), "12", odd)], schemas.OBSERVATION_POLLS)
    found = {(r.station_id, r.hour_of_day): r.temperatura for r in observations.flatten_observations(polls).collect()}
    assert found == {(1, 10): None, (2, 10): 1.5, (4, 10): None, (2, 12): None}
    assert monitoring.poll_entry_counts(polls).count() == 1

    features = '[5, null, "x", {"properties": {"idEstacao": 7}}, [1]]'
    stations_polls = spark.createDataFrame([(T(2024, 3, 5, 2), dt.date(2024, 3, 5), features)], schemas.STATION_POLLS)
    assert [(r.position, r.station_id) for r in stations.flatten_stations(stations_polls).collect()] == [(3, 7)]


@pytest.mark.parametrize("text", ['"{}"', '"[1]"', r'"\u007b}"'])
def test_a_string_that_looks_like_an_object_fails(spark, text):
    payload = f'{{"2024-03-05T10:00": {{"1": {{"temperatura": {text}}}}}}}'
    polls = spark.createDataFrame([(T(2024, 3, 5, 12), dt.date(2024, 3, 5), "12", payload)], schemas.OBSERVATION_POLLS)
    with pytest.raises(Exception, match="invalid number"):
        observations.flatten_observations(polls).collect()
