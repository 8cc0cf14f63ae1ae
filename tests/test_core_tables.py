"""The seven derived tables and their building blocks against equivalent SQL."""

from __future__ import annotations

import pytest

from meteolake.plans import delivery, observations, stations
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (observations.flatten_observations_job, observations.FLATTEN_OBSERVATIONS_SQL),
    (observations.curated_observations_job, observations.CURATED_OBSERVATIONS_SQL),
    (observations.curated_observations_keep_nulls_job, observations.CURATED_OBSERVATIONS_KEEP_NULLS_SQL),
    (observations.curated_as_of_job, observations.CURATED_AS_OF_SQL),
    (stations.flatten_stations_job, stations.FLATTEN_STATIONS_SQL),
    (stations.daily_station_snapshot_job, stations.DAILY_STATION_SNAPSHOT_SQL),
    (stations.curated_stations_job, stations.CURATED_STATIONS_SQL),
    (stations.dim_station_job, stations.DIM_STATION_SQL),
    (delivery.fact_observation_hourly_job, delivery.FACT_OBSERVATION_HOURLY_SQL),
    (delivery.fact_observation_enriched_job, delivery.FACT_OBSERVATION_ENRICHED_SQL),
    (delivery.fact_station_daily_job, delivery.FACT_STATION_DAILY_SQL),
    (delivery.fact_station_latest_job, delivery.FACT_STATION_LATEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)
