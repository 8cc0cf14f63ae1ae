"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from meteolake.plans import climate, monitoring, observations
from meteolake.streaming import observations as stream_obs
from meteolake.sources import raw
from tests.conftest import data_dir, rows_of_spark

JOBS = [
    observations.curated_as_of_job,
    climate.precip_events_job,
    climate.rolling_24h_precip_job,
    climate.gap_interpolation_job,
    monitoring.reporting_gaps_job,
    monitoring.ingest_latency_job,
    monitoring.corrections_between_job,
    monitoring.stale_stations_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_session_zone(spark, job):
    folder = data_dir("sf0.01")
    utc = rows_of_spark(job(spark, folder))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = rows_of_spark(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_poll_windows_are_wall_clock(spark):
    counts = stream_obs.poll_counts_per_row(raw.observation_polls(spark, data_dir("sf0.001")))
    assert dict(counts.dtypes)["window_start"] == "timestamp_ntz"
