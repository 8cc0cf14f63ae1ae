"""Streaming jobs equal their batch definitions whatever the arrival order, batches and restarts."""

from __future__ import annotations

import random

import pytest

from meteolake import schemas
from meteolake.config import scratch_folder
from meteolake.plans import delivery, observations
from meteolake.sources import raw
from meteolake.sources.store import Warehouse
from meteolake.streaming import observations as stream_obs
from tests.conftest import data_dir, rows_of_spark


def _arrivals(spark, rows, schema, folder, name, seed):
    """Write ``rows`` shuffled into several files of ``<folder>/<name>.parquet``; return two waves."""
    rows = list(rows)
    random.Random(seed).shuffle(rows)
    chunks = [rows[i : i + 4] for i in range(0, len(rows), 4)]
    path = f"{folder}/{name}.parquet"

    def write(wave):
        for chunk in wave:
            spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(path)

    half = len(chunks) // 2
    return (lambda: write(chunks[:half])), (lambda: write(chunks[half:]))


@pytest.fixture(scope="module")
def polls_rows(spark):
    return raw.observation_polls(spark, data_dir("sf0.01")).collect()


@pytest.mark.parametrize("seed", [1, 2])
def test_curated_and_daily_streams_equal_batch(spark, polls_rows, seed):
    root = scratch_folder(spark, "test-stream")
    first, second = _arrivals(spark, polls_rows, schemas.OBSERVATION_POLLS, f"{root}/in", "observation_polls", seed)
    warehouse = Warehouse(spark, f"{root}/wh")
    for wave in (first, second):
        wave()
        polls = raw.stream_table(spark, f"{root}/in", "observation_polls", schemas.OBSERVATION_POLLS, files_per_batch=2)
        stream_obs.start_curated_merge(polls, warehouse, f"{root}/ckpt", with_daily=True).awaitTermination()
    batch = raw.observation_polls(spark, data_dir("sf0.01"))
    want_curated = observations.curated_observations(batch)
    got_curated = warehouse.read("curated", "curated_observations").select(*want_curated.columns)
    assert rows_of_spark(got_curated) == rows_of_spark(want_curated)
    want_daily = delivery.fact_station_daily(delivery.fact_observation_hourly(want_curated))
    got_daily = warehouse.read("delivery", "fact_station_daily").select(*want_daily.columns)
    assert rows_of_spark(got_daily) == rows_of_spark(want_daily)


def test_latest_and_poll_count_streams_equal_batch(spark, polls_rows):
    root = scratch_folder(spark, "test-stream-state")
    first, second = _arrivals(spark, polls_rows, schemas.OBSERVATION_POLLS, f"{root}/in", "observation_polls", 7)
    warehouse = Warehouse(spark, f"{root}/wh")
    for wave in (first, second):
        wave()
        polls = raw.stream_table(spark, f"{root}/in", "observation_polls", schemas.OBSERVATION_POLLS, files_per_batch=3)
        stream_obs.start_latest_conditions(polls, warehouse, f"{root}/ckpt-latest").awaitTermination()
        polls = raw.stream_table(spark, f"{root}/in", "observation_polls", schemas.OBSERVATION_POLLS, files_per_batch=3)
        stream_obs.start_poll_counts(polls, warehouse, f"{root}/ckpt-counts").awaitTermination()
    batch = raw.observation_polls(spark, data_dir("sf0.01"))
    hourly = delivery.fact_observation_hourly(observations.curated_observations(batch))
    latest = delivery.fact_station_latest(delivery.fact_observation_enriched(hourly, delivery.dim_from(spark, data_dir("sf0.01"))))
    want = latest.select(*stream_obs.LATEST_COLUMNS)
    got = warehouse.read("delivery", "latest_conditions").select(*stream_obs.LATEST_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(want)
    counts = {r.window_start: (r.polls, r.entries, r.null_readings) for r in warehouse.read("delivery", "ingest_hourly_counts").collect()}
    per_row = stream_obs.poll_counts_per_row(batch).collect()
    expected: dict = {}
    for r in per_row:
        p, e, n = expected.get(r.window_start, (0, 0, 0))
        expected[r.window_start] = (p + 1, e + r.entries, n + r.null_readings)
    assert counts == expected
    assert sum(c[0] for c in counts.values()) == len(polls_rows)
