"""Late station files and withdrawn loads: reports against SQL, corrected tables against full rebuilds."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from meteolake.config import scratch_folder
from meteolake.plans import corrections, delivery, point_in_time, refresh
from meteolake.plans.station_geo import station_history
from meteolake.sources import raw
from meteolake.sources.store import Warehouse, current_version
from tests.conftest import assert_same_rows, data_dir, duck_for, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (corrections.late_station_corrections_job, corrections.LATE_STATION_CORRECTIONS_SQL),
        (corrections.withdraw_faulty_load_job, corrections.WITHDRAW_FAULTY_LOAD_SQL),
    ],
)
def test_report_equals_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


def test_late_files_correct_the_stored_tables_once(spark, sf0001):
    warehouse = Warehouse(spark, scratch_folder(spark, "test-late-stations"))
    polls = raw.station_polls(spark, sf0001)
    warehouse.replace(delivery.hourly_from(spark, sf0001), "delivery", "fact_observation_hourly", ["dt"])
    warehouse.replace(station_history(polls), "delivery", corrections.HISTORY_TABLE)
    point_in_time.refresh_point_in_time(warehouse, polls)
    late = raw.late_station_files(spark, sf0001)
    assert corrections.correct_late_stations(warehouse, late, sf0001).count() > 0

    history = station_history(refresh.raw_history(warehouse, sf0001)[1])
    stored = lambda name: warehouse.read("delivery", name)
    assert rows_of_spark(stored(corrections.HISTORY_TABLE).select(*history.columns)) == rows_of_spark(history)
    rebuilt = point_in_time.label_point_in_time(stored("fact_observation_hourly"), history)
    assert rows_of_spark(stored(point_in_time.TABLE).select(*rebuilt.columns)) == rows_of_spark(rebuilt)

    versions = lambda: [current_version(spark, warehouse.path("delivery", t)) for t in (corrections.HISTORY_TABLE, point_in_time.TABLE)]
    before = versions()
    assert corrections.correct_late_stations(warehouse, late, sf0001).count() == 0
    assert versions() == before


def _poll(hour: int, readings: dict) -> tuple:
    """A made-up poll: day of March 2025 -> station -> temperature."""
    at = dt.datetime(2025, 3, 9, hour)
    payload = json.dumps({f"2025-03-{day:02}T00:00": {str(s): {"temperatura": t} for s, t in of.items()} for day, of in readings.items()})
    return (f"{hour}.json", "observations", at, payload)
