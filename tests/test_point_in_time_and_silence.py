"""Station versions by date and silence alerts, by hand and against SQL over the raw tables."""

from __future__ import annotations

import datetime as dt
import json

from meteolake import schemas
from meteolake.config import scratch_folder
from meteolake.plans import point_in_time
from meteolake.sources import raw
from meteolake.sources.store import Warehouse
from meteolake.streaming import silence
from tests.conftest import assert_same_rows, duck_for, rows_of_spark


def test_labels_equal_sql(spark, sf0001):
    found = point_in_time.fact_observation_point_in_time_job(spark, sf0001)
    assert_same_rows(found, duck_for(sf0001), point_in_time.FACT_OBSERVATION_POINT_IN_TIME_SQL)


def test_a_rename_leaves_the_past_alone(spark):
    day = lambda n: dt.date(2024, 11, 28) + dt.timedelta(days=n)
    reading = lambda n, station: (dt.datetime(2025, 1, 1), dt.datetime.combine(day(n), dt.time(1)), day(n), 1, station, *[1.0] * 7, 1)
    hourly = spark.createDataFrame(
        [reading(n, 7) for n in (0, 1, 5, 40, 400)] + [reading(1, 8)],
        "ingested_at timestamp_ntz, ts_hour timestamp_ntz, dt date, hour long, station_id long, " + ", ".join(f"{m} {'int' if m in schemas.INT_MEASURES else 'double'}" for m in schemas.FACT_MEASURES),
    )
    history = spark.createDataFrame(
        [(7, "Old", None, None, day(1), day(40)), (7, "New", 1.0, 2.0, day(40), None)],
        "station_id int, station_name string, longitude double, latitude double, valid_from_dt date, valid_to_dt date",
    )
    found = {(r.station_id, (r.dt - day(0)).days): r.station_name for r in point_in_time.label_point_in_time(hourly, history).collect()}
    assert found == {(7, 0): None, (7, 1): "Old", (7, 5): "Old", (7, 40): "New", (7, 400): "New", (8, 1): None}


def test_alerts_equal_sql(spark, sf0001):
    found = silence.station_silence_alerts_job(spark, sf0001)
    assert_same_rows(found, duck_for(sf0001), silence.STATION_SILENCE_ALERTS_SQL)


def test_alerts_open_and_close_in_any_order_of_arrival(spark):
    """Made-up polls: station 1 is silent from 01:00 to 06:00, with old readings resent meanwhile."""
    at = lambda hour: dt.datetime(2025, 3, 1, hour)

    def poll(hour, *readings):
        payload = json.dumps({f"2025-03-01T{h:02}:00": {"1": {}} for h in readings})
        return (at(hour), at(hour).date(), f"{hour:02}", payload)

    polls = {1: poll(1, 0), 3: poll(3, 0), 5: poll(5), 6: poll(6, 0, 5)}
    root = scratch_folder(spark, "test-silence")
    warehouse = Warehouse(spark, f"{root}/warehouse")

    def arrive(*hours):
        spark.createDataFrame([polls[h] for h in hours], schemas.OBSERVATION_POLLS).coalesce(1).write.mode("append").parquet(f"{root}/in/observation_polls.parquet")
        stream = raw.stream_table(spark, f"{root}/in", "observation_polls", schemas.OBSERVATION_POLLS)
        silence.start_silence_alerts(stream, warehouse, f"{root}/checkpoint").awaitTermination()
        return [tuple(r) for r in warehouse.read("delivery", "station_silence_alerts").select(*silence.ALERT_COLUMNS).collect()]

    assert arrive(3) == []
    assert arrive(5, 1) == [(1, at(1), at(0), at(4), None)]
    assert arrive(6) == arrive(1) == [(1, at(1), at(0), at(4), at(6))]
    assert rows_of_spark(silence.silences(silence.station_polls_seen(spark.createDataFrame(list(polls.values()), schemas.OBSERVATION_POLLS)))) == arrive(5)
