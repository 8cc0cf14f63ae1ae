"""Checked refresh, incremental daily refresh and curated upsert."""

from __future__ import annotations

from pyspark.sql import functions as F

from meteolake.config import scratch_folder
from meteolake.plans import delivery, refresh, stations
from meteolake.sources import raw, store
from meteolake.sources.store import Warehouse
from tests.conftest import data_dir, rows_of_spark


def test_checked_refresh_passes_all_ten(spark):
    folder = data_dir("sf0.001")
    checks = refresh.checked_refresh_job(spark, folder).collect()
    assert len(checks) == 10 and all(r.passed for r in checks)


def test_checked_refresh_stops_after_failed_check(spark, monkeypatch):
    folder = data_dir("sf0.001")
    real_dim = stations.dim_station
    monkeypatch.setattr(stations, "dim_station", lambda df: real_dim(df).unionByName(real_dim(df)))
    warehouse = Warehouse(spark, scratch_folder(spark, "test-failing"))
    result = refresh.checked_refresh(warehouse, raw.observation_polls(spark, folder), raw.station_polls(spark, folder))
    rows = result.checks.collect()
    assert not result.passed
    assert [r.table_name for r in rows][-1] == "dim_station"
    assert any(r.check_name == "unique" and not r.passed for r in rows)
    assert not warehouse.exists("delivery", "fact_observation_hourly")


def test_refreshing_touched_days_equals_a_rebuild(spark, sf0001, tmp_path):
    polls, station_polls = raw.observation_polls(spark, sf0001), raw.station_polls(spark, sf0001)
    cutoff = polls.agg(F.max("dt")).first()[0]
    grown, rebuilt = Warehouse(spark, str(tmp_path / "grown")), Warehouse(spark, str(tmp_path / "rebuilt"))
    refresh.checked_refresh(grown, polls.where(F.col("dt") < cutoff), station_polls)
    assert refresh.refresh_touched_days(grown, polls.where(F.col("dt") == cutoff)).passed
    refresh.checked_refresh(rebuilt, polls, station_polls)
    for name, layer in refresh.LAYER_OF.items():
        columns = rebuilt.read(layer, name).columns
        assert rows_of_spark(grown.read(layer, name).select(columns)) == rows_of_spark(rebuilt.read(layer, name)), name


def test_reads_look_at_one_version_however_many_there_are(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path))
    day = lambda i: spark.range(1).select(F.lit(i).alias("n"), F.date_add(F.lit("2025-01-01").cast("date"), i % 3).alias("dt"))
    for i in range(12):
        warehouse.replace_partitions(day(i), "delivery", "t", ["dt"])
    listed = []
    monkeypatch.setattr(store, "_hadoop_path", lambda s, path, real=store._hadoop_path: listed.append(path) or real(s, path))
    assert sorted(r.n for r in warehouse.read("delivery", "t").collect()) == [9, 10, 11]
    assert len(listed) == 2  # the table's folder and its newest marker
