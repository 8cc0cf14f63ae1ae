"""Properties of the core tables: order and replays change nothing, grains are unique, counts agree."""

from __future__ import annotations

from pyspark.sql import functions as F

from meteolake.plans import refresh
from meteolake.sources import raw
from tests.conftest import data_dir, rows_of_spark

GRAINS = {
    "curated_observations": ["station_id", "observation_ts"],
    "curated_stations": ["station_id"],
    "dim_station": ["station_id"],
    "fact_observation_hourly": ["station_id", "ts_hour"],
    "fact_observation_enriched": ["station_id", "ts_hour"],
    "fact_station_daily": ["dt", "station_id"],
    "fact_station_latest": ["station_id"],
}


def test_replayed_and_reordered_polls_change_nothing(spark):
    folder = data_dir("odd")
    polls, stations = raw.observation_polls(spark, folder), raw.station_polls(spark, folder)
    base = refresh.derived_tables(polls, stations)
    replayed = refresh.derived_tables(
        polls.unionByName(polls.sample(fraction=0.5, seed=3)).orderBy(F.rand(seed=5)),
        stations.unionByName(stations).orderBy(F.rand(seed=7)),
    )
    for name in ("curated_observations", "dim_station", "fact_station_daily", "fact_station_latest"):
        assert rows_of_spark(replayed[name]) == rows_of_spark(base[name]), name


def test_grains_are_unique_and_counts_agree(spark):
    folder = data_dir("odd")
    tables = refresh.derived_tables(raw.observation_polls(spark, folder), raw.station_polls(spark, folder))
    for name, keys in GRAINS.items():
        df = tables[name]
        assert df.count() == df.select(*keys).distinct().count(), name
    hourly = tables["fact_observation_hourly"].count()
    assert tables["fact_observation_enriched"].count() == hourly
    assert tables["fact_station_daily"].agg(F.sum("hours_present")).first()[0] == hourly
    assert tables["fact_station_latest"].where("rn <> 1").count() == 0
