"""Stored tables and merges that are stopped midway, strict number typing and long chains."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meteolake.functions.jsondoc import typed_number
from meteolake.operators.components import connected_components
from meteolake.operators.upsert import merge_into_partitions, replace_rows_by_key
from meteolake.plans.station_geo import duplicate_station_features
from meteolake.sources import store
from meteolake.sources.store import Warehouse


def rows(spark, *values):
    return spark.createDataFrame(list(values), "id long, version long, day string").select("id", "version", F.to_date("day").alias("dt"))


def stored(warehouse):
    return sorted((r.id, r.version) for r in warehouse.read("delivery", "t").collect())


@pytest.mark.parametrize("merge", ["partitions", "keys"])
def test_a_merge_that_stops_midway_loses_nothing(spark, tmp_path, monkeypatch, merge):
    warehouse = Warehouse(spark, str(tmp_path))

    def upsert(updates):
        if merge == "keys":
            replace_rows_by_key(warehouse, "delivery", "t", updates, ["id"])
        else:
            merge_into_partitions(warehouse, "delivery", "t", updates, ["id"], ["version"], "dt")

    upsert(rows(spark, (1, 1, "2025-01-01"), (2, 1, "2025-01-01"), (3, 1, "2025-01-02")))
    second = rows(spark, (2, 2, "2025-01-01"), (4, 1, "2025-01-03"))
    with monkeypatch.context() as patch:
        patch.setattr(store, "publish_pointer", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            upsert(second)
    assert stored(warehouse) == [(1, 1), (2, 1), (3, 1)]
    upsert(second)
    upsert(second)
    assert stored(warehouse) == [(1, 1), (2, 2), (3, 1), (4, 1)]


def test_a_full_replacement_hides_all_older_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(rows(spark, (1, 1, "2025-01-01"), (2, 1, "2025-01-02")), "delivery", "t", ["dt"])
    warehouse.replace(rows(spark, (3, 1, "2025-01-02")), "delivery", "t", ["dt"])
    assert stored(warehouse) == [(3, 1)]


@pytest.mark.parametrize("text", ["NaN", "Infinity", "12.5d", "{x", "", "0x1", "1,5"])
def test_strings_that_are_no_json_number_are_errors(spark, text):
    with pytest.raises(Exception, match="invalid"):
        spark.createDataFrame([(text,)], "t string").select(typed_number(F.col("t"))).collect()


@pytest.mark.parametrize("text", ["101.7", "[1]", "{}", "3000000000"])
def test_station_ids_must_be_whole_numbers(spark, text):
    with pytest.raises(Exception, match="invalid|out of range"):
        spark.createDataFrame([(text,)], "t string").select(typed_number(F.col("t"), integer=True, required=True)).collect()


def test_numbers_and_absent_values(spark):
    values = ["12.3", " -99.0 ", "1e2", "{}", '{"a": 1}', "[1]", None]
    found = spark.createDataFrame([(v,) for v in values], "t string").select(typed_number(F.col("t"))).collect()
    assert [r[0] for r in found] == [12.3, -99.0, 100.0, None, None, None, None]


def test_a_long_chain_is_one_component(spark):
    # Even ids first, then odd ones: labels start with many local minima.
    order = [*range(0, 500, 2), *range(1, 500, 2)]
    edges = spark.createDataFrame(list(zip(order[:-1], order[1:], strict=True)), "src long, dst long")
    found = connected_components(spark.range(500), edges).collect()
    assert len(found) == 500 and {r.component for r in found} == {0}


def test_polls_with_one_stamp_are_kept_apart(spark):
    station = lambda name: f'[{{"properties": {{"idEstacao": 1, "localEstacao": "{name}"}}, "geometry": null}}]'
    polls = spark.createDataFrame([(station("A"),), (station("B"),)], "payload string").select(
        F.lit("2025-01-01 02:00:00").cast("timestamp_ntz").alias("ingested_at"), F.to_date(F.lit("2025-01-01")).alias("dt"), "payload"
    )
    assert duplicate_station_features(polls).collect() == []
