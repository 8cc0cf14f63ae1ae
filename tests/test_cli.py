"""The command line runs queries and the checked refresh."""

from __future__ import annotations

from pyspark.sql import functions as F

from meteolake.__main__ import available_queries, main
from meteolake.config import scratch_folder
from meteolake.plans import delivery
from meteolake.sources.store import Warehouse
from tests.conftest import data_dir, rows_of_spark


def test_lists_every_query(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "fact_station_daily" in listed and "stream_landing" in listed
    assert len(listed) == len(available_queries()) == 87


def test_run_and_refresh(spark):
    folder = data_dir("sf0.001")
    out = scratch_folder(spark, "test-cli")
    assert main(["run", "fact_station_daily", folder, out]) == 0
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(delivery.daily_from(spark, folder))
    warehouse = scratch_folder(spark, "test-cli-warehouse")
    assert main(["refresh", folder, warehouse]) == 0
    assert main(["check", warehouse]) == 0
    stored = Warehouse(spark, warehouse)
    daily = stored.read("delivery", "fact_station_daily")
    stored.replace(daily.where(F.col("dt") != daily.agg(F.min("dt")).first()[0]), "delivery", "fact_station_daily", ["dt"])
    assert main(["check", warehouse]) == 1  # a day is missing from the daily table


def test_landed_documents_reach_the_tables_and_queries(spark, tmp_path):
    # Made-up documents.
    files = {"observations/a.json": '{"2025-03-01T10:00": {"7": {"temperatura": 4.5}, "8": 5}}', "stations/b.json": '[5, {"properties": {"idEstacao": 7, "localEstacao": "Alto"}}]'}
    for name, body in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(body)
    warehouse, out = str(tmp_path / "warehouse"), str(tmp_path / "out")
    assert main(["land", str(tmp_path / "in"), warehouse]) == 0
    assert main(["refresh", warehouse]) == 0
    latest = {(r.station_id, r.station_name, r.temperatura) for r in Warehouse(spark, warehouse).read("delivery", "fact_station_latest").collect()}
    assert latest == {(7, "Alto", 4.5), (8, None, None)}
    assert main(["run", "station_month_summary", warehouse, out]) == 0
    assert {r.station_id for r in spark.read.parquet(out).collect()} == {7, 8}
