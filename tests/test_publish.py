"""Per-day export and raw-log compaction change no row."""

from __future__ import annotations

from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.config import scratch_folder
from meteolake.plans import delivery, publish
from meteolake.sources import raw
from meteolake.sources.store import current_version
from tests.conftest import data_dir, rows_of_spark


def test_export_replaces_only_the_dates_it_holds(spark):
    hourly = delivery.hourly_from(spark, data_dir("sf0.01")).checkpoint(eager=True)
    dates = sorted(r.dt for r in hourly.select("dt").distinct().collect())
    target = scratch_folder(spark, "test-export")
    publish.export_by_day(hourly, target, schemas.HOURLY_COLUMNS)
    # A later run holding only the last date, with changed values, must leave other dates alone.
    changed = hourly.where(F.col("dt") == dates[-1]).withColumn("temperatura", F.lit(99.0))
    publish.export_by_day(changed, target, schemas.HOURLY_COLUMNS)
    back = spark.read.parquet(target).select(*schemas.HOURLY_COLUMNS)
    want = hourly.where(F.col("dt") != dates[-1]).unionByName(changed)
    assert rows_of_spark(back) == rows_of_spark(want)
    again = publish.export_by_day(changed, target, schemas.HOURLY_COLUMNS)
    assert rows_of_spark(again) == rows_of_spark(want)


def test_compaction_keeps_every_row_and_switches_versions(spark):
    folder = data_dir("odd")
    root = scratch_folder(spark, "test-compaction")
    for name, reader in (("observation_polls", raw.observation_polls), ("station_polls", raw.station_polls)):
        log = reader(spark, folder)
        path = f"{root}/{name}"
        first = publish.compact_log(spark, log, path)
        v1 = current_version(spark, path)
        assert first.exceptAll(log).count() == 0 and log.exceptAll(first).count() == 0
        second = publish.compact_log(spark, log, path, max_rows_per_file=3)
        v2 = current_version(spark, path)
        assert v2 > v1
        assert second.exceptAll(log).count() == 0 and log.exceptAll(second).count() == 0
