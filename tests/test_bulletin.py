"""The climate bulletin against SQL over the raw tables, and when it is withheld."""

from __future__ import annotations

import datetime as dt

import pytest
from meteolake.plans import bulletin
from meteolake.sources import raw
from tests.conftest import assert_same_rows, data_dir, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bulletin_equals_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(bulletin.publish_climate_bulletin_job(spark, folder), duck_for(folder), bulletin.PUBLISH_CLIMATE_BULLETIN_SQL)


def test_levels_count_stations_once_and_skip_missing_positions(spark):
    # Made-up readings: stations 1 and 2 share a region, 3 has no latitude, 2 has no values.
    day = lambda month: dt.date(2025, month, 5)
    rows = [(1, day(1), -9.1, 38.7, 10.0, 1.0), (1, day(2), -9.1, 38.7, 20.0, None), (2, day(2), -9.2, 38.6, None, None), (3, day(2), -9.2, None, 0.0, 4.0)]
    enriched = spark.createDataFrame(rows, "station_id long, dt date, longitude double, latitude double, temperatura double, prec_acumulada double")
    found = {(r.level, r.month and r.month.month, r.station_id): tuple(r)[5:] for r in bulletin.climate_bulletin(enriched).collect()}
    assert len(found) == 13
    assert found["region", None, None] == (2, 3, 15.0, 10.0, 20.0, 1.0)
    assert found["region", 2, None] == (2, 2, 20.0, 20.0, 20.0, None)
    assert found["network", None, None] == (3, 4, 10.0, 0.0, 20.0, 5.0)
    assert found["station", 2, 2] == (1, 1, None, None, None, None)
    assert bulletin.climate_bulletin(enriched.limit(0)).where("level != 'network'").collect() == []
