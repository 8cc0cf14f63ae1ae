"""Climate and monitoring queries against their equivalent SQL."""

from __future__ import annotations

import pytest

from meteolake.plans import climate, monitoring, reliability
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [
    (climate.station_month_summary_job, climate.STATION_MONTH_SUMMARY_SQL),
    (climate.network_daily_summary_job, climate.NETWORK_DAILY_SUMMARY_SQL),
    (climate.wind_rose_job, climate.WIND_ROSE_SQL),
    (climate.diurnal_profile_job, climate.DIURNAL_PROFILE_SQL),
    (climate.hottest_stations_per_day_job, climate.HOTTEST_STATIONS_PER_DAY_SQL),
    (climate.temperature_records_job, climate.TEMPERATURE_RECORDS_SQL),
    (climate.rolling_24h_precip_job, climate.ROLLING_24H_PRECIP_SQL),
    (climate.day_over_day_change_job, climate.DAY_OVER_DAY_CHANGE_SQL),
    (climate.temperature_anomaly_job, climate.TEMPERATURE_ANOMALY_SQL),
    (climate.degree_days_job, climate.DEGREE_DAYS_SQL),
    (climate.precip_events_job, climate.PRECIP_EVENTS_SQL),
    (climate.warm_spells_job, climate.WARM_SPELLS_SQL),
    (climate.gap_interpolation_job, climate.GAP_INTERPOLATION_SQL),
    (climate.grid_daily_means_job, climate.GRID_DAILY_MEANS_SQL),
    (monitoring.raw_log_profile_job, monitoring.RAW_LOG_PROFILE_SQL),
    (monitoring.duplicate_polls_job, monitoring.DUPLICATE_POLLS_SQL),
    (monitoring.null_reading_rates_job, monitoring.NULL_READING_RATES_SQL),
    (monitoring.sentinel_rates_job, monitoring.SENTINEL_RATES_SQL),
    (monitoring.physical_range_checks_job, monitoring.PHYSICAL_RANGE_CHECKS_SQL),
    (monitoring.wind_speed_consistency_job, monitoring.WIND_SPEED_CONSISTENCY_SQL),
    (monitoring.missing_hours_job, monitoring.MISSING_HOURS_SQL),
    (monitoring.stale_stations_job, monitoring.STALE_STATIONS_SQL),
    (monitoring.reporting_gaps_job, monitoring.REPORTING_GAPS_SQL),
    (monitoring.revision_counts_job, monitoring.REVISION_COUNTS_SQL),
    (monitoring.ingest_latency_job, monitoring.INGEST_LATENCY_SQL),
    (monitoring.late_correction_report_job, monitoring.LATE_CORRECTION_REPORT_SQL),
    (monitoring.corrections_between_job, monitoring.CORRECTIONS_BETWEEN_SQL),
    (monitoring.unknown_stations_job, monitoring.UNKNOWN_STATIONS_SQL),
    (monitoring.idle_stations_job, monitoring.IDLE_STATIONS_SQL),
    (monitoring.heavy_hitter_stations_job, monitoring.HEAVY_HITTER_STATIONS_SQL),
    (reliability.station_uptime_job, reliability.STATION_UPTIME_SQL),
    (reliability.correction_magnitude_job, reliability.CORRECTION_MAGNITUDE_SQL),
    (reliability.feed_freshness_job, reliability.FEED_FRESHNESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


def test_approx_distinct_within_bound(spark):
    folder = data_dir("sf0.01")
    got = {r.dt: r.stations_est for r in monitoring.approx_distinct_stations_per_day_job(spark, folder).collect()}
    con = duck_for(folder)
    from meteolake.plans import observations

    exact = dict(con.execute(f"{observations.CURATED_OBSERVATIONS_SQL.replace('SELECT * FROM curated', 'SELECT dt, count(DISTINCT station_id) FROM curated GROUP BY dt')}").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_within_rank_bound(spark):
    folder = data_dir("sf0.01")
    from meteolake.plans import delivery

    hourly = delivery.hourly_from(spark, folder).where("temperatura IS NOT NULL").collect()
    groups: dict = {}
    for r in hourly:
        groups.setdefault((r.station_id, r.dt.replace(day=1)), []).append(r.temperatura)
    rows = monitoring.approx_temperature_quantiles_job(spark, folder).collect()
    assert len(rows) == len(groups)

    def q(values, p):
        p = min(max(p, 0.0), 1.0)
        need = p * len(values)
        for i, v in enumerate(values, start=1):
            if i >= need:
                return v
        return values[-1]

    for r in rows:
        values = sorted(groups[(r.station_id, r.month)])
        assert r.n == len(values)
        for p, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert q(values, p - 0.01) <= got <= q(values, p + 0.01)
