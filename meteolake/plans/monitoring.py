"""Feed health and data-quality monitoring over the raw logs and the facts.

Raw-log profiles identify a poll by (ingested_at, SHA-256 of its payload,
length) instead of the payload text, so finding repeated polls shuffles a few
bytes per poll rather than the documents themselves.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.functions.jsondoc import last_wins_entries
from meteolake.functions.timecols import (
    from_hour_index,
    hour_index,
    hours_between,
    minutes_between,
    month_start,
    ntz_literal,
    truncate_to_hour,
)
from meteolake.operators.runs import consecutive_runs
from meteolake.plans import delivery, observations
from meteolake.sources import raw

# Plausible closed ranges of each hourly measure.
PHYSICAL_RANGES = {
    "temperatura": (-40.0, 55.0),
    "humidade": (0.0, 100.0),
    "pressao": (850.0, 1090.0),
    "radiacao": (0.0, 1500.0),
    "prec_acumulada": (0.0, 200.0),
    "intensidade_vento": (0.0, 75.0),
    "intensidade_vento_km": (0.0, 270.0),
    "id_direcc_vento": (0.0, 9.0),
}
KMH_PER_MS = 3.6
WIND_TOLERANCE = 0.5
STALE_AFTER_HOURS = 6
REPORTING_GAP_MIN_HOURS = 3
LATE_AFTER_HOURS = 48
CORRECTIONS_CUTOFF_A = _dt.datetime(2025, 3, 1, 12, 0, 0)
CORRECTIONS_CUTOFF_B = _dt.datetime(2025, 3, 3, 12, 0, 0)
HEAVY_HITTER_SHARE = 0.05


def poll_identity(payload: Column) -> list[Column]:
    return [F.sha2(payload, 256).alias("payload_sha256"), F.length(payload).cast("long").alias("payload_chars")]


def raw_log_profile(polls: DataFrame) -> DataFrame:
    """Per ingest date: polls landed, distinct polls, replays, payload size, first and last stamp."""
    per_poll = (
        polls.select("dt", "ingested_at", *poll_identity(F.col("payload")))
        .groupBy("dt", "ingested_at", "payload_sha256", "payload_chars")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        per_poll.groupBy("dt")
        .agg(
            F.sum("copies").alias("polls"),
            F.count(F.lit(1)).alias("distinct_polls"),
            F.sum(F.col("copies") * F.col("payload_chars")).alias("payload_chars"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .select(
            "dt",
            "polls",
            "distinct_polls",
            (F.col("polls") - F.col("distinct_polls")).alias("replayed_rows"),
            "payload_chars",
            "first_ingested_at",
            "last_ingested_at",
        )
    )


def duplicate_polls(observation_polls: DataFrame, station_polls: DataFrame) -> DataFrame:
    """Polls landed more than once in either raw log, with their number of copies."""

    def repeated(polls: DataFrame, feed: str) -> DataFrame:
        return (
            polls.select("ingested_at", "dt", *poll_identity(F.col("payload")))
            .groupBy("ingested_at", "dt", "payload_sha256", "payload_chars")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(feed).alias("feed"), "ingested_at", "dt", "copies", "payload_chars")
        )

    return repeated(observation_polls, "observations").unionByName(repeated(station_polls, "stations"))


def poll_entry_counts(polls: DataFrame) -> DataFrame:
    """Per poll row: ingest date and hour window, time keys, entries, JSON-null and empty readings.

    Counting runs inside each row with higher-order functions over the parsed
    object, so no entry row is materialised; a repeated key counts at its
    last occurrence.
    """
    polls = raw.spread_documents(polls.select("ingested_at", "dt", "payload"))
    doc = observations.reading_texts(F.col("payload"))
    parsed = polls.select("ingested_at", "dt", last_wins_entries(doc).alias("times"))

    def total(select):
        def add(acc, t):
            readings = select(last_wins_entries(t["value"]))
            return acc + F.coalesce(F.size(readings), F.lit(0)).cast("long")

        return F.aggregate(F.col("times"), F.lit(0).cast("long"), add)

    return parsed.select(
        "ingested_at",
        "dt",
        truncate_to_hour(F.col("ingested_at")).alias("window_start"),
        F.size("times").cast("long").alias("time_keys"),
        total(lambda r: r).alias("entries"),
        total(lambda r: F.filter(r, lambda e: e["value"].isNull())).alias("null_readings"),
        total(lambda r: F.filter(r, lambda e: e["value"] == "{}")).alias("empty_readings"),
    )


def null_reading_rates(polls: DataFrame) -> DataFrame:
    """Per ingest date: entries, JSON-null readings, empty readings and time keys, repeats included."""
    return poll_entry_counts(polls).groupBy("dt").agg(
        F.sum("entries").alias("entries"),
        F.sum("null_readings").alias("null_readings"),
        F.sum("empty_readings").alias("empty_readings"),
        F.sum("time_keys").alias("time_keys"),
    )


def sentinel_rates(curated: DataFrame) -> DataFrame:
    """Per station and measure: rows, values equal to -99, NULL values and the -99 share."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in schemas.MEASURES:
        aggs.append(F.count_if(F.col(m) == schemas.SENTINEL).alias(f"s_{m}"))
        aggs.append(F.count_if(F.col(m).isNull()).alias(f"n_{m}"))
    per_station = curated.groupBy("station_id").agg(*aggs)
    rows = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"s_{m}").alias("sentinel"), F.col(f"n_{m}").alias("missing")) for m in schemas.MEASURES])
    )
    return per_station.select("station_id", "readings", rows.alias("r")).select(
        "station_id",
        "r.measure",
        "readings",
        "r.sentinel",
        "r.missing",
        (F.col("r.sentinel") / F.col("readings")).alias("sentinel_share"),
    )


def out_of_range(measure: str) -> Column:
    """Whether a measure lies outside its physical range; NULL for a missing value."""
    low, high = PHYSICAL_RANGES[measure]
    return (F.col(measure) < low) | (F.col(measure) > high)


def physical_range_checks(hourly: DataFrame) -> DataFrame:
    """One row per (station, time, measure) whose non-NULL value lies outside its range."""
    flagged = F.array(
        *[
            F.when(out_of_range(m), F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")))
            for m in PHYSICAL_RANGES
        ]
    )
    return (
        hourly.select("station_id", "ts_hour", F.explode(F.array_compact(flagged)).alias("f"))
        .select("station_id", "ts_hour", "f.measure", "f.value")
    )


def wind_speed_difference() -> Column:
    return F.col("intensidade_vento_km") - F.lit(KMH_PER_MS) * F.col("intensidade_vento")


def wind_speeds_disagree() -> Column:
    """Whether the two wind speeds differ by more than the tolerance; NULL if one is missing."""
    return F.abs(wind_speed_difference()) > WIND_TOLERANCE


def wind_speed_consistency(hourly: DataFrame) -> DataFrame:
    """Hourly readings whose km/h speed differs from 3.6 times the other by more than 0.5."""
    return (
        hourly.where(wind_speeds_disagree())
        .select("station_id", "ts_hour", "intensidade_vento", "intensidade_vento_km", wind_speed_difference().alias("diff"))
    )


def missing_hours(hourly: DataFrame) -> DataFrame:
    """Clock hours with data per station and day over the station's active period, empty days included.

    Only the set of reported (station, time) keys matters, so the input may
    hold repeated keys.
    """
    per_day = hourly.groupBy("station_id", "dt").agg(F.count_distinct("hour").cast("int").alias("hours_with_data"))
    spans = per_day.groupBy("station_id").agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    days = spans.select("station_id", F.explode(F.sequence("first_dt", "last_dt")).alias("dt"))
    return (
        days.join(per_day, ["station_id", "dt"], "left")
        .select("station_id", "dt", F.coalesce("hours_with_data", F.lit(0)).alias("hours_with_data"))
        .withColumn("missing_hours", (F.lit(24) - F.col("hours_with_data")).cast("int"))
    )


def reporting_gaps(hourly: DataFrame, min_hours: int = REPORTING_GAP_MIN_HOURS) -> DataFrame:
    """Runs of at least ``min_hours`` clock hours without any row, between a station's first and last row.

    Covered hours are reduced to runs first (bucketed, see ``consecutive_runs``);
    a gap lies between consecutive runs, so the ordered step sees one row per
    run rather than one per reading.
    """
    covered = hourly.select("station_id", hour_index(F.col("ts_hour")).alias("h")).distinct()
    runs = consecutive_runs(covered, keys=["station_id"], position="h")
    by_station = Window.partitionBy("station_id").orderBy("run_start")
    nxt = F.lead("run_start").over(by_station)
    gaps = runs.select(
        "station_id", (F.col("run_end") + 1).alias("first_missing"), (nxt - 1).alias("last_missing")
    ).where(F.col("last_missing").isNotNull())
    length = F.col("last_missing") - F.col("first_missing") + 1
    return gaps.where(length >= min_hours).select(
        "station_id",
        from_hour_index(F.col("first_missing")).alias("gap_start"),
        from_hour_index(F.col("last_missing")).alias("gap_end"),
        length.alias("missing_hours"),
    )


def stale_stations(hourly: DataFrame, after_hours: int = STALE_AFTER_HOURS) -> DataFrame:
    """Stations whose latest reading is more than ``after_hours`` behind the network's latest.

    The network's latest time is a scalar subquery over the per-station
    maxima, evaluated once and used as a constant.
    """
    last = hourly.groupBy("station_id").agg(F.max("ts_hour").alias("last_ts_hour"))
    as_of = last.agg(F.max("last_ts_hour")).scalar()
    behind = hours_between(as_of, F.col("last_ts_hour"))
    return (
        last.select("station_id", "last_ts_hour", behind.alias("hours_behind"))
        .where(F.col("hours_behind") > after_hours)
    )


def revision_counts(entries: DataFrame) -> DataFrame:
    """Station-times that received more than one distinct reading.

    A key has few stamps and versions, so both are gathered as sets in one pass.
    """
    # Adding zero makes -0.0 and 0.0 one value.
    version = F.struct(*[(F.col(m) if m in schemas.INT_MEASURES else F.col(m) + F.lit(0.0)).alias(m) for m in schemas.MEASURES])
    return (
        entries.groupBy("station_id", "observation_ts")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.size(F.collect_set("ingested_at")).cast("long").alias("polls"),
            F.size(F.collect_set(version)).cast("long").alias("distinct_versions"),
        )
        .where(F.col("distinct_versions") > 1)
    )


def ingest_latency(entries: DataFrame) -> DataFrame:
    """Minutes from observation time to first landing, per observation date: min, lower median, max."""
    first = entries.groupBy("station_id", "observation_ts", "dt").agg(F.min("ingested_at").alias("first_seen"))
    latency = first.select("dt", minutes_between(F.col("first_seen"), F.col("observation_ts")).alias("latency"))
    return latency.groupBy("dt").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("latency").alias("latency_min"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latency)").alias("latency_p50"),
        F.max("latency").alias("latency_max"),
    )


def late_correction_report(entries: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Readings whose winning version landed over two days late while an older version existed.

    The winning version has the greatest stamp among the key's entries, so one
    grouped aggregate gives the first stamp, the winner's stamp and the count
    of distinct stamps.
    """
    per_key = entries.groupBy("station_id", "observation_ts").agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("ingested_at"),
        F.count_distinct("ingested_at").alias("versions"),
    )
    lag = hours_between(F.col("ingested_at"), F.col("observation_ts"))
    return (
        per_key.withColumn("lag_hours", lag)
        .where((F.col("lag_hours") > late_after_hours) & (F.col("first_ingested_at") < F.col("ingested_at")))
        .select("station_id", "observation_ts", "first_ingested_at", "ingested_at", "versions", "lag_hours")
    )


def corrections_between(polls: DataFrame, cutoff_a: _dt.datetime, cutoff_b: _dt.datetime) -> DataFrame:
    """Readings new or changed between the curated views as of two ingest cutoffs.

    Both views come from one grouped aggregate over the entries landed up to
    ``cutoff_b``: the winner over all of them, and the winner over those
    landed up to ``cutoff_a``.
    """
    a = ntz_literal(cutoff_a)
    b = ntz_literal(cutoff_b)
    typed = observations.type_entries(observations.raw_entries(polls.where(F.col("ingested_at") <= b)))
    typed = typed.where(~F.col("null_reading"))
    version = F.struct(F.col("ingested_at").alias("ingested_at"), *[F.col(m) for m in schemas.MEASURES])
    views = typed.groupBy("station_id", "observation_ts").agg(
        F.max(version).alias("b"), F.max(F.when(F.col("ingested_at") <= a, version)).alias("a")
    )
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"a.{m}").eqNullSafe(F.col(f"b.{m}")), F.lit(m)) for m in schemas.MEASURES])
    )
    return (
        views.withColumn("changed", F.when(F.col("a").isNull(), F.array().cast("array<string>")).otherwise(changed))
        .withColumn("kind", F.when(F.col("a").isNull(), F.lit("new")).when(F.size("changed") > 0, F.lit("changed")))
        .where(F.col("kind").isNotNull())
        .select("station_id", "observation_ts", "kind", "changed", F.col("b.ingested_at").alias("ingested_at"))
    )


def unknown_stations(hourly: DataFrame, dim: DataFrame) -> DataFrame:
    """Observed stations absent from the dimension, with their rows and time span."""
    per_station = hourly.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts_hour").alias("first_ts"), F.max("ts_hour").alias("last_ts")
    )
    known = dim.select(F.col("station_id").cast("long").alias("station_id"))
    return per_station.join(known, "station_id", "left_anti")


def idle_stations(dim: DataFrame, hourly: DataFrame) -> DataFrame:
    """Dimension stations that never sent an observation (``hourly`` may repeat keys)."""
    observed = hourly.select(F.col("station_id").alias("observed_id")).distinct()
    return dim.join(observed, dim["station_id"].cast("long") == observed["observed_id"], "left_anti").select(
        "station_id", "station_name", "valid_from_dt"
    )


def heavy_hitter_stations(polls: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Stations holding at least ``share`` of all raw entries, with their counts.

    Counting is exact: a grouped count is combined inside the map tasks, so
    each task ships one row per station it has seen.
    """
    entries = observations.raw_entries(polls.select("ingested_at", "payload"))
    counts = entries.groupBy(F.col("station_key").cast("long").alias("station_id")).agg(
        F.count(F.lit(1)).alias("entries_est")
    )
    total = counts.agg(F.sum("entries_est")).scalar()
    return (
        counts.withColumn("share_est", F.col("entries_est") / total)
        .where(F.col("share_est") >= share)
        .select("station_id", "entries_est", "share_est")
    )


def approx_distinct_stations_per_day(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct reporting stations per observation date.

    A station has a curated row on a date exactly when it has a non-null
    entry then, so the sketch runs over the entries and skips the
    deduplicating shuffle; each map task ships one small sketch per date.
    """
    return entries.groupBy("dt").agg(F.approx_count_distinct("station_id", rsd).cast("long").alias("stations_est"))


def approx_temperature_quantiles(hourly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per station and month."""
    q = F.percentile_approx("temperatura", [0.1, 0.5, 0.9], accuracy)
    return (
        hourly.where(F.col("temperatura").isNotNull())
        .groupBy("station_id", month_start(F.col("dt")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("station_id", "month", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


# Jobs over a data folder holding the raw logs.


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations.flatten_observations(raw.observation_polls(spark, data_dir))


def _reported_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station_id, ts_hour, dt, hour) of every non-null entry, without deduplication.

    The hourly fact has a row for a (station, time) exactly when such an entry
    exists, so queries that depend only on which keys reported (not on the
    winning values) read the entries and skip the deduplicating shuffle.
    """
    return _entries(spark, data_dir).select(
        "station_id", F.col("observation_ts").alias("ts_hour"), "dt", F.col("hour_of_day").alias("hour")
    )


def raw_log_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_log_profile(raw.observation_polls(spark, data_dir))


def duplicate_polls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_polls(raw.observation_polls(spark, data_dir), raw.station_polls(spark, data_dir))


def null_reading_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_reading_rates(raw.observation_polls(spark, data_dir))


def sentinel_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentinel_rates(observations.curated_observations(raw.observation_polls(spark, data_dir)))


def physical_range_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return physical_range_checks(delivery.hourly_from(spark, data_dir))


def wind_speed_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind_speed_consistency(delivery.hourly_from(spark, data_dir))


def missing_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_hours(_reported_keys(spark, data_dir))


def reporting_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_gaps(_reported_keys(spark, data_dir))


def stale_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_stations(_reported_keys(spark, data_dir))


def revision_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revision_counts(_entries(spark, data_dir))


def ingest_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_latency(_entries(spark, data_dir))


def late_correction_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_correction_report(_entries(spark, data_dir))


def corrections_between_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrections_between(raw.observation_polls(spark, data_dir), CORRECTIONS_CUTOFF_A, CORRECTIONS_CUTOFF_B)


def unknown_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_stations(delivery.hourly_from(spark, data_dir), delivery.dim_from(spark, data_dir))


def idle_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return idle_stations(delivery.dim_from(spark, data_dir), _reported_keys(spark, data_dir))


def heavy_hitter_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_stations(raw.observation_polls(spark, data_dir))


def approx_distinct_stations_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_stations_per_day(_entries(spark, data_dir))


def approx_temperature_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_temperature_quantiles(delivery.hourly_from(spark, data_dir))


# Equivalent SQL (DuckDB dialect) over the raw tables registered under their
# names; the tests compare each query with it.

RAW_LOG_PROFILE_SQL = """
WITH d AS (SELECT dt, count(*) AS distinct_polls FROM (SELECT DISTINCT dt, ingested_at, payload FROM observation_polls) GROUP BY dt)
SELECT p.dt, count(*) AS polls, d.distinct_polls, count(*) - d.distinct_polls AS replayed_rows,
       sum(length(p.payload)) AS payload_chars, min(p.ingested_at) AS first_ingested_at, max(p.ingested_at) AS last_ingested_at
FROM observation_polls p JOIN d USING (dt) GROUP BY p.dt, d.distinct_polls
"""

DUPLICATE_POLLS_SQL = """
SELECT 'observations' AS feed, ingested_at, dt, count(*) AS copies, length(payload) AS payload_chars
FROM observation_polls GROUP BY ingested_at, dt, payload HAVING count(*) >= 2
UNION ALL
SELECT 'stations' AS feed, ingested_at, dt, count(*) AS copies, length(payload) AS payload_chars
FROM station_polls GROUP BY ingested_at, dt, payload HAVING count(*) >= 2
"""

NULL_READING_RATES_SQL = """
WITH t AS (SELECT p.dt, t.value AS stations FROM observation_polls p, json_each(p.payload) t),
e AS (SELECT t.dt, s.type AS rtype, s.value AS reading FROM t, json_each(t.stations) s),
ec AS (SELECT dt, count(*) AS entries, count(*) FILTER (WHERE rtype = 'NULL') AS null_readings,
              count(*) FILTER (WHERE rtype = 'OBJECT' AND CAST(reading AS VARCHAR) = '{}') AS empty_readings
       FROM e GROUP BY dt),
tc AS (SELECT dt, count(*) AS time_keys FROM t GROUP BY dt)
SELECT tc.dt, coalesce(ec.entries, 0) AS entries, coalesce(ec.null_readings, 0) AS null_readings,
       coalesce(ec.empty_readings, 0) AS empty_readings, tc.time_keys
FROM tc LEFT JOIN ec USING (dt)
"""

SENTINEL_RATES_SQL = f"""
WITH {observations.OBSERVATION_ENTRIES_CTE}, {observations.CURATED_OBSERVATIONS_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT station_id, '{m}' AS measure, count(*) AS readings, count(*) FILTER (WHERE {m} = -99) AS sentinel, "
    f"count(*) FILTER (WHERE {m} IS NULL) AS missing, "
    f"count(*) FILTER (WHERE {m} = -99) / count(*) AS sentinel_share FROM curated GROUP BY station_id"
    for m in schemas.MEASURES
)

PHYSICAL_RANGE_CHECKS_SQL = f"""
WITH {delivery.HOURLY_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT station_id, ts_hour, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM hourly "
    f"WHERE {m} < {lo} OR {m} > {hi}"
    for m, (lo, hi) in PHYSICAL_RANGES.items()
)

WIND_SPEED_CONSISTENCY_SQL = f"""
WITH {delivery.HOURLY_CTE}
SELECT station_id, ts_hour, intensidade_vento, intensidade_vento_km, intensidade_vento_km - 3.6 * intensidade_vento AS diff
FROM hourly
WHERE intensidade_vento IS NOT NULL AND intensidade_vento_km IS NOT NULL
  AND abs(intensidade_vento_km - 3.6 * intensidade_vento) > 0.5
"""

MISSING_HOURS_SQL = f"""
WITH {delivery.HOURLY_CTE},
per_day AS (SELECT station_id, dt, CAST(count(DISTINCT hour) AS INTEGER) AS hours_with_data FROM hourly GROUP BY 1, 2),
spans AS (SELECT station_id, min(dt) AS first_dt, max(dt) AS last_dt FROM per_day GROUP BY 1),
days AS (SELECT station_id, CAST(unnest(generate_series(first_dt, last_dt, INTERVAL 1 DAY)) AS DATE) AS dt FROM spans)
SELECT d.station_id, d.dt, coalesce(p.hours_with_data, 0) AS hours_with_data,
       CAST(24 - coalesce(p.hours_with_data, 0) AS INTEGER) AS missing_hours
FROM days d LEFT JOIN per_day p USING (station_id, dt)
"""

REPORTING_GAPS_SQL = f"""
WITH {delivery.HOURLY_CTE},
c AS (SELECT DISTINCT station_id, CAST(epoch(date_trunc('hour', ts_hour)) / 3600 AS BIGINT) AS h FROM hourly),
n AS (SELECT station_id, h, lead(h) OVER (PARTITION BY station_id ORDER BY h) AS next_h FROM c)
SELECT station_id, make_timestamp((h + 1) * 3600000000) AS gap_start, make_timestamp((next_h - 1) * 3600000000) AS gap_end,
       next_h - h - 1 AS missing_hours
FROM n WHERE next_h - h - 1 >= 3
"""

STALE_STATIONS_SQL = f"""
WITH {delivery.HOURLY_CTE},
last AS (SELECT station_id, max(ts_hour) AS last_ts_hour FROM hourly GROUP BY 1),
a AS (SELECT max(ts_hour) AS as_of FROM hourly)
SELECT station_id, last_ts_hour, (epoch(as_of) - epoch(last_ts_hour)) / 3600.0 AS hours_behind
FROM last, a WHERE last_ts_hour < as_of - INTERVAL 6 HOUR
"""

_VERSION_TEXT = " || '|' || ".join(f"coalesce(CAST({m} AS VARCHAR), 'N')" for m in schemas.MEASURES)

REVISION_COUNTS_SQL = f"""
WITH {observations.OBSERVATION_ENTRIES_CTE}
SELECT station_id, observation_ts, count(*) AS entries, count(DISTINCT ingested_at) AS polls,
       count(DISTINCT {_VERSION_TEXT}) AS distinct_versions
FROM typed_entries WHERE NOT null_reading
GROUP BY 1, 2 HAVING count(DISTINCT {_VERSION_TEXT}) > 1
"""

INGEST_LATENCY_SQL = f"""
WITH {observations.OBSERVATION_ENTRIES_CTE},
f AS (SELECT station_id, observation_ts, min(ingested_at) AS first_seen FROM typed_entries
      WHERE NOT null_reading GROUP BY 1, 2),
l AS (SELECT CAST(observation_ts AS DATE) AS dt,
             (epoch_us(first_seen) - epoch_us(observation_ts)) / 60000000.0 AS latency FROM f)
SELECT dt, count(*) AS readings, min(latency) AS latency_min, quantile_disc(latency, 0.5) AS latency_p50,
       max(latency) AS latency_max
FROM l GROUP BY dt
"""

LATE_CORRECTION_REPORT_SQL = f"""
WITH {observations.OBSERVATION_ENTRIES_CTE},
k AS (SELECT station_id, observation_ts, min(ingested_at) AS first_ingested_at, max(ingested_at) AS ingested_at,
             count(DISTINCT ingested_at) AS versions
      FROM typed_entries WHERE NOT null_reading GROUP BY 1, 2)
SELECT station_id, observation_ts, first_ingested_at, ingested_at, versions,
       (epoch_us(ingested_at) - epoch_us(observation_ts)) / 3600000000.0 AS lag_hours
FROM k
WHERE (epoch_us(ingested_at) - epoch_us(observation_ts)) / 3600000000.0 > 48 AND first_ingested_at < ingested_at
"""


def _view_sql(cutoff: str) -> str:
    return observations.CURATED_OBSERVATIONS_CTE.replace("curated AS (", f"view_{cutoff} AS (").replace(
        "FROM typed_entries", f"FROM typed_entries WHERE ingested_at <= TIMESTAMP '{cutoff_value(cutoff)}' AND"
    ).replace("AND\n  WHERE NOT null_reading", "AND NOT null_reading")


def cutoff_value(name: str) -> str:
    return {"a": str(CORRECTIONS_CUTOFF_A), "b": str(CORRECTIONS_CUTOFF_B)}[name]


_CHANGED_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN a.{m} IS DISTINCT FROM b.{m} THEN '{m}' END" for m in schemas.MEASURES
) + "], lambda x: x IS NOT NULL)"

CORRECTIONS_BETWEEN_SQL = f"""
WITH {observations.OBSERVATION_ENTRIES_CTE}, {_view_sql("a")}, {_view_sql("b")}
SELECT b.station_id, b.observation_ts,
       CASE WHEN a.station_id IS NULL THEN 'new' ELSE 'changed' END AS kind,
       CASE WHEN a.station_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE {_CHANGED_SQL} END AS changed,
       b.ingested_at
FROM view_b b LEFT JOIN view_a a USING (station_id, observation_ts)
WHERE a.station_id IS NULL OR len({_CHANGED_SQL}) > 0
"""

UNKNOWN_STATIONS_SQL = f"""
WITH {delivery.ENRICHED_CTE}
SELECT station_id, count(*) AS rows, min(ts_hour) AS first_ts, max(ts_hour) AS last_ts
FROM hourly WHERE station_id NOT IN (SELECT station_id FROM dim_station) GROUP BY 1
"""

IDLE_STATIONS_SQL = f"""
WITH {delivery.ENRICHED_CTE}
SELECT station_id, station_name, valid_from_dt FROM dim_station
WHERE station_id NOT IN (SELECT station_id FROM hourly)
"""

HEAVY_HITTER_STATIONS_SQL = f"""
WITH {observations.OBSERVATION_ENTRIES_CTE},
c AS (SELECT station_id, count(*) AS entries_est FROM typed_entries GROUP BY 1)
SELECT station_id, entries_est, entries_est / (SELECT sum(entries_est) FROM c) AS share_est
FROM c WHERE entries_est / (SELECT sum(entries_est) FROM c) >= 0.05
"""
