"""How dependable the feed is: station uptime, size of late corrections, poll freshness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.functions.jsondoc import last_wins_entries
from meteolake.functions.timecols import (
    day_index,
    from_hour_index,
    hour_index,
    hours_between,
    minutes_between,
    month_start,
    parse_observation_key,
)
from meteolake.plans import observations
from meteolake.plans.monitoring import LATE_AFTER_HOURS, poll_identity
from meteolake.sources import raw


def station_uptime(readings: DataFrame) -> DataFrame:
    """Share of clock hours with a reading per station and month of its active period, ranked.

    Only the (station_id, observation_ts) keys matter and they may repeat.
    Ranks are counted over a month's distinct uptimes, of which there are few,
    so no task orders all stations.
    """
    covered = readings.select("station_id", hour_index(F.col("observation_ts")).alias("h")).distinct()
    per_month = covered.groupBy("station_id", month_start(F.to_date(from_hour_index(F.col("h")))).alias("month")).agg(
        F.count(F.lit(1)).alias("hours_covered"), F.min("h").alias("first_h"), F.max("h").alias("last_h")
    )
    spans = per_month.groupBy("station_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.min("first_h").alias("first_h"), F.max("last_h").alias("last_h")
    )
    months = spans.select(
        "station_id", "first_h", "last_h", F.explode(F.sequence("first_month", "last_month", F.expr("interval 1 month"))).alias("month")
    )
    starts = day_index(F.col("month")) * 24
    ends = day_index(F.add_months("month", 1)) * 24
    active = F.least(F.col("last_h") + 1, ends) - F.greatest("first_h", starts)
    uptimes = (
        months.withColumn("hours_active", active.cast("long"))
        .drop("first_h", "last_h")
        .join(per_month.select("station_id", "month", "hours_covered"), ["station_id", "month"], "left")
        .withColumn("hours_covered", F.coalesce("hours_covered", F.lit(0).cast("long")))
        .withColumn("uptime", F.col("hours_covered") / F.col("hours_active"))
    )
    better = Window.partitionBy("month").orderBy(F.desc("uptime")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        uptimes.groupBy("month", "uptime")
        .agg(F.count(F.lit(1)).alias("stations"))
        .select("month", "uptime", (F.coalesce(F.sum("stations").over(better), F.lit(0)) + 1).cast("long").alias("uptime_rank"))
    )
    return uptimes.join(ranks, ["month", "uptime"]).select(
        "station_id", "month", "hours_active", "hours_covered", "uptime", "uptime_rank"
    )


def _direction_degrees(code: Column) -> Column:
    return F.when(code.between(1, 9), (code - 1) % 8 * 45)


def _change(measure: str) -> Column:
    """Size of a correction; for wind directions the smaller angle between them. NULL if either value is missing."""
    before, after = F.col(f"before.{measure}"), F.col(f"after.{measure}")
    if measure == "id_direcc_vento":
        turn = F.abs(_direction_degrees(after) - _direction_degrees(before))
        return F.when(turn > 180, 360 - turn).otherwise(turn).cast("double")
    missing = F.lit(schemas.SENTINEL)
    return F.abs(F.nullif(after, missing) - F.nullif(before, missing))


def correction_magnitude(entries: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per observation date and measure, how far corrections landed late moved the curated values.

    A key counts when its winning version landed more than ``late_after_hours``
    after the observation and an older version existed. It is compared with the
    version that was current at that limit or, without one, with the first
    landed. All versions come from one grouped aggregate over the entries.
    """
    version = F.struct("ingested_at", *schemas.MEASURES)
    in_time = hours_between(F.col("ingested_at"), F.col("observation_ts")) <= late_after_hours
    first = F.struct((-hours_between(F.col("ingested_at"), F.col("observation_ts"))).alias("earliness"), *schemas.MEASURES)
    keys = entries.groupBy("station_id", "observation_ts", "dt").agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.max(version).alias("after"),
        F.max(F.when(in_time, version)).alias("timely"),
        F.max(first).alias("first"),
    )
    late = hours_between(F.col("after.ingested_at"), F.col("observation_ts")) > late_after_hours
    values = lambda name: F.struct(*[F.col(f"{name}.{m}").alias(m) for m in schemas.MEASURES])
    corrected = keys.where(late & (F.col("first_ingested_at") < F.col("after.ingested_at"))).select(
        "dt", "after", F.when(F.col("timely").isNotNull(), values("timely")).otherwise(values("first")).alias("before")
    )
    changes = F.array(*[F.struct(F.lit(m).alias("measure"), _change(m).alias("change")) for m in schemas.MEASURES])
    return (
        corrected.select("dt", F.inline(changes))
        .where(F.col("change").isNotNull())
        .groupBy("dt", "measure")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("change") > 0).alias("changed"),
            F.avg("change").alias("change_avg"),
            F.max("change").alias("change_max"),
        )
    )


def feed_freshness(polls: DataFrame) -> DataFrame:
    """Per ingest hour, polls landed and the delay from their newest observation to their arrival.

    Hours without a poll are included. A poll's newest time is found inside its
    row, so no entry row is made; a poll landed twice counts once.
    """
    polls = raw.spread_documents(polls.select("ingested_at", "payload"))
    times = last_wins_entries(observations.reading_texts(F.col("payload")))
    reported = F.filter(times, lambda t: F.exists(last_wins_entries(t["value"]), lambda s: s["value"].isNotNull()))
    newest = F.array_max(F.transform(reported, lambda t: parse_observation_key(t["key"])))
    distinct = polls.select("ingested_at", *poll_identity(F.col("payload")), newest.alias("newest")).distinct()
    delay = minutes_between(F.col("ingested_at"), F.col("newest"))
    per_hour = distinct.groupBy(hour_index(F.col("ingested_at")).alias("h")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.max("newest").alias("newest_ts"),
        F.min(delay).alias("delay_min"),
        F.max(delay).alias("delay_max"),
    )
    hours = per_hour.agg(F.min("h").alias("a"), F.max("h").alias("b")).select(F.explode(F.sequence("a", "b")).alias("h"))
    return hours.join(per_hour, "h", "left").select(
        from_hour_index(F.col("h")).alias("ingest_hour"),
        F.coalesce("polls", F.lit(0).cast("long")).alias("polls"),
        "newest_ts",
        "delay_min",
        "delay_max",
    )


# Jobs over a data folder holding the raw logs.


def station_uptime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_uptime(observations.flatten_observations(raw.observation_polls(spark, data_dir)))


def correction_magnitude_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return correction_magnitude(observations.flatten_observations(raw.observation_polls(spark, data_dir)))


def feed_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_freshness(raw.observation_polls(spark, data_dir))


# Equivalent SQL (DuckDB dialect) over the raw tables registered under their names.

STATION_UPTIME_SQL = f"""
WITH {observations.OBSERVATION_ENTRIES_CTE}, {observations.CURATED_OBSERVATIONS_CTE},
covered AS (SELECT DISTINCT station_id, date_trunc('hour', observation_ts) AS h FROM curated),
active AS (SELECT station_id, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM covered GROUP BY station_id),
monthly AS (
  SELECT a.station_id, CAST(date_trunc('month', a.h) AS DATE) AS month, count(*) AS hours_active, count(c.h) AS hours_covered
  FROM active a LEFT JOIN covered c ON a.station_id = c.station_id AND a.h = c.h GROUP BY 1, 2
)
SELECT *, hours_covered / hours_active AS uptime,
       rank() OVER (PARTITION BY month ORDER BY hours_covered / hours_active DESC) AS uptime_rank
FROM monthly
"""

_TIES = ", ".join(f"{m} DESC NULLS LAST" for m in schemas.MEASURES)
_CHANGES = " UNION ALL ".join(
    f"SELECT dt, '{m}' AS measure, abs(nullif(a.{m}, -99) - nullif(b.{m}, -99)) AS change FROM both_versions"
    for m in schemas.MEASURES
    if m != "id_direcc_vento"
)

CORRECTION_MAGNITUDE_SQL = f"""
WITH {observations.OBSERVATION_ENTRIES_CTE},
versions AS (
  SELECT *, ingested_at <= observation_ts + INTERVAL 48 HOUR AS timely,
         min(ingested_at) OVER (PARTITION BY station_id, observation_ts) AS first_at
  FROM typed_entries WHERE NOT null_reading
),
newest AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY station_id, observation_ts ORDER BY ingested_at DESC, {_TIES}) = 1
),
older AS (
  SELECT * FROM versions WHERE timely OR ingested_at = first_at
  QUALIFY row_number() OVER (PARTITION BY station_id, observation_ts ORDER BY ingested_at DESC, {_TIES}) = 1
),
both_versions AS (
  SELECT CAST(n.observation_ts AS DATE) AS dt, n AS a, o AS b
  FROM newest n JOIN older o ON n.station_id = o.station_id AND n.observation_ts = o.observation_ts
  WHERE NOT n.timely AND n.first_at < n.ingested_at
),
turns AS (
  SELECT dt, abs((a.id_direcc_vento - 1) % 8 - (b.id_direcc_vento - 1) % 8) * 45.0 AS turn FROM both_versions
  WHERE a.id_direcc_vento BETWEEN 1 AND 9 AND b.id_direcc_vento BETWEEN 1 AND 9
),
changes AS ({_CHANGES} UNION ALL SELECT dt, 'id_direcc_vento', least(turn, 360 - turn) FROM turns)
SELECT dt, measure, count(*) AS readings, count(*) FILTER (change > 0) AS changed,
       avg(change) AS change_avg, CAST(max(change) AS DOUBLE) AS change_max
FROM changes WHERE change IS NOT NULL GROUP BY dt, measure
"""

FEED_FRESHNESS_SQL = """
WITH polls AS (SELECT DISTINCT ingested_at, payload FROM observation_polls),
newest AS (
  SELECT p.ingested_at, p.payload, max(CAST(replace(t.key, 'T', ' ') AS TIMESTAMP)) AS newest
  FROM polls p, json_each(p.payload) t, json_each(t.value) s WHERE s.type <> 'NULL' GROUP BY 1, 2
),
delays AS (
  SELECT date_trunc('hour', p.ingested_at) AS h, n.newest, (epoch_us(p.ingested_at) - epoch_us(n.newest)) / 60000000.0 AS delay
  FROM polls p LEFT JOIN newest n ON p.ingested_at = n.ingested_at AND p.payload = n.payload
),
hours AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS ingest_hour FROM delays)
SELECT ingest_hour, count(d.h) AS polls, max(newest) AS newest_ts, min(delay) AS delay_min, max(delay) AS delay_max
FROM hours LEFT JOIN delays d ON d.h = ingest_hour GROUP BY ingest_hour
"""
