"""Climate analytics over the hourly and daily facts.

Aggregations use grouped aggregates, which Spark combines partially before
each shuffle, so a station that sends many more readings than the others is
reduced inside the map tasks. Per-station ordered work at hourly grain (rain
events, trailing sums, interpolation) is bucketed by time or expressed as
bounded equi-joins, so no task ever holds one station's whole history.
Windows over a station's daily rows hold one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.functions.timecols import (
    day_index,
    epoch_micros,
    from_day_index,
    from_hour_index,
    hour_index,
    month_start,
    truncate_to_hour,
)
from meteolake.operators.runs import consecutive_runs
from meteolake.plans import delivery

# Base temperature of heating and cooling degree days.
DEGREE_DAY_BASE = 18.0
WARM_SPELL_THRESHOLD = 20.0
WARM_SPELL_MIN_DAYS = 3
MAX_INTERPOLATION_SPAN_HOURS = 4
HOT_STATIONS_PER_DAY = 3


def station_day_partials(hourly: DataFrame) -> DataFrame:
    """Per (dt, station_id): hourly rows, temperature sum, count and extremes, rain total."""
    return hourly.groupBy("dt", "station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("temperatura").alias("temp_sum"),
        F.count("temperatura").alias("temp_n"),
        F.min("temperatura").alias("temp_min"),
        F.max("temperatura").alias("temp_max"),
        F.sum("prec_acumulada").alias("prec_sum"),
    )


def station_month_summary(hourly: DataFrame) -> DataFrame:
    """Monthly climate per station from hourly values; rain days from daily totals."""
    days = station_day_partials(hourly)
    return (
        days.groupBy("station_id", month_start(F.col("dt")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            (F.sum("temp_sum") / F.sum("temp_n")).alias("temp_avg"),
            F.min("temp_min").alias("temp_min"),
            F.max("temp_max").alias("temp_max"),
            F.sum("prec_sum").alias("prec_sum"),
            F.count_if(F.col("prec_sum") > 0).alias("rain_days"),
        )
        .select("station_id", "month", "days", "temp_avg", "temp_min", "temp_max", "prec_sum", "rain_days")
    )


def network_daily_summary(hourly: DataFrame) -> DataFrame:
    """One row per day for the whole network, with the wettest station (ties to the smaller id)."""
    days = station_day_partials(hourly)
    wettest = F.max(F.when(F.col("prec_sum") > 0, F.struct("prec_sum", (-F.col("station_id")).alias("neg_id"))))
    return days.groupBy("dt").agg(
        F.count(F.lit(1)).alias("stations"),
        (F.sum("temp_sum") / F.sum("temp_n")).alias("temp_avg"),
        F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"),
        F.sum("prec_sum").alias("prec_total"),
        (-wettest["neg_id"]).alias("wettest_station"),
    )


def wind_rose(enriched: DataFrame) -> DataFrame:
    """Per station and compass label: labelled hours, mean speed and share of the station's hours."""
    per_label = (
        enriched.where(F.col("wind_dir_label").isNotNull())
        .groupBy("station_id", "wind_dir_label")
        .agg(F.count(F.lit(1)).alias("hours"), F.avg("intensidade_vento").alias("speed_avg"))
    )
    station_total = F.sum("hours").over(Window.partitionBy("station_id"))
    return per_label.withColumn("share", F.col("hours") / station_total)


def diurnal_profile(hourly: DataFrame) -> DataFrame:
    """Mean temperature, humidity and radiation per station and hour of day."""
    return hourly.groupBy("station_id", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("temperatura").alias("temp_avg"),
        F.avg("humidade").alias("hum_avg"),
        F.avg("radiacao").alias("radiation_avg"),
    )


def hottest_stations_per_day(daily: DataFrame, dim: DataFrame) -> DataFrame:
    """The three highest daily maxima of each day (ties to the smaller id), with names.

    A rank filter on a literal lets Spark cut each day to three rows before
    the shuffle.
    """
    by_day = Window.partitionBy("dt").orderBy(F.col("temp_max").desc(), F.col("station_id").asc())
    top = (
        daily.where(F.col("temp_max").isNotNull())
        .select("dt", "station_id", "temp_max", F.row_number().over(by_day).alias("rank"))
        .where(F.col("rank") <= HOT_STATIONS_PER_DAY)
    )
    names = dim.select(F.col("station_id").cast("long").alias("station_id"), "station_name")
    return top.join(names, "station_id", "left").select("dt", "rank", "station_id", "temp_max", "station_name")


def temperature_records(hourly: DataFrame) -> DataFrame:
    """Record high and low per station, each with the earliest time it was observed."""
    valued = hourly.where(F.col("temperatura").isNotNull())
    micros = epoch_micros(F.col("ts_hour"))
    best = valued.groupBy("station_id").agg(
        F.max(F.struct(F.col("temperatura").alias("t"), (-micros).alias("neg_ts"), F.col("ts_hour").alias("ts"))).alias(
            "hi"
        ),
        F.min(F.struct(F.col("temperatura").alias("t"), micros.alias("ts_us"), F.col("ts_hour").alias("ts"))).alias(
            "lo"
        ),
    )
    return best.select(
        "station_id",
        F.col("hi.t").alias("record_high"),
        F.col("hi.ts").alias("record_high_ts"),
        F.col("lo.t").alias("record_low"),
        F.col("lo.ts").alias("record_low_ts"),
    )


def rolling_24h_precip(hourly: DataFrame) -> DataFrame:
    """Trailing (ts - 24 h, ts] precipitation total at every hourly row.

    Each row is ranked within its own day plus the previous day copied in as
    context, so the time-range window never spans more than two days of one
    station.
    """
    day = F.to_date("ts_hour")
    base = hourly.select("station_id", "ts_hour", "prec_acumulada")
    own = base.withColumn("_bucket", day).withColumn("_target", F.lit(True))
    context = base.withColumn("_bucket", F.date_add(day, 1)).withColumn("_target", F.lit(False))
    window = (
        Window.partitionBy("station_id", "_bucket")
        .orderBy(epoch_micros(F.col("ts_hour")))
        .rangeBetween(-(24 * 3_600_000_000 - 1), 0)
    )
    return (
        own.unionByName(context)
        .withColumn("prec_24h", F.sum("prec_acumulada").over(window))
        .where("_target")
        .select("station_id", "ts_hour", "prec_24h")
    )


def day_over_day_change(daily: DataFrame) -> DataFrame:
    """Daily mean temperature against the station's previous day that has one."""
    valued = daily.where(F.col("temp_avg").isNotNull()).select("station_id", "dt", "temp_avg")
    by_station = Window.partitionBy("station_id").orderBy("dt")
    return (
        valued.withColumn("prev_dt", F.lag("dt").over(by_station))
        .withColumn("temp_avg_change", F.col("temp_avg") - F.lag("temp_avg").over(by_station))
        .select("station_id", "dt", "temp_avg", "prev_dt", "temp_avg_change")
    )


def temperature_anomaly(daily: DataFrame) -> DataFrame:
    """Daily mean temperature against the unweighted mean of the station's daily means."""
    valued = daily.where(F.col("temp_avg").isNotNull()).select("station_id", "dt", "temp_avg")
    means = valued.groupBy("station_id").agg(F.avg("temp_avg").alias("station_mean"))
    return valued.join(means, "station_id").select(
        "station_id", "dt", "temp_avg", "station_mean", (F.col("temp_avg") - F.col("station_mean")).alias("anomaly")
    )


def degree_days(daily: DataFrame, base: float = DEGREE_DAY_BASE) -> DataFrame:
    """Heating and cooling degree days per station and month from daily means."""
    t = F.col("temp_avg")
    return (
        daily.where(t.isNotNull())
        .groupBy("station_id", month_start(F.col("dt")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum(F.greatest(F.lit(0.0), F.lit(base) - t)).alias("hdd"),
            F.sum(F.greatest(F.lit(0.0), t - F.lit(base))).alias("cdd"),
        )
    )


def on_the_hour(hourly: DataFrame) -> DataFrame:
    return hourly.where(F.col("ts_hour") == truncate_to_hour(F.col("ts_hour")))


def precip_events(hourly: DataFrame) -> DataFrame:
    """Maximal runs of consecutive wet clock hours per station."""
    wet = on_the_hour(hourly).where(F.col("prec_acumulada") > 0)
    runs = consecutive_runs(
        wet.select("station_id", hour_index(F.col("ts_hour")).alias("h"), "prec_acumulada"),
        keys=["station_id"],
        position="h",
        sums=["prec_acumulada"],
    )
    return runs.select(
        "station_id",
        from_hour_index(F.col("run_start")).alias("event_start"),
        from_hour_index(F.col("run_end")).alias("event_end"),
        F.col("length").alias("hours"),
        F.col("sum_prec_acumulada").alias("prec_total"),
    )


def warm_spells(
    daily: DataFrame, threshold: float = WARM_SPELL_THRESHOLD, min_days: int = WARM_SPELL_MIN_DAYS
) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days whose maximum reaches ``threshold``."""
    warm = daily.where(F.col("temp_max") >= threshold)
    runs = consecutive_runs(
        warm.select("station_id", day_index(F.col("dt")).alias("d"), "temp_max"),
        keys=["station_id"],
        position="d",
        maxes=["temp_max"],
        bucket_width=64,
    )
    return runs.where(F.col("length") >= min_days).select(
        "station_id",
        from_day_index(F.col("run_start")).alias("start_dt"),
        from_day_index(F.col("run_end")).alias("end_dt"),
        F.col("length").alias("days"),
        F.col("max_temp_max").alias("peak"),
    )


def gap_interpolation(hourly: DataFrame, max_span: int = MAX_INTERPOLATION_SPAN_HOURS) -> DataFrame:
    """Linear interpolation of temperature over holes of at most ``max_span`` hours.

    The next known hour after each known hour is found by equi-joins on the
    station and the hour index shifted by 1 to ``max_span``; longer holes are
    never filled, so no unbounded look-ahead is needed.
    """
    known = on_the_hour(hourly).where(F.col("temperatura").isNotNull()).select(
        "station_id", hour_index(F.col("ts_hour")).alias("h"), F.col("temperatura").alias("v")
    )
    ahead = known.select(
        "station_id", "h", "v", F.explode(F.sequence(F.lit(1), F.lit(max_span))).alias("step")
    ).withColumn("probe", F.col("h") + F.col("step"))
    later = known.select("station_id", F.col("h").alias("probe"), F.col("v").alias("v1"))
    nxt = (
        ahead.join(later, ["station_id", "probe"])
        .groupBy("station_id", "h", "v")
        .agg(F.min(F.struct("probe", "v1")).alias("n"))
        .select("station_id", F.col("h").alias("h0"), F.col("v").alias("v0"), F.col("n.probe").alias("h1"), F.col("n.v1").alias("v1"))
        .where(F.col("h1") - F.col("h0") >= 2)
    )
    filled = nxt.select(
        "station_id", "h0", "v0", "h1", "v1", F.explode(F.sequence(F.col("h0") + 1, F.col("h1") - 1)).alias("h")
    )
    value = F.col("v0") + (F.col("v1") - F.col("v0")) * (F.col("h") - F.col("h0")) / (F.col("h1") - F.col("h0"))
    return filled.select("station_id", from_hour_index(F.col("h")).alias("ts_hour"), value.alias("temperatura"))


GRID_STEP_DEGREES = 0.5


def grid_daily_means(enriched: DataFrame, daily: DataFrame, dim: DataFrame, step: float = GRID_STEP_DEGREES) -> DataFrame:
    """Daily stations, mean hourly temperature and mean station rain per half-degree cell."""

    def cell(df: DataFrame) -> DataFrame:
        return df.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).withColumns(
            {
                "cell_lon": F.lit(step) * F.floor(F.col("longitude") / F.lit(step)),
                "cell_lat": F.lit(step) * F.floor(F.col("latitude") / F.lit(step)),
            }
        )

    temps = (
        cell(enriched)
        .groupBy("dt", "cell_lon", "cell_lat")
        .agg(F.avg("temperatura").alias("temp_avg"))
    )
    positions = cell(dim.select(F.col("station_id").cast("long").alias("station_id"), "longitude", "latitude"))
    stations = (
        daily.join(positions, "station_id")
        .groupBy("dt", "cell_lon", "cell_lat")
        .agg(F.count_distinct("station_id").alias("stations"), F.avg("prec_sum").alias("prec_avg"))
    )
    return stations.join(temps, ["dt", "cell_lon", "cell_lat"], "full").select(
        "dt", "cell_lon", "cell_lat", F.coalesce("stations", F.lit(0)).cast("long").alias("stations"), "temp_avg", "prec_avg"
    )


# Jobs over a data folder holding the raw logs.


def station_month_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_month_summary(delivery.hourly_from(spark, data_dir))


def network_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_daily_summary(delivery.hourly_from(spark, data_dir))


def wind_rose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind_rose(delivery.enriched_from(spark, data_dir))


def diurnal_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diurnal_profile(delivery.hourly_from(spark, data_dir))


def hottest_stations_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hottest_stations_per_day(delivery.daily_from(spark, data_dir), delivery.dim_from(spark, data_dir))


def temperature_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_records(delivery.hourly_from(spark, data_dir))


def rolling_24h_precip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_24h_precip(delivery.hourly_from(spark, data_dir))


def day_over_day_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_over_day_change(delivery.daily_from(spark, data_dir))


def temperature_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_anomaly(delivery.daily_from(spark, data_dir))


def degree_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return degree_days(delivery.daily_from(spark, data_dir))


def precip_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return precip_events(delivery.hourly_from(spark, data_dir))


def warm_spells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warm_spells(delivery.daily_from(spark, data_dir))


def gap_interpolation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_interpolation(delivery.hourly_from(spark, data_dir))


def grid_daily_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = delivery.hourly_from(spark, data_dir)
    dim = delivery.dim_from(spark, data_dir)
    return grid_daily_means(
        delivery.fact_observation_enriched(hourly, dim), delivery.fact_station_daily(hourly), dim
    )


# Equivalent SQL (DuckDB dialect) over the raw tables registered under their
# names, built on the delivery statements; the tests compare each query with it.

_ON_THE_HOUR = "date_trunc('hour', ts_hour) = ts_hour"
_HOUR_IDX = "CAST(epoch(ts_hour) / 3600 AS BIGINT)"

STATION_MONTH_SUMMARY_SQL = f"""
WITH {delivery.HOURLY_CTE},
m AS (SELECT station_id, CAST(date_trunc('month', dt) AS DATE) AS month, avg(temperatura) AS temp_avg,
             min(temperatura) AS temp_min, max(temperatura) AS temp_max, sum(prec_acumulada) AS prec_sum
      FROM hourly GROUP BY 1, 2),
d AS (SELECT station_id, CAST(date_trunc('month', dt) AS DATE) AS month, count(*) AS days,
             count(*) FILTER (WHERE prec_sum > 0) AS rain_days
      FROM daily GROUP BY 1, 2)
SELECT m.station_id, m.month, d.days, m.temp_avg, m.temp_min, m.temp_max, m.prec_sum, d.rain_days
FROM m JOIN d USING (station_id, month)
"""

NETWORK_DAILY_SUMMARY_SQL = f"""
WITH {delivery.HOURLY_CTE}
SELECT h.dt, count(DISTINCT h.station_id) AS stations, avg(h.temperatura) AS temp_avg,
  min(h.temperatura) AS temp_min, max(h.temperatura) AS temp_max,
  (SELECT sum(d.prec_sum) FROM daily d WHERE d.dt = h.dt) AS prec_total,
  (SELECT d.station_id FROM daily d WHERE d.dt = h.dt AND d.prec_sum > 0
   ORDER BY d.prec_sum DESC, d.station_id LIMIT 1) AS wettest_station
FROM hourly h GROUP BY h.dt
"""

WIND_ROSE_SQL = f"""
WITH {delivery.ENRICHED_CTE}
SELECT station_id, wind_dir_label, count(*) AS hours, avg(intensidade_vento) AS speed_avg,
       count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share
FROM enriched WHERE wind_dir_label IS NOT NULL GROUP BY 1, 2
"""

DIURNAL_PROFILE_SQL = f"""
WITH {delivery.HOURLY_CTE}
SELECT station_id, hour, count(*) AS rows, avg(temperatura) AS temp_avg, avg(humidade) AS hum_avg,
       avg(radiacao) AS radiation_avg
FROM hourly GROUP BY 1, 2
"""

HOTTEST_STATIONS_PER_DAY_SQL = f"""
WITH {delivery.ENRICHED_CTE},
ranked AS (
  SELECT dt, CAST(row_number() OVER (PARTITION BY dt ORDER BY temp_max DESC, station_id) AS INTEGER) AS rank,
         station_id, temp_max
  FROM daily WHERE temp_max IS NOT NULL
)
SELECT r.dt, r.rank, r.station_id, r.temp_max, s.station_name
FROM ranked r LEFT JOIN dim_station s ON r.station_id = s.station_id
WHERE r.rank <= 3
"""

TEMPERATURE_RECORDS_SQL = f"""
WITH {delivery.HOURLY_CTE},
v AS (SELECT *, max(temperatura) OVER (PARTITION BY station_id) AS mx,
             min(temperatura) OVER (PARTITION BY station_id) AS mn
      FROM hourly WHERE temperatura IS NOT NULL)
SELECT station_id, max(temperatura) AS record_high, min(ts_hour) FILTER (WHERE temperatura = mx) AS record_high_ts,
       min(temperatura) AS record_low, min(ts_hour) FILTER (WHERE temperatura = mn) AS record_low_ts
FROM v GROUP BY station_id
"""

ROLLING_24H_PRECIP_SQL = f"""
WITH {delivery.HOURLY_CTE}
SELECT h.station_id, h.ts_hour,
  (SELECT sum(o.prec_acumulada) FROM hourly o
   WHERE o.station_id = h.station_id AND o.ts_hour > h.ts_hour - INTERVAL 24 HOUR AND o.ts_hour <= h.ts_hour) AS prec_24h
FROM hourly h
"""

DAY_OVER_DAY_CHANGE_SQL = f"""
WITH {delivery.HOURLY_CTE}
SELECT station_id, dt, temp_avg, lag(dt) OVER w AS prev_dt, temp_avg - lag(temp_avg) OVER w AS temp_avg_change
FROM daily WHERE temp_avg IS NOT NULL
WINDOW w AS (PARTITION BY station_id ORDER BY dt)
"""

TEMPERATURE_ANOMALY_SQL = f"""
WITH {delivery.HOURLY_CTE}
SELECT station_id, dt, temp_avg, avg(temp_avg) OVER (PARTITION BY station_id) AS station_mean,
       temp_avg - avg(temp_avg) OVER (PARTITION BY station_id) AS anomaly
FROM daily WHERE temp_avg IS NOT NULL
"""

DEGREE_DAYS_SQL = f"""
WITH {delivery.HOURLY_CTE}
SELECT station_id, CAST(date_trunc('month', dt) AS DATE) AS month, count(*) AS days,
       sum(greatest(0.0, 18.0 - temp_avg)) AS hdd, sum(greatest(0.0, temp_avg - 18.0)) AS cdd
FROM daily WHERE temp_avg IS NOT NULL GROUP BY 1, 2
"""

PRECIP_EVENTS_SQL = f"""
WITH {delivery.HOURLY_CTE},
wet AS (SELECT station_id, {_HOUR_IDX} AS h, prec_acumulada FROM hourly
        WHERE prec_acumulada > 0 AND {_ON_THE_HOUR}),
g AS (SELECT *, h - row_number() OVER (PARTITION BY station_id ORDER BY h) AS grp FROM wet)
SELECT station_id, make_timestamp(min(h) * 3600000000) AS event_start,
       make_timestamp(max(h) * 3600000000) AS event_end, count(*) AS hours, sum(prec_acumulada) AS prec_total
FROM g GROUP BY station_id, grp
"""

WARM_SPELLS_SQL = f"""
WITH {delivery.HOURLY_CTE},
warm AS (SELECT station_id, dt, temp_max FROM daily WHERE temp_max >= 20.0),
g AS (SELECT *, dt - CAST(row_number() OVER (PARTITION BY station_id ORDER BY dt) AS INTEGER) AS grp FROM warm)
SELECT station_id, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS days, max(temp_max) AS peak
FROM g GROUP BY station_id, grp HAVING count(*) >= 3
"""

GAP_INTERPOLATION_SQL = f"""
WITH {delivery.HOURLY_CTE},
k AS (SELECT station_id, {_HOUR_IDX} AS h, temperatura AS v FROM hourly
      WHERE temperatura IS NOT NULL AND {_ON_THE_HOUR}),
p AS (SELECT station_id, h AS h0, v AS v0, lead(h) OVER w AS h1, lead(v) OVER w AS v1
      FROM k WINDOW w AS (PARTITION BY station_id ORDER BY h)),
f AS (SELECT station_id, h0, v0, h1, v1, unnest(range(h0 + 1, h1)) AS h FROM p WHERE h1 - h0 BETWEEN 2 AND 4)
SELECT station_id, make_timestamp(h * 3600000000) AS ts_hour, v0 + (v1 - v0) * (h - h0) / (h1 - h0) AS temperatura
FROM f
"""

GRID_DAILY_MEANS_SQL = f"""
WITH {delivery.ENRICHED_CTE},
cells AS (SELECT station_id, 0.5 * floor(longitude / 0.5) AS cell_lon, 0.5 * floor(latitude / 0.5) AS cell_lat
          FROM dim_station WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
t AS (SELECT e.dt, c.cell_lon, c.cell_lat, avg(e.temperatura) AS temp_avg
      FROM enriched e JOIN cells c ON e.station_id = c.station_id GROUP BY 1, 2, 3),
s AS (SELECT d.dt, c.cell_lon, c.cell_lat, count(DISTINCT d.station_id) AS stations, avg(d.prec_sum) AS prec_avg
      FROM daily d JOIN cells c ON d.station_id = c.station_id GROUP BY 1, 2, 3)
SELECT s.dt, s.cell_lon, s.cell_lat, s.stations, t.temp_avg, s.prec_avg
FROM s JOIN t USING (dt, cell_lon, cell_lat)
"""
