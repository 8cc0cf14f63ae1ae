"""Work on each station's series: typical cycles, breaks, similar days and the travel of weather.

Readings are reduced inside Spark before any Python code sees them: to sums per
station for the fit, to one value a day for breaks, and to one array a day for
comparisons, so no task holds a station's hourly history.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.functions.timecols import day_index, epoch_micros, from_day_index, hour_index
from meteolake.plans import climate, delivery, station_geo

CYCLE_HOURS = (24.0, 12.0, 365.25 * 24)
MIN_CYCLE_DATES = 14
BREAK_STATISTIC = 10.0
MAX_LAG_HOURS = 12
MIN_COMMON_HOURS = 24
SIMILAR_DAYS = 5
MAX_SHIFT_HOURS = 3


# Typical cycles


def _cycle_terms(ts: Column) -> list[Column]:
    """A constant, and a sine and cosine of time for every cycle."""
    hours = epoch_micros(ts) / F.lit(3_600_000_000.0)
    angles = [F.pmod(hours, F.lit(period)) * F.lit(2 * math.pi / period) for period in CYCLE_HOURS]
    return [F.lit(1.0), *[wave(angle) for angle in angles for wave in (F.sin, F.cos)]]


def _solve_cycles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least-squares coefficients from each station's sums of products."""
    terms = 1 + 2 * len(CYCLE_HOURS)
    upper = np.triu_indices(terms)
    for batch in batches:
        solved = []
        for sums in batch["sums"]:
            products = np.zeros((terms, terms))
            products[upper] = sums[terms:]
            products = products + np.triu(products, 1).T
            # Terms that the readings can't tell apart, as with one reading a day, share the effect.
            solved.append(np.linalg.lstsq(products, np.asarray(sums[:terms]), rcond=1e-11)[0])
        yield pd.DataFrame({"station_id": batch["station_id"], "fit": solved})


def temperature_departures(hourly: DataFrame, min_dates: int = MIN_CYCLE_DATES) -> DataFrame:
    """Each temperature with the one typical of its hour and season at the station, and the departure from it.

    The typical temperature is a least-squares fit of daily, half-daily and
    yearly waves. Its sums of products are added up per date, then per station,
    and only these reach the solver. Stations with readings on fewer than
    ``min_dates`` dates are left out.
    """
    valued = hourly.where(F.col("temperatura").isNotNull())
    waves = _cycle_terms(F.col("ts_hour"))
    products = [w * F.col("temperatura") for w in waves] + [a * b for i, a in enumerate(waves) for b in waves[i:]]
    names = [f"s{i}" for i in range(len(products))]
    dates = valued.select("station_id", "dt", *[p.alias(n) for p, n in zip(products, names)]).groupBy("station_id", "dt").agg(*[F.sum(n).alias(n) for n in names])
    sums = dates.groupBy("station_id").agg(F.count(F.lit(1)).alias("dates"), F.array(*[F.sum(n) for n in names]).alias("sums"))
    fits = sums.where(F.col("dates") >= min_dates).select("station_id", "sums").mapInPandas(_solve_cycles, "station_id long, fit array<double>")
    typical = sum((F.col("fit")[i] * wave for i, wave in enumerate(waves)), F.lit(0.0))
    return (
        valued.join(fits, "station_id")
        .select("station_id", "ts_hour", "temperatura", typical.alias("typical"))
        .withColumn("departure", F.col("temperatura") - F.col("typical"))
    )


# Breaks


def find_breaks(values: np.ndarray, threshold: float = BREAK_STATISTIC) -> list[tuple[int, float, float]]:
    """(position, statistic, shift) of every break: the mean before ``position`` differs from that after it.

    A segment breaks where the statistic is greatest, if it reaches the
    threshold, and both parts are searched again.
    """
    breaks, segments = [], [(0, len(values))]
    while segments:
        start, end = segments.pop()
        n = end - start
        if n < 2:
            continue
        centred = values[start:end] - values[start:end].mean()
        variance = centred @ centred / (n - 1)
        if variance <= 1e-18:  # constant but for rounding
            continue
        k = np.arange(1, n)
        before = np.cumsum(centred)[:-1]
        statistic = before**2 * n / (k * (n - k)) / variance
        best = int(np.argmax(statistic >= statistic.max() * (1 - 1e-12)))
        if statistic[best] >= threshold:
            cut = start + best + 1
            breaks.append((cut, float(statistic[best]), float(values[cut:end].mean() - values[start:cut].mean())))
            segments += [(start, cut), (cut, end)]
    return sorted(breaks)


def _station_breaks(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("dt", ignore_index=True)
    found = find_breaks(days["difference"].to_numpy())
    rows = [(days["station_id"][0], days["dt"][at], statistic, shift) for at, statistic, shift in found]
    return pd.DataFrame(rows, columns=["station_id", "break_dt", "statistic", "shift"])


def station_record_breaks(daily: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Days on which a station's temperature jumps against the mean of its neighbours.

    Comparing anomalies with the neighbours' removes the weather they share.
    A task gets one number per day of a station.
    """
    anomalies = climate.temperature_anomaly(daily).select("station_id", "dt", "anomaly")
    pairs = neighbours.select(F.col("station_id").cast("long"), F.col("neighbour_id").cast("long"))
    around = (
        pairs.join(anomalies.withColumnsRenamed({"station_id": "neighbour_id", "anomaly": "theirs"}), "neighbour_id")
        .groupBy("station_id", "dt")
        .agg(F.avg("theirs").alias("theirs"))
    )
    differences = anomalies.join(around, ["station_id", "dt"]).select("station_id", "dt", (F.col("anomaly") - F.col("theirs")).alias("difference"))
    return differences.groupBy("station_id").applyInPandas(_station_breaks, "station_id long, break_dt date, statistic double, shift double")


# Arrays of hours


def _hour_arrays(values: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
    """(station_id, day, hours): a station's values of a day, from ``before`` hours earlier to ``after`` hours later.

    ``values`` has station_id, hour index h and v. Hours without a value are NULL.
    """
    day = lambda h: F.floor(h / 24)
    placed = values.withColumn("day", F.explode(F.sequence(day(F.col("h") - after), day(F.col("h") + before))))
    slot = (F.col("h") - F.col("day") * 24 + before).cast("int")
    by_slot = placed.groupBy("station_id", "day").agg(F.map_from_entries(F.collect_list(F.struct(slot.alias("slot"), "v"))).alias("known"))
    slots = F.sequence(F.lit(0), F.lit(23 + before + after))
    return by_slot.select("station_id", "day", F.transform(slots, lambda s: F.try_element_at("known", s)).alias("hours"))


def _lag_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per pair and lag, the sums that a correlation needs, over the days of a batch."""
    for batch in batches:
        if batch.empty:
            continue
        own, other = (np.stack(batch[c].to_numpy()).astype(float) for c in ("hours", "other_hours"))
        for lag in range(-MAX_LAG_HOURS, MAX_LAG_HOURS + 1):
            shifted = other[:, MAX_LAG_HOURS + lag : MAX_LAG_HOURS + lag + 24]
            both = ~(np.isnan(own) | np.isnan(shifted))
            x, y = np.where(both, own, 0.0), np.where(both, shifted, 0.0)
            sums = {"n": both, "x": x, "y": y, "xx": x * x, "yy": y * y, "xy": x * y}
            rows = batch[["station_id", "neighbour_id"]].assign(lag=lag, **{name: s.sum(axis=1) for name, s in sums.items()})
            yield rows.groupby(["station_id", "neighbour_id", "lag"], as_index=False).sum()


def weather_travel_times(hourly: DataFrame, neighbours: DataFrame, min_hours: int = MIN_COMMON_HOURS) -> DataFrame:
    """Hours by which pressure changes reach each neighbour later (negative: earlier) than the station.

    It is the lag of at most ``MAX_LAG_HOURS`` at which hourly changes correlate
    best, if ``min_hours`` hours are common. Days are compared as arrays, so the
    readings aren't copied once per lag.
    """
    pressure = climate.on_the_hour(hourly).where(F.col("pressao").isNotNull()).select("station_id", hour_index(F.col("ts_hour")).alias("h"), "pressao")
    earlier = pressure.select("station_id", (F.col("h") + 1).alias("h"), F.col("pressao").alias("earlier"))
    changes = pressure.join(earlier, ["station_id", "h"]).select("station_id", "h", (F.col("pressao") - F.col("earlier")).alias("v")).checkpoint()

    pairs = neighbours.select(F.col("station_id").cast("long"), F.col("neighbour_id").cast("long"))
    others = _hour_arrays(changes, MAX_LAG_HOURS, MAX_LAG_HOURS).withColumnsRenamed({"station_id": "neighbour_id", "hours": "other_hours"})
    compared = _hour_arrays(changes).join(pairs, "station_id").join(others, ["neighbour_id", "day"])
    names = ["n", "x", "y", "xx", "yy", "xy"]
    columns = compared.select("station_id", "neighbour_id", "hours", "other_hours")
    partial = columns.mapInPandas(_lag_sums, "station_id long, neighbour_id long, lag int, n long, " + ", ".join(f"{c} double" for c in names[1:]))
    sums = partial.groupBy("station_id", "neighbour_id", "lag").agg(*[F.sum(c).alias(c) for c in names]).where(F.col("n") >= min_hours)

    spread = lambda c: F.col("n") * F.col(c * 2) - F.col(c) * F.col(c)
    varies = lambda c: spread(c) > 1e-9 * F.col("n") * F.col(c * 2)  # more than rounding
    r = (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / F.sqrt(spread("x") * spread("y"))
    correlated = sums.where(varies("x") & varies("y")).withColumn("r", r)
    order = F.struct(F.round("r", 12), -F.abs("lag"), F.col("lag"))
    best = correlated.groupBy("station_id", "neighbour_id").agg(F.max_by(F.struct("lag", "r", "n"), order).alias("b"))
    return best.select("station_id", "neighbour_id", F.col("b.lag").alias("lag_hours"), F.col("b.r").alias("correlation"), F.col("b.n").alias("hours"))


def warped_distances(days: np.ndarray, others: np.ndarray, max_shift: int = MAX_SHIFT_HOURS) -> np.ndarray:
    """Least total difference of each row pair over alignments that shift no hour by more than ``max_shift``."""
    hours = days.shape[1]
    least = {}
    for i in range(hours):
        for j in range(max(0, i - max_shift), min(hours, i + max_shift + 1)):
            reached = [least[step] for step in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if step in least]
            least[i, j] = np.abs(days[:, i] - others[:, j]) + (np.minimum.reduce(reached) if reached else 0.0)
    return least[hours - 1, hours - 1]


def _compare_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if not batch.empty:
            distances = warped_distances(np.stack(batch["last_hours"].to_numpy()), np.stack(batch["hours"].to_numpy()))
            yield batch[["station_id", "last_day", "day"]].assign(distance=distances)


def similar_past_days(hourly: DataFrame, daily: DataFrame, count: int = SIMILAR_DAYS) -> DataFrame:
    """For each station's last complete day, the ``count`` earlier ones with the most similar temperatures.

    Days are compared by time warping, so a front that passed an hour later
    still matches. Short gaps are interpolated first; of equally similar days
    the later one comes first.
    """
    known = climate.on_the_hour(hourly).where(F.col("temperatura").isNotNull()).select("station_id", "ts_hour", "temperatura")
    filled = known.unionByName(climate.gap_interpolation(hourly))
    arrays = _hour_arrays(filled.select("station_id", hour_index(F.col("ts_hour")).alias("h"), F.col("temperatura").alias("v")))
    complete = arrays.where(~F.exists("hours", lambda v: v.isNull())).checkpoint()
    last = complete.groupBy("station_id").agg(F.max("day").alias("last_day"), F.max_by("hours", "day").alias("last_hours"))
    pairs = complete.join(last, "station_id").where(F.col("day") < F.col("last_day"))
    distances = pairs.select("station_id", "last_day", "last_hours", "day", "hours").mapInPandas(_compare_days, "station_id long, last_day long, day long, distance double")
    by_similarity = Window.partitionBy("station_id").orderBy("distance", F.desc("day"))
    nearest = distances.withColumn("distance", F.round("distance", 6)).withColumn("rank", F.row_number().over(by_similarity)).where(F.col("rank") <= count)
    following = daily.select("station_id", (day_index(F.col("dt")) - 1).cast("long").alias("day"), F.col("temp_avg").alias("next_temp_avg"))
    return nearest.join(following, ["station_id", "day"], "left").select(
        "station_id", "rank", from_day_index(F.col("last_day")).alias("dt"), from_day_index(F.col("day")).alias("similar_dt"), "distance", "next_temp_avg"
    )


# Jobs over a data folder, which holds the raw logs or is a warehouse with stored tables.


def temperature_departures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_departures(delivery.hourly_from(spark, data_dir).checkpoint())


def station_record_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = delivery.daily_from(spark, data_dir).checkpoint()
    return station_record_breaks(daily, station_geo.nearest_neighbours(delivery.dim_from(spark, data_dir)))


def weather_travel_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = delivery.hourly_from(spark, data_dir).checkpoint()
    return weather_travel_times(hourly, station_geo.nearest_neighbours(delivery.dim_from(spark, data_dir)))


def similar_past_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = delivery.hourly_from(spark, data_dir).checkpoint()
    return similar_past_days(hourly, delivery.fact_station_daily(hourly))
