"""Daily fire danger per station, by the Canadian Forest Fire Weather Index System.

The equations are those of Van Wagner and Pickett (1985). Three moisture codes
carry over from day to day, so the days of a station are walked in order; a
station has one small row a day by then.
"""

from __future__ import annotations

from math import exp, log, sqrt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.config import scratch_folder
from meteolake.plans import delivery
from meteolake.plans.monitoring import out_of_range
from meteolake.sources.store import Warehouse

START = (85.0, 6.0, 15.0)
# Day-length factors of the duff moisture code and of the drought code, January to December.
DUFF_DAY_LENGTH = [6.5, 7.5, 9.0, 12.8, 13.9, 13.9, 12.4, 10.9, 9.4, 8.0, 7.0, 6.0]
DROUGHT_DAY_LENGTH = [-1.6, -1.6, -1.6, 0.9, 3.8, 5.8, 6.4, 5.0, 2.4, 0.4, -1.6, -1.6]
NOON_MEASURES = ["temperatura", "humidade", "intensidade_vento_km"]
SCHEMA = "station_id long, dt date, ffmc double, dmc double, dc double, isi double, bui double, fwi double"


def fine_fuel_moisture(before: float, temp: float, humidity: float, wind: float, rain: float) -> float:
    """Fine fuel moisture code of a day from that of the day before."""
    moisture = 147.2 * (101 - before) / (59.5 + before)
    if rain > 0.5:
        wet = rain - 0.5
        gain = 42.5 * wet * exp(-100 / (251 - moisture)) * (1 - exp(-6.93 / wet))
        if moisture > 150:
            gain += 0.0015 * (moisture - 150) ** 2 * sqrt(wet)
        moisture = min(moisture + gain, 250)
    warmth = 0.18 * (21.1 - temp) * (1 - exp(-0.115 * humidity))
    drying_to = 0.942 * humidity**0.679 + 11 * exp((humidity - 100) / 10) + warmth
    wetting_to = 0.618 * humidity**0.753 + 10 * exp((humidity - 100) / 10) + warmth

    def approach(target: float, share: float) -> float:
        rate = (0.424 * (1 - share**1.7) + 0.0694 * sqrt(wind) * (1 - share**8)) * 0.581 * exp(0.0365 * temp)
        return target + (moisture - target) * 10**-rate

    if moisture > drying_to:
        moisture = approach(drying_to, humidity / 100)
    elif moisture < wetting_to:
        moisture = approach(wetting_to, 1 - humidity / 100)
    return min(max(59.5 * (250 - moisture) / (147.2 + moisture), 0.0), 101.0)


def duff_moisture(before: float, temp: float, humidity: float, rain: float, month: int) -> float:
    """Duff moisture code of a day from that of the day before."""
    if rain > 1.5:
        slope = 100 / (0.5 + 0.3 * before) if before <= 33 else 14 - 1.3 * log(before) if before <= 65 else 6.2 * log(before) - 17.2
        wet = 0.92 * rain - 1.27
        moisture = 20 + exp(5.6348 - before / 43.43) + 1000 * wet / (48.77 + slope * wet)
        before = max(244.72 - 43.43 * log(moisture - 20), 0.0)
    return before + 1.894 * (max(temp, -1.1) + 1.1) * (100 - humidity) * DUFF_DAY_LENGTH[month - 1] * 1e-4


def drought(before: float, temp: float, rain: float, month: int) -> float:
    """Drought code of a day from that of the day before."""
    if rain > 2.8:
        before = max(400 * log(800 / (800 * exp(-before / 400) + 3.937 * (0.83 * rain - 1.27))), 0.0)
    return before + max(0.36 * (max(temp, -2.8) + 2.8) + DROUGHT_DAY_LENGTH[month - 1], 0.0) / 2


def indices(ffmc: float, dmc: float, dc: float, wind: float) -> tuple[float, float, float]:
    """Initial spread, buildup and fire weather index of a day's codes."""
    moisture = 147.2 * (101 - ffmc) / (59.5 + ffmc)
    spread = 0.208 * exp(0.05039 * wind) * 91.9 * exp(-0.1386 * moisture) * (1 + moisture**5.31 / 4.93e7)
    if dmc <= 0.4 * dc:
        buildup = 0.8 * dmc * dc / (dmc + 0.4 * dc) if dc else 0.0
    else:
        buildup = max(dmc - (1 - 0.8 * dc / (dmc + 0.4 * dc)) * (0.92 + (0.0114 * dmc) ** 1.7), 0.0)
    fuel = 0.626 * buildup**0.809 + 2 if buildup <= 80 else 1000 / (25 + 108.64 * exp(-0.023 * buildup))
    intensity = 0.1 * spread * fuel
    return spread, buildup, exp(2.72 * (0.434 * log(intensity)) ** 0.647) if intensity > 1 else intensity


def noon_weather(hourly: DataFrame) -> DataFrame:
    """Per station and day with a usable reading at 12:00: its values and the rain of the 24 hours up to it.

    Every reading belongs to the first noon at or after it, so one grouped sum gives the rain.
    """
    at_noon = F.col("ts_hour") - F.expr("INTERVAL 12 HOURS") == F.col("dt").cast("timestamp_ntz")
    days = hourly.groupBy("station_id", F.to_date(F.col("ts_hour") + F.expr("INTERVAL '11:59:59.999999' HOUR TO SECOND")).alias("dt")).agg(
        F.max(F.when(at_noon, F.struct(*NOON_MEASURES))).alias("noon"), F.round(F.sum("prec_acumulada"), 1).alias("rain")
    )
    days = days.where("rain >= 0").select("station_id", "dt", "noon.*", "rain")
    for measure in NOON_MEASURES:
        days = days.where(~out_of_range(measure))  # NULL is neither in nor out of range
    return days


def daily_fire_danger(hourly: DataFrame) -> DataFrame:
    """Moisture codes and fire indices of every station and day with usable noon weather.

    Days without are skipped: the next one goes on from the last codes.
    """

    def walk(days: pd.DataFrame) -> pd.DataFrame:
        (ffmc, dmc, dc), out = START, []
        for day in days.sort_values("dt").itertuples():
            temp, humidity, wind, month = day.temperatura, day.humidade, day.intensidade_vento_km, day.dt.month
            ffmc = fine_fuel_moisture(ffmc, temp, humidity, wind, day.rain)
            dmc = duff_moisture(dmc, temp, humidity, day.rain, month)
            dc = drought(dc, temp, day.rain, month)
            out.append((day.station_id, day.dt, ffmc, dmc, dc, *indices(ffmc, dmc, dc, wind)))
        return pd.DataFrame(out, columns=["station_id", "dt", "ffmc", "dmc", "dc", "isi", "bui", "fwi"])

    return noon_weather(hourly).groupBy("station_id").applyInPandas(walk, SCHEMA)


def daily_fire_danger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hourly table, then derive the fire danger from it."""
    warehouse = Warehouse(spark, scratch_folder(spark, "fire-danger"))
    return daily_fire_danger(warehouse.replace(delivery.hourly_from(spark, data_dir), "delivery", "fact_observation_hourly", ["dt"]))
