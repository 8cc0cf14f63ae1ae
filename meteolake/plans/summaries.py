"""Climate of any period from small stored daily summaries.

Distinct counts and quantiles of days can't be added up, but sketches of them
can be merged. One summary per observation date is stored: a HyperLogLog sketch
of its stations and a KLL sketch of its temperatures, some 20 kB whatever the
size of the network. A period is answered by merging those of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.config import scratch_folder
from meteolake.plans import delivery
from meteolake.sources.store import Warehouse

TABLE = "daily_climate_summaries"
STATION_BITS = 12  # 4,096 registers: counts within 5 %
TEMPERATURE_K = 800  # ranks within 1 %
PERIOD_DAYS = 30
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def daily_summaries(hourly: DataFrame) -> DataFrame:
    """(dt, stations, n, temperatures): per date, its two sketches and the number of temperatures."""
    return hourly.groupBy("dt").agg(
        F.hll_sketch_agg("station_id", STATION_BITS).alias("stations"),
        F.count("temperatura").alias("n"),
        F.kll_sketch_agg_double("temperatura", TEMPERATURE_K).alias("temperatures"),
    )


def trailing_climate(summaries: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """For each date with a summary: stations, temperatures and their quantiles over the ``days`` that end with it.

    The quantiles are NULL for a period without temperatures.
    """
    ends = F.explode(F.sequence("dt", F.date_add("dt", days - 1))).alias("end")
    merged = (
        summaries.select(ends, "stations", "n", "temperatures")
        .join(summaries.select(F.col("dt").alias("end")), "end", "left_semi")
        .groupBy(F.col("end").alias("dt"))
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations_est"),
            F.sum("n").alias("n"),
            F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("temperatures"))).alias("temperatures"),
        )
    )
    quantiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("temperatures", F.lit(p))).alias(name) for name, p in QUANTILES.items()]
    return merged.select("dt", "stations_est", "n", *quantiles)


def refresh_summaries(warehouse: Warehouse, hourly: DataFrame) -> None:
    """Store the summaries of the dates in ``hourly``, which must hold all their readings; other dates are kept."""
    warehouse.replace_partitions(daily_summaries(hourly), "delivery", TABLE, ["dt"])


def period_climate_from_summaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of every date, then answer all 30-day periods from the summaries alone."""
    warehouse = Warehouse(spark, scratch_folder(spark, "daily-summaries"))
    refresh_summaries(warehouse, delivery.hourly_from(spark, data_dir))
    return trailing_climate(warehouse.read("delivery", TABLE))
