"""Jobs over stored tables: quality control of the hourly fact, and agreement between tables.

Neither parses the raw logs; both read the tables a refresh has stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.config import scratch_folder
from meteolake.plans import delivery, monitoring, station_geo
from meteolake.sources.store import Warehouse

QUALITY_CONTROLLED = "fact_observation_quality_controlled"
RECONCILED_COUNTS = ["curated_rows", "hourly_rows", "enriched_rows", "daily_hours", "outdated"]


def quality_controlled_hourly(hourly: DataFrame, dim: DataFrame) -> DataFrame:
    """The hourly fact with implausible values made NULL; ``failed`` names each as 'measure:check'.

    The checks are the physical range of every measure, the agreement of the two
    wind speeds, and the temperature's distance from that of nearby stations.
    All of them see the values as stored.
    """
    outliers = station_geo.neighbour_temperature_outliers(delivery.fact_observation_enriched(hourly, dim), dim)
    rows = hourly.join(outliers.select("station_id", "ts_hour", F.lit(True).alias("outlier")), ["station_id", "ts_hour"], "left")
    checks = {m: {"range": monitoring.out_of_range(m)} for m in schemas.FACT_MEASURES}
    checks["temperatura"]["neighbours"] = F.col("outlier")
    for speed in ("intensidade_vento", "intensidade_vento_km"):
        checks[speed]["wind"] = monitoring.wind_speeds_disagree()
    failures = F.array(*[F.when(fails, F.lit(f"{m}:{check}")) for m, of in checks.items() for check, fails in of.items()])
    plausible = lambda m: ~F.coalesce(reduce(Column.__or__, [F.coalesce(c, F.lit(False)) for c in checks[m].values()]), F.lit(False))
    columns = [F.when(plausible(c), F.col(c)).alias(c) if c in checks else F.col(c) for c in schemas.HOURLY_COLUMNS]
    return rows.select(*columns, F.array_sort(F.array_compact(failures)).alias("failed"))


def publish_quality_controlled(warehouse: Warehouse) -> DataFrame:
    """Rebuild the stored quality-controlled table from the stored hourly and dimension tables."""
    hourly, dim = warehouse.read("delivery", "fact_observation_hourly"), warehouse.read("delivery", "dim_station")
    return warehouse.replace(quality_controlled_hourly(hourly, dim), "delivery", QUALITY_CONTROLLED, ["dt"])


def warehouse_reconciliation(warehouse: Warehouse) -> DataFrame:
    """Per observation date, whether the stored curated, hourly, enriched and daily tables agree.

    A refresh that stopped early leaves some tables newer than others; the dates
    that are not consistent are those to refresh again. ``outdated`` counts
    curated readings whose version is not the one in the hourly table.
    """
    curated = warehouse.read("curated", "curated_observations")
    hourly = warehouse.read("delivery", "fact_observation_hourly")
    versions = hourly.select("dt", "station_id", F.col("ts_hour").alias("observation_ts"), "ingested_at")
    outdated = curated.join(versions, versions.columns, "left_anti")

    def counted(rows: DataFrame, name: str, amount: Column | None = None) -> DataFrame:
        one = F.lit(1) if amount is None else amount
        return rows.select("dt", *[(one if c == name else F.lit(0)).cast("long").alias(c) for c in RECONCILED_COUNTS])

    parts = [
        counted(curated, "curated_rows"),
        counted(hourly, "hourly_rows"),
        counted(warehouse.read("delivery", "fact_observation_enriched"), "enriched_rows"),
        counted(warehouse.read("delivery", "fact_station_daily"), "daily_hours", F.col("hours_present")),
        counted(outdated, "outdated"),
    ]
    days = reduce(DataFrame.unionByName, parts).groupBy("dt").agg(*[F.sum(c).alias(c) for c in RECONCILED_COUNTS])
    same = [F.col(c) == F.col("curated_rows") for c in ("hourly_rows", "enriched_rows", "daily_hours")]
    return days.withColumn("consistent", reduce(Column.__and__, same, F.col("outdated") == 0))


def quality_controlled_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hourly and dimension tables, then publish the quality-controlled one from them."""
    warehouse = Warehouse(spark, scratch_folder(spark, "quality-controlled"))
    warehouse.replace(delivery.hourly_from(spark, data_dir), "delivery", "fact_observation_hourly", ["dt"])
    warehouse.replace(delivery.dim_from(spark, data_dir), "delivery", "dim_station")
    return publish_quality_controlled(warehouse)


# Equivalent SQL (DuckDB dialect) over the raw tables, from the statements of the single checks.

QUALITY_CONTROLLED_HOURLY_SQL = f"""
WITH hourly_fact AS ({delivery.FACT_OBSERVATION_HOURLY_SQL}),
failures AS (
  SELECT station_id, ts_hour, measure, 'range' AS check_name FROM ({monitoring.PHYSICAL_RANGE_CHECKS_SQL})
  UNION ALL
  SELECT station_id, ts_hour, unnest(['intensidade_vento', 'intensidade_vento_km']), 'wind'
  FROM ({monitoring.WIND_SPEED_CONSISTENCY_SQL})
  UNION ALL
  SELECT station_id, ts_hour, 'temperatura', 'neighbours' FROM ({station_geo.NEIGHBOUR_TEMPERATURE_OUTLIERS_SQL})
),
per_row AS (
  SELECT station_id, ts_hour, list(measure) AS measures, list_sort(list(measure || ':' || check_name)) AS failed
  FROM failures GROUP BY station_id, ts_hour
)
SELECT h.ingested_at, h.ts_hour, h.dt, h.hour, h.station_id,
  {", ".join(f"CASE WHEN list_contains(measures, '{m}') THEN NULL ELSE h.{m} END AS {m}" for m in schemas.FACT_MEASURES)},
  coalesce(failed, []) AS failed
FROM hourly_fact h LEFT JOIN per_row USING (station_id, ts_hour)
"""
