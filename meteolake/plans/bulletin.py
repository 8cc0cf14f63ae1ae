"""The climate bulletin: one table with monthly and all-time climate of stations, regions and the network.

It is published from the stored tables at the end of a run that lands all
waiting documents and refreshes and checks every derived table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.config import scratch_folder
from meteolake.functions.timecols import month_start
from meteolake.plans import climate, delivery, refresh
from meteolake.sources import landing, raw
from meteolake.sources.store import Warehouse

TABLE = "climate_bulletin"
COLUMNS = ["level", "month", "cell_lon", "cell_lat", "station_id", "stations", "readings", "temp_avg", "temp_min", "temp_max", "prec_sum"]


def _totals(readings: Column, temp_sum: Column | str, temp_n: Column, temp_min: str, temp_max: str, prec_sum: str) -> list[Column]:
    return [
        readings.alias("readings"),
        F.sum(temp_sum).alias("temp_sum"),
        temp_n.alias("temp_n"),
        F.min(temp_min).alias("temp_min"),
        F.max(temp_max).alias("temp_max"),
        F.sum(prec_sum).alias("prec_sum"),
    ]


def climate_bulletin(enriched: DataFrame) -> DataFrame:
    """Climate per station, half-degree region and network, for every month and, with month NULL, the whole record.

    The readings are reduced once, to a row per station and month plus one per
    station. Regions and the network are grouping sets over those rows, so a
    region's stations are counted without a distinct count of the readings.
    Stations without a full position have no region.
    """
    step = F.lit(climate.GRID_STEP_DEGREES)
    placed = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    cell = lambda degrees: F.when(placed, step * F.floor(F.col(degrees) / step))
    readings = enriched.select(
        "station_id",
        month_start(F.col("dt")).alias("month"),
        cell("longitude").alias("cell_lon"),
        cell("latitude").alias("cell_lat"),
        "temperatura",
        "prec_acumulada",
    )
    place = [F.col("cell_lon"), F.col("cell_lat")]
    station, month = F.col("station_id"), F.col("month")
    stations = readings.groupingSets([[station, *place, month], [station, *place]], station, *place, month).agg(
        *_totals(F.count(F.lit(1)), "temperatura", F.count("temperatura"), "temperatura", "temperatura", "prec_acumulada")
    )
    # The whole record is a month of its own here (NULL), next to the real ones.
    areas = (
        stations.groupingSets([[month, *place], [month]], month, *place)
        .agg(
            F.grouping("cell_lon").alias("whole"),
            F.count(F.lit(1)).alias("stations"),
            *_totals(F.sum("readings"), "temp_sum", F.sum("temp_n"), "temp_min", "temp_max", "prec_sum"),
        )
        .where((F.col("whole") == 1) | F.col("cell_lon").isNotNull())
        .withColumn("level", F.when(F.col("whole") == 1, "network").otherwise("region"))
        .withColumn("station_id", F.lit(None).cast("long"))
        .drop("whole")
    )
    rows = stations.withColumns({"level": F.lit("station"), "stations": F.lit(1).cast("long")}).unionByName(areas)
    return rows.withColumn("temp_avg", F.try_divide("temp_sum", "temp_n")).select(*COLUMNS)


def publish_climate_bulletin(warehouse: Warehouse, files: DataFrame, data_dir: str | None = None) -> DataFrame:
    """Land ``files`` of both feeds, refresh and check all tables, then publish the bulletin from them.

    The history is what has landed in ``warehouse``, with the raw tables of
    ``data_dir`` if given. A failed check stops the run, and the bulletin
    published before stays. A rerun lands nothing twice.
    """
    for feed in landing.FEEDS:
        landing.land_files(warehouse, files, feed)
    result = refresh.checked_refresh(warehouse, *refresh.raw_history(warehouse, data_dir))
    if not result.passed:
        failed = [f"{r.table_name}.{r.column_name} {r.check_name}" for r in result.checks.where("NOT passed").collect()]
        raise RuntimeError(f"no bulletin published, failed checks: {', '.join(failed)}")
    return warehouse.replace(climate_bulletin(warehouse.read("delivery", "fact_observation_enriched")), "delivery", TABLE)


def publish_climate_bulletin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, scratch_folder(spark, "climate-bulletin"))
    return publish_climate_bulletin(warehouse, raw.landing_files(spark, data_dir), data_dir)


# Equivalent SQL (DuckDB dialect) over the raw tables and the landing folder listing.
PUBLISH_CLIMATE_BULLETIN_SQL = f"""
WITH e AS (
  SELECT *, date_trunc('month', dt)::DATE AS month,
    CASE WHEN latitude IS NOT NULL THEN 0.5 * floor(longitude / 0.5) END AS cell_lon,
    CASE WHEN longitude IS NOT NULL THEN 0.5 * floor(latitude / 0.5) END AS cell_lat
  FROM ({refresh.over_landed_history(delivery.FACT_OBSERVATION_ENRICHED_SQL)})
),
periods AS (SELECT * FROM e UNION ALL SELECT * REPLACE (NULL AS month) FROM e),
levels AS (
  SELECT 'station' AS level, station_id AS id, cell_lon AS lon, cell_lat AS lat, * FROM periods
  UNION ALL
  SELECT 'region', NULL, cell_lon, cell_lat, * FROM periods WHERE cell_lon IS NOT NULL
  UNION ALL
  SELECT 'network', NULL, NULL, NULL, * FROM periods
)
SELECT level, month, lon AS cell_lon, lat AS cell_lat, id AS station_id, count(DISTINCT station_id) AS stations,
  count(*) AS readings, avg(temperatura) AS temp_avg, min(temperatura) AS temp_min, max(temperatura) AS temp_max,
  sum(prec_acumulada) AS prec_sum
FROM levels GROUP BY level, month, lon, lat, id
"""
