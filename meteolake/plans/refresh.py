"""Checked rebuilds of the derived tables.

``checked_refresh`` rebuilds the seven derived tables from the whole raw
history in dependency order. Each table is written in full, read back for the
next step (so no plan is recomputed), then checked; a failed check stops every
later table, which keeps its previous contents. The two curated tables are
independent and both must pass before the delivery tables start.

The incremental jobs keep results equal to a full rebuild while rewriting
only what changed: ``upsert_curated`` merges new readings into the stored
curated table by (station, time), and ``refresh_daily_days`` then recomputes
the daily table for the observation dates they touch.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.config import scratch_folder
from meteolake.operators.quality import check_rows, observed_write, results_frame
from meteolake.operators.upsert import merge_into_partitions
from meteolake.plans import delivery, ingest, observations, stations
from meteolake.sources import landing, raw
from meteolake.sources.store import Warehouse

# The declared checks, per derived table, in build order.
DECLARED_CHECKS: dict[str, dict[str, tuple[str, ...]]] = {
    "curated_observations": {"not_null": ("dt",), "unique": ()},
    "curated_stations": {"not_null": ("dt",), "unique": ()},
    "dim_station": {"not_null": ("station_id",), "unique": ("station_id",)},
    "fact_observation_hourly": {"not_null": ("station_id", "ts_hour"), "unique": ()},
    "fact_observation_enriched": {"not_null": (), "unique": ()},
    "fact_station_daily": {"not_null": ("station_id", "dt"), "unique": ()},
    "fact_station_latest": {"not_null": ("station_id",), "unique": ("station_id",)},
}

LAYER_OF = {
    "curated_observations": "curated",
    "curated_stations": "curated",
    "dim_station": "delivery",
    "fact_observation_hourly": "delivery",
    "fact_observation_enriched": "delivery",
    "fact_station_daily": "delivery",
    "fact_station_latest": "delivery",
}

# Large tables are stored by observation date so that incremental jobs can
# replace single days.
PARTITIONS = {
    "curated_observations": ("dt",),
    "fact_observation_hourly": ("dt",),
    "fact_observation_enriched": ("dt",),
    "fact_station_daily": ("dt",),
}


@dataclass
class RefreshResult:
    checks: DataFrame
    passed: bool


def _write_and_check(warehouse: Warehouse, name: str, df: DataFrame) -> tuple[DataFrame, list[tuple]]:
    checks = DECLARED_CHECKS[name]
    layer = LAYER_OF[name]
    partition_by = PARTITIONS.get(name, ())

    # The rebalance exchange goes below the observation, so NULLs are counted
    # in the writing tasks, whose metrics Spark merges once per partition even
    # when earlier stages are recomputed after a lost executor.
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    null_counts: dict = {}

    def write(rows: DataFrame, target: str) -> None:
        partitioned = lambda observed: observed.write.partitionBy(*partition_by) if partition_by else observed.write
        null_counts.update(observed_write(rows, checks["not_null"], lambda observed: partitioned(observed).parquet(target)))

    warehouse.write_version(df, layer, name, write=write)
    stored = warehouse.read(layer, name, df.schema).select(*df.columns)
    rows = check_rows(name, stored, checks["not_null"], checks["unique"], null_counts=null_counts)
    return stored, rows


def checked_refresh(warehouse: Warehouse, observation_polls: DataFrame, station_polls: DataFrame) -> RefreshResult:
    """Rebuild, write and check the seven derived tables; stop at the first failure."""
    spark = warehouse.spark
    results: list[tuple] = []

    def failed(rows: list[tuple]) -> bool:
        return any(not r[4] for r in rows)

    # The two curated tables do not depend on each other; their jobs run side
    # by side and share the executors.
    with ThreadPoolExecutor(max_workers=2) as pool:
        obs_job = pool.submit(
            _write_and_check, warehouse, "curated_observations", observations.curated_observations(observation_polls)
        )
        st_job = pool.submit(_write_and_check, warehouse, "curated_stations", stations.curated_stations(station_polls))
        curated_obs, rows_a = obs_job.result()
        curated_st, rows_b = st_job.result()
    results += rows_a + rows_b
    if failed(rows_a) or failed(rows_b):
        return RefreshResult(results_frame(spark, results), False)

    steps = [
        ("dim_station", lambda t: stations.dim_station(t["curated_stations"])),
        ("fact_observation_hourly", lambda t: delivery.fact_observation_hourly(t["curated_observations"])),
        (
            "fact_observation_enriched",
            lambda t: delivery.fact_observation_enriched(t["fact_observation_hourly"], t["dim_station"]),
        ),
        ("fact_station_daily", lambda t: delivery.fact_station_daily(t["fact_observation_hourly"])),
        ("fact_station_latest", lambda t: delivery.fact_station_latest(t["fact_observation_enriched"])),
    ]
    tables = {"curated_observations": curated_obs, "curated_stations": curated_st}
    for name, build in steps:
        stored, rows = _write_and_check(warehouse, name, build(tables))
        tables[name] = stored
        results += rows
        if failed(rows):
            return RefreshResult(results_frame(spark, results), False)
    return RefreshResult(results_frame(spark, results), True)


def derived_tables(observation_polls: DataFrame, station_polls: DataFrame) -> dict[str, DataFrame]:
    """Definitions of the derived tables over raw logs, without storing them."""
    return derived_from_curated(
        observations.curated_observations(observation_polls), stations.curated_stations(station_polls)
    )


def derived_from_curated(curated_obs: DataFrame, curated_st: DataFrame) -> dict[str, DataFrame]:
    """Definitions of the derived tables over the two curated tables."""
    dim = stations.dim_station(curated_st)
    hourly = delivery.fact_observation_hourly(curated_obs)
    enriched = delivery.fact_observation_enriched(hourly, dim)
    return {
        "curated_observations": curated_obs,
        "curated_stations": curated_st,
        "dim_station": dim,
        "fact_observation_hourly": hourly,
        "fact_observation_enriched": enriched,
        "fact_station_daily": delivery.fact_station_daily(hourly),
        "fact_station_latest": delivery.fact_station_latest(enriched),
    }


def quality_checks(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """The ten declared checks against the given tables, without rebuilding anything."""
    rows: list[tuple] = []
    for name, checks in DECLARED_CHECKS.items():
        if checks["not_null"] or checks["unique"]:
            rows += check_rows(name, tables[name], checks["not_null"], checks["unique"])
    return results_frame(spark, rows)


def stored_quality_checks(warehouse: Warehouse) -> DataFrame:
    """The declared checks against the derived tables as stored."""
    return quality_checks(warehouse.spark, {name: warehouse.read(LAYER_OF[name], name) for name in DECLARED_CHECKS})


def observation_history(observation_polls: DataFrame, landed: DataFrame) -> DataFrame:
    """The raw observation history: stored polls plus rows landed since."""
    cols = ["ingested_at", "dt", "hour", "payload"]
    return observation_polls.select(*cols).unionByName(landed.select(*cols))


def raw_history(warehouse: Warehouse, data_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """All observation and station polls landed in ``warehouse``, with the raw tables of ``data_dir`` if given.

    Loads withdrawn in ``warehouse`` are left out of both.
    """
    landed_observations = landing.read_raw_log(warehouse, "observations").select(*schemas.OBSERVATION_POLLS.names)
    landed_stations = landing.read_raw_log(warehouse, "stations").select(*schemas.STATION_POLLS.names)
    if data_dir is None:
        return landed_observations, landed_stations
    return (
        landing.without_withdrawn(warehouse, raw.observation_polls(warehouse.spark, data_dir), "observations").unionByName(landed_observations),
        landing.without_withdrawn(warehouse, raw.station_polls(warehouse.spark, data_dir), "stations").unionByName(landed_stations),
    )


def merge_curated(warehouse: Warehouse, new_polls: DataFrame) -> list:
    """Merge the readings of new polls into the stored curated table; return the observation dates they fall on.

    A stored row is replaced only by a version that wins under the curated
    rules; new keys are inserted; nothing is deleted. Only the dates the new
    readings fall on are rewritten. Merging the same polls again leaves the
    table unchanged and returns the same dates.
    """
    return merge_into_partitions(
        warehouse,
        "curated",
        "curated_observations",
        observations.curated_observations(new_polls),
        keys=["station_id", "observation_ts"],
        order=["ingested_at", *schemas.MEASURES],
        partition_col="dt",
    )


def refresh_daily_for(warehouse: Warehouse, days: list) -> None:
    """Recompute the stored daily table for ``days`` from the stored curated rows."""
    curated = warehouse.read("curated", "curated_observations").where(F.col("dt").isin(days))
    daily = delivery.fact_station_daily(delivery.fact_observation_hourly(curated.select(*schemas.CURATED_OBSERVATION_COLUMNS)))
    warehouse.replace_partitions(daily.select(*schemas.DAILY_COLUMNS), "delivery", "fact_station_daily", ["dt"])


def refresh_touched_days(warehouse: Warehouse, new_polls: DataFrame) -> RefreshResult:
    """Bring all stored observation tables up to date with new polls, parsing only those.

    The result equals a full rebuild with the stored station dimension. Only the
    observation dates that the polls fall on are recomputed, each table is
    checked on them, and a failed check stops the later tables. A station's
    latest reading changes only if one of those days has it.
    """
    return refresh_days(warehouse, merge_curated(warehouse, new_polls))


def refresh_days(warehouse: Warehouse, days: list, curated: DataFrame | None = None) -> RefreshResult:
    """Recompute and check the stored delivery tables for the observation dates ``days``.

    They are built from the stored curated rows, or from ``curated`` if given:
    all rows of those dates, which may lack some that were stored before.
    """
    results: list[tuple] = []

    def touched(name: str) -> DataFrame:
        return warehouse.read(LAYER_OF[name], name).where(F.col("dt").isin(days))

    def latest() -> DataFrame:
        if curated is not None:  # with a station's latest reading gone, an earlier day has the next one
            return delivery.fact_station_latest(warehouse.read("delivery", "fact_observation_enriched").select(*schemas.ENRICHED_COLUMNS))
        enriched = touched("fact_observation_enriched").select(*schemas.ENRICHED_COLUMNS)
        unchanged = warehouse.read("delivery", "fact_station_latest").where(~F.col("dt").isin(days)).select(*schemas.ENRICHED_COLUMNS)
        return delivery.fact_station_latest(enriched.unionByName(unchanged))

    steps = {
        "fact_observation_hourly": lambda: delivery.fact_observation_hourly(
            (touched("curated_observations") if curated is None else curated).select(*schemas.CURATED_OBSERVATION_COLUMNS)
        ),
        "fact_observation_enriched": lambda: delivery.fact_observation_enriched(
            touched("fact_observation_hourly").select(*schemas.HOURLY_COLUMNS), warehouse.read("delivery", "dim_station")
        ),
        "fact_station_daily": lambda: delivery.fact_station_daily(touched("fact_observation_hourly")),
        "fact_station_latest": latest,
    }
    for name, build in steps.items():
        partitions = PARTITIONS.get(name, ())
        warehouse.write_version(build(), "delivery", name, partitions, whole=not partitions, replaced=days)
        stored = touched(name) if partitions else warehouse.read("delivery", name)
        results += check_rows(name, stored, DECLARED_CHECKS[name]["not_null"], DECLARED_CHECKS[name]["unique"])
        if any(not r[4] for r in results):
            return RefreshResult(results_frame(warehouse.spark, results), False)
    return RefreshResult(results_frame(warehouse.spark, results), True)


def refresh_daily_days(warehouse: Warehouse, new_polls: DataFrame) -> DataFrame:
    """Bring the stored curated and daily tables up to date with new polls; return the daily table.

    Only the new polls are parsed. The days they touch, late corrections
    included, are recomputed from the stored curated rows; other days keep
    their stored partitions.
    """
    refresh_daily_for(warehouse, merge_curated(warehouse, new_polls))
    return warehouse.read("delivery", "fact_station_daily").select(*schemas.DAILY_COLUMNS)


def upsert_curated(warehouse: Warehouse, new_polls: DataFrame) -> DataFrame:
    """Merge the readings of new polls into the stored curated table and return it."""
    merge_curated(warehouse, new_polls)
    return warehouse.read("curated", "curated_observations").select(*schemas.CURATED_OBSERVATION_COLUMNS)


# Jobs over a data folder holding the raw logs and the landing folder listing.


def _fresh_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, purpose))


def checked_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = _fresh_warehouse(spark, "checked-refresh")
    result = checked_refresh(warehouse, raw.observation_polls(spark, data_dir), raw.station_polls(spark, data_dir))
    return result.checks


def quality_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared checks over the derived tables as defined on the raw logs.

    The curated tables are materialised once in the shared checkpoint folder;
    every later table and check reads them instead of re-parsing the logs.
    """
    curated_obs = observations.curated_observations(raw.observation_polls(spark, data_dir)).checkpoint(eager=True)
    curated_st = stations.curated_stations(raw.station_polls(spark, data_dir)).checkpoint(eager=True)
    return quality_checks(spark, derived_from_curated(curated_obs, curated_st))


def hourly_ingest_and_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new observation files, rebuild and check everything, return latest conditions."""
    warehouse = _fresh_warehouse(spark, "hourly-run")
    landing.land_files(warehouse, raw.landing_files(spark, data_dir), "observations")
    history = observation_history(raw.observation_polls(spark, data_dir), landing.read_raw_log(warehouse, "observations"))
    result = checked_refresh(warehouse, history, raw.station_polls(spark, data_dir))
    if not result.passed:
        raise RuntimeError("a declared check failed; later tables were not rebuilt")
    return warehouse.read("delivery", "fact_station_latest")


def incremental_daily_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the curated and daily tables from the raw log, land new files, refresh affected days."""
    warehouse = _fresh_warehouse(spark, "incremental-daily")
    polls = raw.observation_polls(spark, data_dir)
    curated = warehouse.replace(observations.curated_observations(polls), "curated", "curated_observations", partition_by=["dt"])
    daily = delivery.fact_station_daily(delivery.fact_observation_hourly(curated))
    warehouse.replace(daily.select(*schemas.DAILY_COLUMNS), "delivery", "fact_station_daily", partition_by=["dt"])
    landed = landing.land_files(warehouse, raw.landing_files(spark, data_dir), "observations")
    return refresh_daily_days(warehouse, landed.select("ingested_at", "dt", "hour", "payload"))


def upsert_curated_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the curated table, land new files, merge their readings in."""
    warehouse = _fresh_warehouse(spark, "upsert-curated")
    polls = raw.observation_polls(spark, data_dir)
    warehouse.replace(observations.curated_observations(polls), "curated", "curated_observations", partition_by=["dt"])
    landed = landing.land_files(warehouse, raw.landing_files(spark, data_dir), "observations")
    return upsert_curated(warehouse, landed.select("ingested_at", "dt", "hour", "payload"))


# Equivalent SQL (DuckDB dialect): the incremental jobs must equal a full
# rebuild over the raw history with the newly landed observation files.

_HISTORY_SOURCE = f"""(
  SELECT ingested_at, dt, hour, payload FROM observation_polls
  UNION ALL
  SELECT ingested_at, dt, hour, payload FROM ({ingest.LAND_OBSERVATION_FILES_SQL})
) p,"""


_STATION_HISTORY_SOURCE = f"""(
  SELECT ingested_at, dt, payload FROM station_polls
  UNION ALL
  SELECT ingested_at, dt, payload FROM ({ingest.LAND_STATION_FILES_SQL})
)"""


def _over_history(sql: str) -> str:
    return sql.replace("FROM observation_polls p,", "FROM " + _HISTORY_SOURCE)


def over_landed_history(sql: str) -> str:
    """``sql`` over the raw tables, reading the waiting documents of both feeds as landed."""
    return _over_history(sql).replace("FROM station_polls\n", f"FROM {_STATION_HISTORY_SOURCE}\n")


HOURLY_INGEST_AND_REFRESH_SQL = _over_history(delivery.FACT_STATION_LATEST_SQL)
INCREMENTAL_DAILY_REFRESH_SQL = _over_history(delivery.FACT_STATION_DAILY_SQL)
UPSERT_CURATED_OBSERVATIONS_SQL = _over_history(observations.CURATED_OBSERVATIONS_SQL)

CHECKED_REFRESH_SQL = """
SELECT * FROM (VALUES
  ('curated_observations', 'dt', 'not_null', CAST(0 AS BIGINT), TRUE),
  ('curated_stations', 'dt', 'not_null', 0, TRUE),
  ('dim_station', 'station_id', 'not_null', 0, TRUE),
  ('dim_station', 'station_id', 'unique', 0, TRUE),
  ('fact_observation_hourly', 'station_id', 'not_null', 0, TRUE),
  ('fact_observation_hourly', 'ts_hour', 'not_null', 0, TRUE),
  ('fact_station_daily', 'station_id', 'not_null', 0, TRUE),
  ('fact_station_daily', 'dt', 'not_null', 0, TRUE),
  ('fact_station_latest', 'station_id', 'not_null', 0, TRUE),
  ('fact_station_latest', 'station_id', 'unique', 0, TRUE)
) AS t(table_name, column_name, check_name, failures, passed)
"""
