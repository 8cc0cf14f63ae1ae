"""Corrections of the stored history after the fact: late station files, and loads that should never have landed.

Both rewrite only the observation dates they change, and leave tables equal to
a full rebuild. The table from which the changes are found is committed last,
so a run that stopped midway finds and makes them again.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.config import scratch_folder
from meteolake.functions.timecols import ntz_literal
from meteolake.plans import delivery, ingest, observations, point_in_time, refresh
from meteolake.plans.station_geo import station_history
from meteolake.sources import landing, raw
from meteolake.sources.store import Warehouse, distinct_dates

HISTORY_TABLE = "station_history"
LABELS = {"station_name": "name", "longitude": "longitude", "latitude": "latitude"}


def _differs(columns: dict[str, str]) -> Column:
    return reduce(Column.__or__, [~F.col(old).eqNullSafe(F.col(new)) for old, new in columns.items()])


def correct_late_stations(warehouse: Warehouse, late_files: DataFrame, data_dir: str | None = None) -> DataFrame:
    """Land late station files and correct the stored station history and point-in-time observations.

    Returns one row per station and observation date whose name or position
    changed, with the values before and after and the readings of that date.
    Station names are compared exactly. The station history is small (one
    version per change of a station) and is derived anew from the last list of each day;
    observations are compared by station and date, and only dates with a
    changed version are labelled again. Files that land again change nothing.
    """
    landing.land_files(warehouse, late_files, "stations")
    stored = warehouse.read("delivery", HISTORY_TABLE)
    corrected = station_history(refresh.raw_history(warehouse, data_dir)[1]).select(*stored.columns).checkpoint()
    hourly = warehouse.read("delivery", "fact_observation_hourly")
    days = hourly.groupBy("station_id", "dt").agg(F.count(F.lit(1)).alias("readings"))

    old = {c: f"old_{c}" for c in point_in_time.VERSION_COLUMNS}
    before = point_in_time.with_station_versions(days, stored).withColumnsRenamed(old)
    after = point_in_time.with_station_versions(before, corrected)
    changed = after.where(_differs({o: c for c, o in old.items()})).checkpoint()
    dates = distinct_dates(changed)
    if dates:
        relabelled = point_in_time.label_point_in_time(hourly.where(F.col("dt").isin(dates)), corrected)
        warehouse.replace_partitions(relabelled, "delivery", point_in_time.TABLE, ["dt"])
    if not (corrected.exceptAll(stored).isEmpty() and stored.exceptAll(corrected).isEmpty()):
        warehouse.replace(corrected, "delivery", HISTORY_TABLE)

    values = [F.col(c).alias(f"{when}_{name}") for c, name in LABELS.items() for when, c in (("old", old[c]), ("new", c))]
    return changed.where(_differs({old[c]: c for c in LABELS})).select("station_id", "dt", *values, "readings")


def largest_load(polls: DataFrame) -> datetime.datetime | None:
    """The arrival time with the most distinct documents, of equals the latest; None without polls."""
    loads = polls.groupBy("ingested_at").agg(F.count_distinct(F.sha2("payload", 256)).alias("documents"))
    return loads.agg(F.max(F.struct("documents", "ingested_at"))["ingested_at"]).first()[0]


def withdraw_observation_load(warehouse: Warehouse, load_at: datetime.datetime, data_dir: str | None = None) -> DataFrame:
    """Withdraw all observation polls that arrived at ``load_at`` from the raw log and the stored tables.

    Returns what became of each stored reading that the load had supplied:
    'removed', or replaced by the newest other version with the 'same' measures
    or 'changed' ones, and that version's arrival time. Only documents that
    name a month of these readings are parsed again. A repeated withdrawal
    finds no such reading and changes nothing.
    """
    landing.withdraw_load(warehouse, "observations", load_at)
    curated = warehouse.read("curated", "curated_observations").select(*schemas.CURATED_OBSERVATION_COLUMNS)
    keys = ["station_id", "observation_ts"]
    supplied = curated.where(F.col("ingested_at") == ntz_literal(load_at)).checkpoint()
    dates = distinct_dates(supplied)
    if dates:
        months = sorted({day.strftime("%Y-%m-") for day in dates})
        # An escaped character could hide a date, so such documents are parsed too.
        named = reduce(Column.__or__, [F.col("payload").contains(text) for text in [*months, "\\u"]])
        remaining = refresh.raw_history(warehouse, data_dir)[0].where(named)
        versions = observations.flatten_observations(remaining)
        replacements = observations.dedupe_entries(versions.join(supplied.select(*keys), keys, "left_semi")).checkpoint()
        stored = curated.where(F.col("dt").isin(dates) & (F.col("ingested_at") != ntz_literal(load_at)))
        corrected = stored.unionByName(replacements).checkpoint()
        result = refresh.refresh_days(warehouse, dates, corrected)
        if not result.passed:
            raise RuntimeError("a declared check failed; the withdrawal stopped before the curated table")
        warehouse.replace_partitions(corrected, "curated", "curated_observations", ["dt"], replaced=dates)
    else:
        replacements = supplied

    now = {m: f"now_{m}" for m in schemas.MEASURES}
    found = replacements.select(*keys, F.col("ingested_at").alias("now_ingested_at"), *[F.col(m).alias(n) for m, n in now.items()])
    outcome = F.when(F.col("now_ingested_at").isNull(), "removed").when(_differs(now), "changed").otherwise("same")
    return supplied.join(found, keys, "left").select(*keys, outcome.alias("outcome"), F.col("now_ingested_at").alias("ingested_at"))


# Jobs over a data folder: they store the tables as they were, then correct them.


def late_station_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, scratch_folder(spark, "late-stations"))
    curated = observations.curated_observations(raw.observation_polls(spark, data_dir))
    warehouse.replace(delivery.fact_observation_hourly(curated), "delivery", "fact_observation_hourly", ["dt"])
    polls = raw.station_polls(spark, data_dir)
    warehouse.replace(station_history(polls), "delivery", HISTORY_TABLE)
    point_in_time.refresh_point_in_time(warehouse, polls)
    return correct_late_stations(warehouse, raw.late_station_files(spark, data_dir), data_dir)


def withdraw_faulty_load_job(spark: SparkSession, data_dir: str, load_at: datetime.datetime | None = None) -> DataFrame:
    """Withdraw the load that arrived at ``load_at``, by default the largest one."""
    warehouse = Warehouse(spark, scratch_folder(spark, "withdrawal"))
    polls = raw.observation_polls(spark, data_dir)
    refresh.checked_refresh(warehouse, polls, raw.station_polls(spark, data_dir))
    # Without any poll no load exists, and none is found at the earliest time either.
    return withdraw_observation_load(warehouse, load_at or largest_load(polls) or datetime.datetime.min, data_dir)


# Equivalent SQL (DuckDB dialect) over the raw tables.

_LATE_STATIONS = f"""FROM (
  SELECT ingested_at, dt, payload FROM station_polls
  UNION ALL
  SELECT ingested_at, dt, payload FROM ({ingest.LAND_STATION_FILES_SQL.replace("FROM landing_files", "FROM late_station_files")})
)
"""
LATE_STATION_CORRECTIONS_SQL = f"""
WITH b AS ({point_in_time.FACT_OBSERVATION_POINT_IN_TIME_SQL}),
a AS ({point_in_time.FACT_OBSERVATION_POINT_IN_TIME_SQL.replace("FROM station_polls\n", _LATE_STATIONS)})
SELECT station_id, b.dt, b.station_name AS old_name, a.station_name AS new_name, b.longitude AS old_longitude,
  a.longitude AS new_longitude, b.latitude AS old_latitude, a.latitude AS new_latitude, count(*) AS readings
FROM b JOIN a USING (station_id, ts_hour)
WHERE (b.station_name, b.longitude, b.latitude) IS DISTINCT FROM (a.station_name, a.longitude, a.latitude)
GROUP BY ALL
"""

_LARGEST_LOAD = "(SELECT ingested_at FROM observation_polls GROUP BY 1 ORDER BY count(DISTINCT payload) DESC, 1 DESC LIMIT 1)"
_WITHOUT_LOAD = observations.CURATED_OBSERVATIONS_SQL.replace(
    "FROM observation_polls p,", f"FROM (SELECT * FROM observation_polls WHERE ingested_at <> {_LARGEST_LOAD}) p,"
)
WITHDRAW_FAULTY_LOAD_SQL = f"""
WITH b AS ({observations.CURATED_OBSERVATIONS_SQL}), a AS ({_WITHOUT_LOAD})
SELECT station_id, observation_ts,
  CASE WHEN a.ingested_at IS NULL THEN 'removed'
       WHEN {" AND ".join(f"a.{m} IS NOT DISTINCT FROM b.{m}" for m in schemas.MEASURES)} THEN 'same' ELSE 'changed' END AS outcome,
  a.ingested_at
FROM b LEFT JOIN a USING (station_id, observation_ts) WHERE b.ingested_at = {_LARGEST_LOAD}
"""
