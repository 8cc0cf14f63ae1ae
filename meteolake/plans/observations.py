"""Observation documents to a typed, deduplicated time series.

A payload is ``{observation time: {station id: reading or null}}``. Each poll
repeats the last day of readings, so one (station, time) appears in many
polls; the newest landed version wins as a whole.

The payload is parsed once, straight into typed maps whose readings are
structs of strings; two ``explode`` generators turn it into entries, and the
strings are cast to numbers afterwards so that quoted numbers are accepted
and non-numeric text fails loudly. Only a document with an odd value, such as
a number in place of a reading, is parsed level by level instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.functions.jsondoc import STRICT_JSON, STRICT_JSON_FAILFAST, last_wins_entries, strict_cast, typed_number
from meteolake.functions.timecols import ntz_literal, parse_observation_key
from meteolake.operators.latest import latest_per_key
from meteolake.sources import raw

# Reading fields parsed as text; unknown fields are ignored by the reader.
READING_STRUCT = "struct<" + ",".join(f"`{field}`:string" for field, _ in schemas.MEASURE_FIELDS) + ">"
PAYLOAD_TYPE = f"map<string,map<string,{READING_STRUCT}>>"

DEFAULT_AS_OF_CUTOFF = _dt.datetime(2025, 3, 2, 0, 0, 0)


def reading_texts(payload: Column) -> Column:
    """A document as time -> station -> JSON text of the reading; a time whose value is not an object has no stations."""
    times = F.from_json(payload, "map<string,string>", STRICT_JSON_FAILFAST)
    by_level = F.transform_values(times, lambda _, value: F.from_json(value, "map<string,string>", STRICT_JSON))
    return F.coalesce(F.from_json(payload, "map<string,map<string,string>>", STRICT_JSON), by_level)


def parse_payload(payload: Column) -> Column:
    """A document as ``PAYLOAD_TYPE``; a reading that is not an object has no measures."""
    plain = F.from_json(payload, PAYLOAD_TYPE, STRICT_JSON)
    # Only these can begin a string that would be taken for an object or array.
    quoted = payload.contains('"{') | payload.contains('"[') | payload.contains('"\\')
    by_reading = F.transform_values(reading_texts(payload), lambda _, readings: F.transform_values(readings, lambda _, text: parse_reading(text)))
    return F.coalesce(F.when(~quoted, plain), by_reading)


def parse_reading(text: Column) -> Column:
    """One reading as ``READING_STRUCT``; a string that begins like an object keeps its quote, so it can't pass for one."""
    fields = F.from_json(text, READING_STRUCT, STRICT_JSON)

    def marked(field: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant"))
        return F.when(fields[field].substr(1, 1).isin("{", "[") & (kind == "STRING"), F.concat(F.lit('"'), fields[field])).otherwise(fields[field])

    return F.when(text.isNotNull(), F.struct(*[marked(field).alias(field) for field, _ in schemas.MEASURE_FIELDS]))


def raw_entries(polls: DataFrame, *columns: str) -> DataFrame:
    """Every (time key, station key) entry of every poll, reading kept as a struct.

    Repeated rows give repeated entries. A JSON-null reading is a NULL struct;
    ``{}`` is a struct of NULLs. A key repeated inside one object counts at its
    last occurrence only. ``columns`` are poll columns to carry along.
    """
    carried = ["ingested_at", *[c for c in columns if c != "ingested_at"]]
    polls = raw.spread_documents(polls.select(*carried, "payload"))
    docs = polls.select(*carried, parse_payload(F.col("payload")).alias("doc"))
    times = docs.select(*carried, F.explode(last_wins_entries(F.col("doc"))).alias("t"))
    return times.select(
        *carried,
        F.col("t.key").alias("time_key"),
        F.explode(last_wins_entries(F.col("t.value"))).alias("s"),
    ).select(
        *carried,
        "time_key",
        F.col("s.key").alias("station_key"),
        F.col("s.value").alias("reading"),
    )


def type_entries(entries: DataFrame) -> DataFrame:
    """Typed entries: station id, observation time, its date and hour, eight measures."""
    ts = parse_observation_key(F.col("time_key"))
    measures = [
        typed_number(F.col("reading")[field], integer=col in schemas.INT_MEASURES).alias(col)
        for field, col in schemas.MEASURE_FIELDS
    ]
    return entries.select(
        "ingested_at",
        strict_cast(F.col("station_key"), "long", "station id").alias("station_id"),
        ts.alias("observation_ts"),
        F.col("reading").isNull().alias("null_reading"),
        *measures,
    )


def with_time_parts(df: DataFrame) -> DataFrame:
    return df.withColumn("dt", F.to_date("observation_ts")).withColumn(
        "hour_of_day", F.hour("observation_ts").cast("long")
    )


def flatten_observations(polls: DataFrame) -> DataFrame:
    """One typed row per non-null reading of every poll, with no deduplication."""
    typed = type_entries(raw_entries(polls)).where(~F.col("null_reading"))
    return with_time_parts(typed).select(
        "ingested_at", "station_id", "observation_ts", "dt", "hour_of_day", *schemas.MEASURES
    )


def curated_observations(polls: DataFrame, drop_null_readings: bool = True) -> DataFrame:
    """Newest landed version of every (station_id, observation_ts).

    Versions are ordered by ``ingested_at``, then by the eight measures in
    output column order with NULL lowest; the whole winning reading is kept.
    With ``drop_null_readings`` a JSON-null reading is not a version, so it
    never hides a real one; without it, it is an all-NULL version of its own.
    The date and hour are derived after the shuffle, from the winning key.
    """
    typed = type_entries(raw_entries(polls))
    if drop_null_readings:
        typed = typed.where(~F.col("null_reading"))
    return dedupe_entries(typed)


def dedupe_entries(typed: DataFrame) -> DataFrame:
    """The winning version per (station_id, observation_ts) of typed entries, as curated rows."""
    newest = latest_per_key(
        typed,
        keys=["station_id", "observation_ts"],
        order=["ingested_at", *schemas.MEASURES],
        carry=["ingested_at", *schemas.MEASURES],
    )
    return with_time_parts(newest).select(*schemas.CURATED_OBSERVATION_COLUMNS)


def curated_as_of(polls: DataFrame, cutoff: _dt.datetime, drop_null_readings: bool = True) -> DataFrame:
    """The curated series as built from only the polls landed up to ``cutoff``.

    The cutoff filter is on a raw column, so it reaches the Parquet scan.
    """
    kept = polls.where(F.col("ingested_at") <= ntz_literal(cutoff))
    return curated_observations(kept, drop_null_readings)


# Jobs over a data folder holding the raw logs.


def flatten_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_observations(raw.observation_polls(spark, data_dir))


def curated_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_observations(raw.observation_polls(spark, data_dir))


def curated_observations_keep_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_observations(raw.observation_polls(spark, data_dir), drop_null_readings=False)


def curated_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_as_of(raw.observation_polls(spark, data_dir), DEFAULT_AS_OF_CUTOFF)


# Equivalent SQL (DuckDB dialect) over the raw tables registered under their
# names. It states the same results from the flat JSON functions, row by row,
# and is used by the tests to check the DataFrame plans.

_MEASURE_SQL = ",\n    ".join(
    f"CASE WHEN json_type(reading, '$.{field}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') "
    f"THEN CAST(CAST(json_extract_string(reading, '$.{field}') AS DOUBLE) AS "
    f"{'INTEGER' if col in schemas.INT_MEASURES else 'DOUBLE'}) END AS {col}"
    for field, col in schemas.MEASURE_FIELDS
)

OBSERVATION_ENTRIES_CTE = f"""
raw_entries AS (
  SELECT p.ingested_at, t.key AS time_key, s.key AS station_key, s.value AS reading,
         s.type = 'NULL' AS null_reading
  FROM observation_polls p, json_each(p.payload) t, json_each(t.value) s
),
typed_entries AS (
  SELECT ingested_at,
    CAST(station_key AS BIGINT) AS station_id,
    CAST(replace(time_key, 'T', ' ') AS TIMESTAMP) AS observation_ts,
    null_reading,
    {_MEASURE_SQL}
  FROM raw_entries
)"""

_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in schemas.MEASURES)

CURATED_OBSERVATIONS_CTE = f"""
curated AS (
  SELECT station_id, CAST(observation_ts AS DATE) AS dt, CAST(hour(observation_ts) AS BIGINT) AS hour_of_day,
         observation_ts, {", ".join(schemas.MEASURES)}, ingested_at
  FROM typed_entries
  WHERE NOT null_reading
  QUALIFY row_number() OVER (PARTITION BY station_id, observation_ts
                             ORDER BY ingested_at DESC, {_TIE_ORDER}) = 1
)"""

FLATTEN_OBSERVATIONS_SQL = f"""
WITH {OBSERVATION_ENTRIES_CTE}
SELECT ingested_at, station_id, observation_ts, CAST(observation_ts AS DATE) AS dt,
       CAST(hour(observation_ts) AS BIGINT) AS hour_of_day, {", ".join(schemas.MEASURES)}
FROM typed_entries WHERE NOT null_reading
"""

CURATED_OBSERVATIONS_SQL = f"""
WITH {OBSERVATION_ENTRIES_CTE}, {CURATED_OBSERVATIONS_CTE}
SELECT * FROM curated
"""

CURATED_OBSERVATIONS_KEEP_NULLS_SQL = f"""
WITH {OBSERVATION_ENTRIES_CTE}
SELECT station_id, CAST(observation_ts AS DATE) AS dt, CAST(hour(observation_ts) AS BIGINT) AS hour_of_day,
       observation_ts, {", ".join(schemas.MEASURES)}, ingested_at
FROM typed_entries
QUALIFY row_number() OVER (PARTITION BY station_id, observation_ts
                           ORDER BY ingested_at DESC, {_TIE_ORDER}) = 1
"""

CURATED_AS_OF_SQL = CURATED_OBSERVATIONS_SQL.replace(
    "FROM observation_polls p,",
    "FROM (SELECT * FROM observation_polls WHERE ingested_at <= TIMESTAMP '2025-03-02 00:00:00') p,",
)
