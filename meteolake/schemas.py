"""Table schemas and fixed vocabularies of the weather-station data model.

Every table is read and written with a declared schema; nothing is inferred.
Timestamps are UTC wall-clock values stored as TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw logs: one row per landed poll, payload kept as delivered.
OBSERVATION_POLLS = T.StructType(
    [
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("dt", T.DateType()),
        T.StructField("hour", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

STATION_POLLS = T.StructType(
    [
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("dt", T.DateType()),
        T.StructField("payload", T.StringType()),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# Measures of a reading: JSON field name -> output column, in the output
# column order of the curated table (this order is also the tie-break order).
MEASURE_FIELDS = [
    ("intensidadeVentoKM", "intensidade_vento_km"),
    ("temperatura", "temperatura"),
    ("radiacao", "radiacao"),
    ("idDireccVento", "id_direcc_vento"),
    ("precAcumulada", "prec_acumulada"),
    ("intensidadeVento", "intensidade_vento"),
    ("humidade", "humidade"),
    ("pressao", "pressao"),
]
MEASURES = [col for _, col in MEASURE_FIELDS]
INT_MEASURES = {"id_direcc_vento"}

# Measure order of the hourly and enriched facts.
FACT_MEASURES = [
    "temperatura",
    "humidade",
    "pressao",
    "radiacao",
    "prec_acumulada",
    "intensidade_vento",
    "intensidade_vento_km",
    "id_direcc_vento",
]

# The feed's missing-value code.
SENTINEL = -99

# Wind direction code -> compass label; 0 (calm) and anything else map to NULL.
COMPASS_LABELS = {1: "N", 2: "NE", 3: "E", 4: "SE", 5: "S", 6: "SW", 7: "W", 8: "NW", 9: "N"}

# Mean Earth radius in km used for every great-circle distance.
EARTH_RADIUS_KM = 6371.0

CURATED_OBSERVATION_COLUMNS = (
    ["station_id", "dt", "hour_of_day", "observation_ts"] + MEASURES + ["ingested_at"]
)
HOURLY_COLUMNS = ["ingested_at", "ts_hour", "dt", "hour", "station_id"] + FACT_MEASURES
ENRICHED_COLUMNS = HOURLY_COLUMNS + [
    "station_name",
    "longitude",
    "latitude",
    "wind_dir_label",
    "has_precip",
]
DAILY_COLUMNS = [
    "dt",
    "station_id",
    "hours_present",
    "temp_avg",
    "temp_min",
    "temp_max",
    "prec_sum",
    "wind_avg",
    "hum_avg",
    "pressure_avg",
    "radiation_sum",
]
CURATED_STATION_COLUMNS = [
    "station_id",
    "station_name",
    "longitude",
    "latitude",
    "dt",
    "ingested_at",
]
DIM_STATION_COLUMNS = [
    "station_id",
    "station_name",
    "longitude",
    "latitude",
    "valid_from_dt",
    "valid_to_dt",
    "is_current",
]
