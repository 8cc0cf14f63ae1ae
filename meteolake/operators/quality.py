"""Data-quality checks: not_null and unique, reported as failure counts.

``not_null`` counts NULL rows of a column; ``unique`` counts distinct
non-NULL values that occur more than once. All not_null checks of a table are
one aggregate pass; a table written by a job can count them while it is
written, through ``observe``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def null_count_exprs(columns: Sequence[str]) -> list[Column]:
    return [F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in columns]


def not_null_failures(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    if not columns:
        return {}
    row = df.agg(*null_count_exprs(columns)).first()
    return {c: int(row[f"nulls_{c}"]) for c in columns}


def unique_failures(df: DataFrame, column: str) -> int:
    """Distinct non-NULL values of ``column`` occurring more than once."""
    repeated = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
    return int(repeated.count())


def check_rows(
    table: str,
    df: DataFrame,
    not_null: Sequence[str] = (),
    unique: Sequence[str] = (),
    null_counts: Mapping[str, int] | None = None,
) -> list[tuple]:
    """Result rows (table, column, check, failures, passed) for one table.

    ``null_counts`` may carry NULL counts already observed while writing.
    """
    counts = dict(null_counts) if null_counts is not None else not_null_failures(df, not_null)
    rows = [(table, c, "not_null", counts[c], counts[c] == 0) for c in not_null]
    for c in unique:
        failures = unique_failures(df, c)
        rows.append((table, c, "unique", failures, failures == 0))
    return rows


def observed_write(df: DataFrame, columns: Sequence[str], write) -> dict[str, int]:
    """Run ``write(observed_df)`` and return NULL counts of ``columns`` seen during the write."""
    if not columns:
        write(df)
        return {}
    observation = Observation()
    write(df.observe(observation, *null_count_exprs(columns)))
    metrics = observation.get
    return {c: int(metrics[f"nulls_{c}"]) for c in columns}


def results_frame(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), CHECK_RESULT_SCHEMA)
