"""Maximal runs of consecutive integer positions per key (gaps and islands).

Rows carry a key and an integer position (an hour or a day index), distinct
per key. ``consecutive_runs`` returns one row per maximal run of consecutive
positions with its start, end, length and aggregates.

A plain window over each key would put all of a key's rows into one task,
which fails when one key holds a large share of the data. Instead positions
are cut into fixed buckets: runs are found inside each (key, bucket) with a
window whose size is bounded by the bucket width, and only fragments that
touch a bucket edge, at most two per bucket, are stitched together in a
second, much smaller pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    sums: Sequence[str] = (),
    maxes: Sequence[str] = (),
    bucket_width: int = 168,
) -> DataFrame:
    """Runs of consecutive ``position`` values per ``keys``.

    Output: keys, run_start, run_end, length, then ``sum_<c>`` for ``sums``
    (NULL when every value is NULL) and ``max_<c>`` for ``maxes``.
    """
    keys = list(keys)
    staged = df.select(*keys, F.col(position).cast("long").alias("_pos"), *sums, *maxes)
    staged = staged.withColumn("_bucket", F.floor(F.col("_pos") / F.lit(bucket_width)).cast("long"))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy("_pos")
    staged = staged.withColumn("_island", F.col("_pos") - F.row_number().over(in_bucket))

    def partials(prefix_sum: str, prefix_max: str) -> list[Column]:
        return [F.sum(f"{prefix_sum}{c}").alias(f"sum_{c}") for c in sums] + [
            F.max(f"{prefix_max}{c}").alias(f"max_{c}") for c in maxes
        ]

    fragments = staged.groupBy(*keys, "_bucket", "_island").agg(
        F.min("_pos").alias("run_start"),
        F.max("_pos").alias("run_end"),
        F.count(F.lit(1)).alias("length"),
        *partials("", ""),
    )
    lo = F.col("_bucket") * F.lit(bucket_width)
    hi = lo + F.lit(bucket_width - 1)
    on_edge = (F.col("run_start") == lo) | (F.col("run_end") == hi)
    out_cols = [*keys, "run_start", "run_end", "length", *[f"sum_{c}" for c in sums], *[f"max_{c}" for c in maxes]]

    interior = fragments.where(~on_edge).select(*out_cols)
    edge = fragments.where(on_edge).select(*out_cols)
    by_key = Window.partitionBy(*keys).orderBy("run_start")
    starts_new = F.coalesce(F.lag("run_end").over(by_key) + 1 != F.col("run_start"), F.lit(True))
    chained = edge.withColumn("_chain", F.sum(starts_new.cast("long")).over(by_key))
    stitched = chained.groupBy(*keys, "_chain").agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("length").alias("length"),
        *[F.sum(f"sum_{c}").alias(f"sum_{c}") for c in sums],
        *[F.max(f"max_{c}").alias(f"max_{c}") for c in maxes],
    )
    return interior.unionByName(stitched.select(*out_cols))
