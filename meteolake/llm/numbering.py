"""Consecutive row numbers over a whole table, without gathering it in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX_BITS = 33  # monotonically_increasing_id keeps the partition number above these bits


def numbered(df: DataFrame, *order: str, name: str = "row_number") -> DataFrame:
    """``df`` with a column ``name``: 0, 1, 2, ... in the order of the columns ``order``, nulls first.

    Rows are sorted by range partitions and numbered inside each; only one count
    per partition passes through the driver. The numbers do not depend on how the
    table is partitioned, unless rows with equal keys differ elsewhere. ``df`` is
    evaluated twice, so checkpoint it first if it is costly.
    """
    index = F.col(name).bitwiseAND(F.lit((1 << INDEX_BITS) - 1))
    part = F.shiftright(name, INDEX_BITS)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id()).checkpoint()
    counts = sorted(ordered.groupBy(part.alias("part")).count().collect())
    starts = [(r.part, before) for r, before in zip(counts, accumulate([0] + [r["count"] for r in counts]))]
    offsets = df.sparkSession.createDataFrame(starts, "_part long, _start long")
    return ordered.join(F.broadcast(offsets), part == F.col("_part")).withColumn(name, F.col("_start") + index).drop("_part", "_start")
