"""Key-based merge into a date-partitioned Parquet table.

Without a transactional table format, an upsert is expressed as: read only
the stored partitions the updates touch (a partition filter on their dates), union the updates, keep the
winner per key (``latest_per_key``), and commit just those partitions as a new
version of the table. Keeping the greatest version is idempotent, so a replayed
or resumed merge gives the same table, and a merge that stops midway changes
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.operators.latest import latest_per_key
from meteolake.sources.store import Warehouse, distinct_dates


def merge_into_partitions(
    warehouse: Warehouse,
    layer: str,
    name: str,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    partition_col: str,
) -> list:
    """Upsert ``updates`` into the table, rewriting only the partitions they touch, whose values it returns."""
    updates = updates.checkpoint()  # read for its dates and for the merge
    columns = updates.columns
    touched = distinct_dates(updates, partition_col)
    if warehouse.exists(layer, name):
        stored = warehouse.read(layer, name, updates.schema).select(*columns)
        stored = stored.where(F.col(partition_col).isin(touched))
        merged_input = stored.unionByName(updates)
    else:
        merged_input = updates
    carry = [c for c in columns if c not in keys]
    merged = latest_per_key(merged_input, keys=keys, order=order, carry=carry).select(*columns)
    warehouse.replace_partitions(merged, layer, name, [partition_col])
    return touched


def replace_rows_by_key(
    warehouse: Warehouse,
    layer: str,
    name: str,
    updates: DataFrame,
    keys: Sequence[str],
) -> None:
    """Replace the stored rows whose key occurs in ``updates`` by the update rows.

    For small tables such as per-station or per-hour states: the whole table is
    rewritten as a new version.
    """
    columns = updates.columns
    if warehouse.exists(layer, name):
        stored = warehouse.read(layer, name, updates.schema).select(*columns)
        merged = stored.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates)
    else:
        merged = updates
    warehouse.replace(merged, layer, name)
