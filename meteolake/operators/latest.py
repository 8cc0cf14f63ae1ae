"""Top-1 per key without a window.

``latest_per_key`` keeps, for each key, the row whose ordering columns are
greatest (compared left to right, NULL lowest). It is a grouped ``max`` over a
struct, so Spark aggregates partially before the shuffle: each map task sends
at most one row per key, and a key that holds a third of all rows costs no
more in the exchange than any other. A window with ``row_number`` would
instead sort every row of a key inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_named(expr: str | Column, i: int) -> tuple[Column, str]:
    if isinstance(expr, str):
        return F.col(expr), expr
    return expr, f"_order{i}"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values.

    ``order`` holds column names or expressions (negate an expression to prefer
    the smallest). Remaining ties are broken by the carried columns in their
    order, so the result never depends on row order. ``carry`` defaults to all
    columns not in ``keys``; the output has ``keys`` then ``carry``.
    """
    keys = list(keys)
    if carry is None:
        carry = [c for c in df.columns if c not in keys]
    fields: list[Column] = []
    names: list[str] = []
    for i, expr in enumerate(order):
        col, name = _as_named(expr, i)
        fields.append(col.alias(f"f{len(fields)}"))
        names.append(name)
    for name in carry:
        if name not in names:
            fields.append(F.col(name).alias(f"f{len(fields)}"))
            names.append(name)
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(
        *keys, *[F.col("_best")[f"f{names.index(name)}"].alias(name) for name in carry]
    )
