"""Missing-value codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_sentinels(df: DataFrame, columns: Sequence[str], sentinel: float) -> DataFrame:
    """Replace values exactly equal to ``sentinel`` by NULL in ``columns``; rows are kept."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(sentinel)) for c in columns})
