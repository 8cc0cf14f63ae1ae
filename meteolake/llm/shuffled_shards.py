"""Shuffle a corpus into shards whose every place can be computed.

Documents are numbered by doc_id. A Feistel network, keyed by a seed, permutes
the numbers 0 to n - 1; numbers that leave that range are sent through it again
until they return (cycle walking). Permuted number p lies in shard p mod k at
slot p div k, so shard sizes differ by one row at most, nothing needs to be
stored to find a document, and the same seed gives the same order on any
cluster. ``row_at`` goes the other way, from shard and slot to row number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.numbering import numbered
from meteolake.llm.textscan import documents

SHARDS = 24
SEED = 20_240
ROUNDS = 6
FRAMING_BYTES = 8  # stored beside every text


def _mix(values: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit hash of each value under a key."""
    mixed = values + np.uint64(key * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def permute(numbers: np.ndarray, size: int, seed: int = SEED, inverse: bool = False) -> np.ndarray:
    """The place of each number below ``size`` in a seeded permutation of 0 to size - 1, or its ``inverse``."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [seed * ROUNDS + r for r in range(ROUNDS)]

    def step(values: np.ndarray) -> np.ndarray:
        high, low = values >> half, values & mask
        for key in reversed(keys) if inverse else keys:
            if inverse:
                high, low = low ^ (_mix(high, key) & mask), high
            else:
                high, low = low, high ^ (_mix(low, key) & mask)
        return high << half | low

    placed = step(np.asarray(numbers).astype(np.uint64))
    while (beyond := placed >= size).any():
        placed[beyond] = step(placed[beyond])
    return placed.astype(np.int64)


def row_at(shard: int, slot: int, size: int, shards: int = SHARDS, seed: int = SEED) -> int:
    """The row number, in doc_id order, of the document at a slot of a shard."""
    return int(permute(np.array([slot * shards + shard]), size, seed, inverse=True)[0])


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """(doc_id, size, text_crc32, row_number, shard, slot) for every row of ``docs``.

    Rows with equal doc_id follow each other by checksum and size and get places
    of their own; a null doc_id comes first. A null text counts as empty. An empty table gives no
    rows. Only doc_id, size and checksum are shuffled, never the text.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + FRAMING_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = numbered(rows.checkpoint(), "doc_id", "text_crc32", "size").checkpoint()
    size = rows.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), size, seed))

    placed = rows.withColumn("place", place("row_number"))
    return placed.select(*rows.columns, (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write ``docs``, whose doc_id must be unique, to ``folder`` as one subfolder per shard, its files in slot order.

    A shard is written by as many tasks as its size needs, so few shards do not limit the cluster.
    """
    placed = assign_shards(docs, shards, seed).select("doc_id", "shard", "slot")
    ordered = docs.drop("shard", "slot").join(placed, "doc_id").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)


def assign_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document: row counts are even, so adding a shard moves rows everywhere."""
    placed = assign_shards(documents(spark, data_dir))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
