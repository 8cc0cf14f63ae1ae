"""Vectorised scanning of document text inside Spark tasks.

Arrow hands a task its documents as one buffer of UTF-8 bytes plus offsets.
The helpers here cut a batch into slices of bounded size and find the words of
a whole slice at once, so that no Python code runs per character or per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.sources.raw import table_path

SLICE_BYTES = 1 << 20
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_MULTIPLIER = 0x9E3779B97F4A7C15


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def crc_remainder(column: str, modulus: int):
    """crc32 of a key written as text, modulo ``modulus``: a fold that never moves."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, most_rows: int = 1 << 14
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches with a ``text`` column into (rows, bytes, offsets) of about ``limit`` bytes.

    A null text has no bytes. A document longer than the limit forms a slice of
    its own; no slice has more than ``most_rows`` documents.
    """
    for batch in batches:
        column = batch.column("text").cast(pa.large_string()).fill_null("")
        if not len(column):
            continue
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            last = min(last, first + most_rows)
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


def letter_table() -> np.ndarray:
    """Lower-case code point of every letter of the basic plane; 0 for all else."""
    table = np.zeros(1 << 16, np.uint16)
    for code in range(1 << 16):
        if (char := chr(code)).isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


LETTERS = letter_table()


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse, modulo 2**64."""
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    out = []
    for base in (_MULTIPLIER, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@lru_cache(maxsize=8)
def _tables(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    return inside, lower


@dataclass
class Words:
    """The words of a slice: byte ranges, document numbers and 64-bit hashes."""

    text: np.ndarray  # bytes with A-Z in lower case
    start: np.ndarray
    end: np.ndarray
    document: np.ndarray
    key: np.ndarray

    def per_document(self, documents: int) -> np.ndarray:
        return np.bincount(self.document, minlength=documents)


def scan_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE) -> Words:
    """Maximal runs of bytes outside ``separators``; A-Z count as a-z.

    A word's key is a polynomial hash of its bytes, read from one prefix-sum
    array; different words share a key with probability about 2**-64.
    """
    is_word, to_lower = _tables(separators)
    text = to_lower[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverse = _powers(1 << max(21, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    key = (sums[end] - sums[start]) * inverse[start]
    return Words(text, start, end, np.searchsorted(offsets, start, "right") - 1, key ^ (key >> np.uint64(29)))
