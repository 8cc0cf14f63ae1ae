"""Document fingerprints from prefix polynomial hashes.

The hashes of all prefixes of a text, kept modulo two primes, give the hash of
any span by one subtraction. So two spans can be compared, and the longest
common extension of two positions found by binary search, without reading the
text again. A fingerprint holds the hash of the whole text and short tags of
its beginnings and endings at lengths that grow by a third; two fingerprints
are compared by searching these tags for how far the texts agree from either
side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from meteolake.llm.textscan import documents

PRIMES = np.array([[2147483647], [2147483629]], np.uint64)
BASE = 1_000_003


@lru_cache(maxsize=2)
def _powers(size: int, inverse: bool = False) -> np.ndarray:
    """Powers of BASE, or of its inverse, modulo each prime."""
    base = np.array([[pow(BASE, -1 if inverse else 1, int(p))] for p in PRIMES[:, 0]], np.uint64)
    out = np.ones((2, 1), np.uint64)
    while out.shape[1] < size:
        out = np.concatenate([out, out * base % PRIMES], axis=1)
        base = base * base % PRIMES
    return out


@lru_cache(maxsize=1)
def ladder(size: int) -> np.ndarray:
    """Lengths at which a text's beginning and ending are tagged."""
    steps = [1]
    while steps[-1] < size:
        steps.append(steps[-1] + max(1, steps[-1] // 3))
    return np.array(steps)


class PrefixHashes:
    """Hashes of all prefixes of a text, by code points."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.sums = np.zeros((2, self.size + 1), np.uint64)
        np.cumsum(codes * _powers(_room(self.size))[:, : self.size] % PRIMES, axis=1, out=self.sums[:, 1:])

    def span(self, start, end) -> np.ndarray:
        """Hash of text[start:end], wherever it stands; start and end may be arrays."""
        start, end = np.atleast_1d(start), np.atleast_1d(end)
        return (self.sums[:, end] - self.sums[:, start]) % PRIMES * _powers(_room(self.size), True)[:, start] % PRIMES

    def common_extension(self, at: int, other: PrefixHashes, other_at: int) -> int:
        """How many characters the two texts share from these positions on."""
        low, high = 0, min(self.size - at, other.size - other_at)
        while low < high:
            middle = (low + high + 1) // 2
            if (self.span(at, at + middle) == other.span(other_at, other_at + middle)).all():
                low = middle
            else:
                high = middle - 1
        return low


def _room(size: int) -> int:
    return 1 << max(17, size.bit_length())


class Joined:
    """The first ``keep`` characters of one text followed by the first ``take`` of another, without a scan."""

    def __init__(self, first: PrefixHashes, keep: int, second: PrefixHashes, take: int):
        self.first, self.keep, self.second, self.take = first, keep, second, take
        self.size = keep + take

    def span(self, start, end) -> np.ndarray:
        start, end = np.broadcast_arrays(np.atleast_1d(start), np.atleast_1d(end))
        cut = np.clip(self.keep, start, end)
        left = self.first.span(np.minimum(start, self.keep), np.minimum(cut, self.keep))
        right = self.second.span(np.maximum(cut - self.keep, 0), np.maximum(end - self.keep, 0))
        return (left + right * _powers(_room(self.size))[:, cut - start]) % PRIMES


@dataclass
class Fingerprint:
    size: int
    whole: int
    beginnings: np.ndarray
    endings: np.ndarray

    @classmethod
    def of(cls, text: PrefixHashes | Joined) -> Fingerprint:
        lengths = ladder(1 << 40)
        lengths = lengths[: np.searchsorted(lengths, text.size, "right")]
        zero = np.zeros(len(lengths), np.int64)
        hashes = text.span(np.r_[0, zero, text.size - lengths], np.r_[text.size, lengths, zero + text.size])
        tags = (hashes[0] ^ (hashes[1] << np.uint64(3)) ^ (hashes[0] >> np.uint64(15))).astype(np.uint16)
        return cls(text.size, int(hashes[0, 0]) << 31 | int(hashes[1, 0]), tags[1 : len(lengths) + 1], tags[len(lengths) + 1 :])

    def __str__(self) -> str:
        return f"{self.size:x}.{self.whole:016x}.{self.beginnings.tobytes().hex()}.{self.endings.tobytes().hex()}"

    def likeness(self, other: Fingerprint) -> float:
        """Share of the longer text that agrees from its beginning or its end on; 1 for equal texts."""
        if (self.size, self.whole) == (other.size, other.whole):
            return 1.0
        shorter, longer = sorted((self.size, other.size))
        agreed = sum(_agreed(a, b, shorter) for a, b in ((self.beginnings, other.beginnings), (self.endings, other.endings)))
        return min(agreed, shorter, longer - 1) / longer if longer > 1 else 0.0


def _agreed(a: np.ndarray, b: np.ndarray, limit: int) -> float:
    """Estimated common length: binary search for the last equal tag, then the middle of the next step."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high) // 2
        low, high = (middle + 1, high) if a[middle] == b[middle] else (low, middle)
    if not low:
        return 0.0
    steps = ladder(1 << 40)
    return (steps[low - 1] + min(steps[low] - 1, limit)) / 2


COLUMNS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare them.

    In the edited form the last third of the characters is replaced by as many
    (or all) from the start of the next document in descending order of
    doc_id; the first follows the last. A null text is empty, and empty texts
    are alike. Rows that repeat a doc_id follow each other by a hash of their
    text. Other columns are ignored.

    Documents are dealt to ranges of doc_id that end at existing ids, so every
    range knows its neighbour's first document and gets a copy of just that
    one; each text is shuffled once.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges + 1)], max(10_000, 20 * ranges))).first()[0]
    ends = np.unique(np.array(ends or [0], np.int64))

    @pandas_udf("array<long>")
    def ranges_of(doc_id):
        """The range of a document; one that begins a range also serves the range above it."""
        own = np.searchsorted(ends, doc_id.to_numpy())
        begins = ends[own] == doc_id.to_numpy()
        return type(doc_id)([[r, (r + 1) % len(ends)] if b else [r] for r, b in zip(own, begins, strict=True)])

    dealt = (
        docs.select("doc_id", "text", F.posexplode(ranges_of("doc_id")).alias("borrowed", "range"))
        .repartition("range")
        .sortWithinPartitions("range", "borrowed", F.desc("doc_id"), F.xxhash64("text"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for doc_id, text, borrowed, part in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "borrowed", "range")), strict=True):
                hashes = PrefixHashes(text)
                current = (doc_id, text, borrowed, part, hashes, Fingerprint.of(hashes))
                if last and not last[2] and last[3] == part:
                    out.append(_compared(last, current))
                last = current
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], [c.split()[0] for c in COLUMNS.split(", ")])

    return dealt.mapInArrow(compare, COLUMNS)


def _compared(document: tuple, following: tuple) -> tuple:
    doc_id, text, _, _, hashes, own = document
    cut = hashes.size // 3
    keep, take = hashes.size - cut, min(cut, following[4].size)
    edited = Fingerprint.of(Joined(hashes, keep, following[4], take))
    digest = hashlib.sha256((text[:keep] + following[1][:take]).encode()).hexdigest()
    return doc_id, hashes.size, digest, str(own), str(edited), own.likeness(edited), own.likeness(following[5])


def fingerprint_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document of the table."""
    return fingerprint_documents(documents(spark, data_dir))
