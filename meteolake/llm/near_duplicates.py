"""SimHash near-duplicate detection with BK-trees.

A document's fingerprint has a bit set where more than half of the XXH64
hashes of its word shingles have it. Fingerprints that differ in few bits are
linked, and linked documents form a component named by its smallest doc_id.

Candidates: the 64 bits fall into ``radius + 2`` blocks; two fingerprints
within the radius agree on at least two whole blocks, so sharing one of the
block pairs is necessary. The distinct fingerprints under one block pair form
a shard with a BK-tree of its own, whose children are keyed by their Hamming
distance to the parent; a search follows only the edges within the radius. A
search takes what it finds out of the tree, so a large group of near copies
costs about one visit per member and gives one link per member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.textscan import documents, scan_words, text_slices
from meteolake.operators.components import connected_components

HASH_SEED = 42


def shingle_hashes(words, documents: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``size`` words joined by single spaces, and its document.

    A document with fewer words, but at least one, has one run of all its words.
    """
    lengths = words.end - words.start
    place = np.cumsum(lengths + 1) - lengths - 1
    spaced = np.full(int((lengths + 1).sum()), 0x20, np.uint8)
    inner = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    spaced[np.repeat(place, lengths) + inner] = words.text[np.repeat(words.start, lengths) + inner]
    counts = words.per_document(documents)
    first_word = np.cumsum(counts) - counts
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    document = np.repeat(np.arange(documents), runs)
    first = np.arange(int(runs.sum())) - np.repeat(np.cumsum(runs) - runs, runs) + first_word[document]
    last = np.minimum(first + size, (first_word + counts)[document]) - 1
    text, digest = spaced.tobytes(), xxhash.xxh64_intdigest
    spans = zip(place[first].tolist(), (place[last] + lengths[last]).tolist(), strict=True)
    return np.fromiter((digest(text[a:b], HASH_SEED) for a, b in spans), np.uint64, len(first)), document


def majority_bits(hashes: np.ndarray, document: np.ndarray, documents: int) -> np.ndarray:
    """Per document the 64 bits that more than half of its hashes have set."""
    out = np.zeros(documents, np.uint64)
    if len(hashes):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        present, first, counts = np.unique(document, return_index=True, return_counts=True)
        ones = np.add.reduceat(bits, first, axis=0, dtype=np.int64)
        out[present] = np.packbits(2 * ones > counts[:, None], axis=1).view(">u8").ravel()
    return out


def simhash(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer); no words give 0."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            hashes, document = shingle_hashes(scan_words(data, offsets), rows.num_rows, shingle_words)
            bits = majority_bits(hashes, document, rows.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(bits)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(fingerprints, "doc_id long, fingerprint long")


class BkTree:
    """Distinct integers, each child keyed by its Hamming distance to its parent."""

    def __init__(self, values: list[int]):
        self.root: list | None = [values[0], {}, True] if values else None  # value, children, still present
        for value in values[1:]:
            node = self.root
            while (child := node[1].get(distance := (value ^ node[0]).bit_count())) is not None:
                node = child
            node[1][distance] = [value, {}, True]

    def take(self, value: int, radius: int) -> list[int]:
        """Remove and return all members within ``radius`` of ``value``; emptied branches are cut off."""
        found: list[int] = []
        visited: list[tuple[list | None, int, list]] = []
        waiting = [(None, 0, self.root)] if self.root else []
        while waiting:
            parent, edge, node = waiting.pop()
            visited.append((parent, edge, node))
            distance = (value ^ node[0]).bit_count()
            if node[2] and distance <= radius:
                node[2] = False
                found.append(node[0])
            waiting += [(node, key, child) for key, child in node[1].items() if abs(key - distance) <= radius]
        for parent, edge, node in reversed(visited):
            if not node[2] and not node[1]:
                if parent is None:
                    self.root = None
                else:
                    del parent[1][edge]
        return found


def star_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links (member, first member) that connect exactly what chains of steps within ``radius`` connect."""
    tree = BkTree(values)
    while tree.root:
        frontier = tree.take(hub := _present(tree.root), 0)
        while frontier:
            found = tree.take(frontier.pop(), radius)
            frontier += found
            yield from ((value, hub) for value in found)


def _present(node: list) -> int:
    waiting = [node]
    while not (node := waiting.pop())[2]:
        waiting += node[1].values()
    return node[0]


def fingerprint_links(members: DataFrame, radius: int) -> DataFrame:
    """(src, dst) links between the ``id`` of distinct ``fingerprint`` values within ``radius`` bits."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])
    shards = (
        members.select("id", "fingerprint", F.posexplode(keys).alias("pair", "bits"))
        .repartition("pair", "bits")
        .sortWithinPartitions("pair", "bits", "fingerprint")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            block = np.stack([batch.column(c).cast(pa.int64()).to_numpy(zero_copy_only=False) for c in ("pair", "bits", "fingerprint", "id")])
            block = block if rest is None else np.concatenate([rest, block], axis=1)
            starts = np.flatnonzero(np.r_[True, (block[:2, 1:] != block[:2, :-1]).any(axis=0)]) if block.shape[1] else []
            if len(starts):
                yield from _links_of(block[:, : starts[-1]], starts, radius)
                rest = block[:, starts[-1] :]
        if rest is not None:
            yield from _links_of(rest, np.zeros(1, np.int64), radius)

    return shards.mapInArrow(link, "src long, dst long")


def _links_of(block: np.ndarray, starts: np.ndarray, radius: int) -> Iterator[pa.RecordBatch]:
    ends = np.r_[starts[1:], block.shape[1]]
    shared = ends - starts > 1
    source, target = [], []
    for a, b in zip(starts[shared].tolist(), ends[shared].tolist(), strict=True):
        ids = dict(zip(block[2, a:b].view(np.uint64).tolist(), block[3, a:b].tolist(), strict=True))
        for value, hub in star_links(list(ids), radius):
            source.append(ids[value])
            target.append(ids[hub])
    if source:
        yield pa.RecordBatch.from_arrays([pa.array(source, pa.int64()), pa.array(target, pa.int64())], ["src", "dst"])


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    component_id is the smallest doc_id reachable over links of at most
    ``radius`` bits, the document itself included. Null and empty texts have
    fingerprint 0 and are linked like any other. Equal fingerprints are one
    member from the start, however many documents share them. Other columns
    are ignored.
    """
    prints = simhash(docs, shingle_words).checkpoint()
    members = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    links = fingerprint_links(members, radius).distinct().checkpoint()
    linked = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    labels = connected_components(linked, links)
    named = members.join(labels, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near-duplicate documents, with fingerprints in hexadecimal."""
    found = near_duplicates(documents(spark, data_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
