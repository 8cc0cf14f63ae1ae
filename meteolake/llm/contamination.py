"""Benchmark decontamination: find benchmark passages inside training documents.

A benchmark item is cut into windows of 13 consecutive words (an item of fewer
words is one window). Each task treats a slice of its documents as a shard and
builds an FM-index over it: the Burrows-Wheeler transform of the word sequence
in a wavelet matrix. All windows are then searched backwards together through
rank queries, occurrences are located from sampled suffix positions, and
overlapping occurrences merge into removal spans.

Words that no benchmark item contains cannot be part of an occurrence, nor can
a run of benchmark words shorter than the shortest window, so the index leaves
them out. Benchmarks of any size are handled in blocks: each block of at most
``BLOCK_BYTES`` of item text is broadcast and searched against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.textscan import documents, scan_words, text_slices
from meteolake.sources.raw import table_path

WINDOW = 13
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 4 << 20
# Every ASCII byte except digits and letters.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


class FmIndex:
    """Full-text index over a sequence of positive integers that ends with a single 0."""

    SAMPLE = 8

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        rank, step = symbols.astype(np.int64), 1
        while True:
            second = np.full(n, -1, np.int64)
            second[:-step] = rank[step:]
            pair = rank * (n + int(symbols.max()) + 2) + second + 1
            suffixes = np.argsort(pair, kind="stable")
            rank = np.empty(n, np.int64)
            rank[suffixes] = np.cumsum(np.r_[0, pair[suffixes][1:] != pair[suffixes][:-1]])
            if rank[suffixes[-1]] == n - 1:
                break
            step *= 2
        transform = symbols[suffixes - 1]
        self.before = np.r_[0, np.cumsum(np.bincount(symbols))]
        self.sampled = suffixes % self.SAMPLE == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.position = suffixes[self.sampled]
        self.rows = n
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (transform >> bit) & 1
            zeros = n - int(ones.sum())
            self.levels.append((bit, np.r_[0, np.cumsum(ones)], zeros))
            transform = np.r_[transform[ones == 0], transform[ones == 1]]

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` among the first ``upto`` transformed symbols."""
        low, high = np.zeros_like(upto), upto
        for bit, ones, zeros in self.levels:
            up = ((symbol >> bit) & 1).astype(bool)
            low = np.where(up, zeros + ones[low], low - ones[low])
            high = np.where(up, zeros + ones[high], high - ones[high])
        return high - low

    def symbol_at(self, row: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = ones[row + 1] > ones[row]
            symbol |= up.astype(row.dtype) << bit
            row = np.where(up, zeros + ones[row], row - ones[row])
        return symbol

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that begin with each phrase; phrases are padded at the front."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.rows, np.int64)
        for back in range(phrases.shape[1]):
            live = np.flatnonzero((lengths > back) & (low < high))
            symbol = phrases[live, -1 - back]
            known = symbol < len(self.before) - 1
            symbol = np.where(known, symbol, 0)
            low[live] = np.where(known, self.before[symbol] + self.rank(symbol, low[live]), 0)
            high[live] = np.where(known, self.before[symbol] + self.rank(symbol, high[live]), 0)
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Start of the suffix at each row: step back to the nearest sampled position."""
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        while len(walking := np.flatnonzero(~self.sampled[row])):
            symbol = self.symbol_at(row[walking])
            row[walking] = self.before[symbol] + self.rank(symbol, row[walking])
            steps[walking] += 1
        return self.position[self.sample_rank[row]] + steps


def phrase_table(items: list[tuple[object, str | None]]) -> dict:
    """Distinct windows of the items as rows of word numbers (from 2), with the items each belongs to."""
    texts = pa.RecordBatch.from_pydict({"text": pa.array([t for _, t in items], pa.string())})
    owners: dict[tuple[int, ...], set[str | None]] = {}
    names = iter(None if name is None else str(name) for name, _ in items)
    for _, data, offsets in text_slices([texts]):
        words = scan_words(data, offsets, SEPARATORS)
        edges = np.searchsorted(words.document, np.arange(len(offsets)))
        for a, b, name in zip(edges[:-1], edges[1:], names):
            keys = words.key[a:b].tolist()
            for k in range(max(1, len(keys) - WINDOW + 1) if keys else 0):
                owners.setdefault(tuple(keys[k : k + WINDOW]), set()).add(name)
    vocabulary = np.unique(np.array([k for w in owners for k in w], np.uint64))
    phrases = np.zeros((len(owners), WINDOW), np.int64)
    for i, window in enumerate(owners):
        phrases[i, WINDOW - len(window) :] = np.searchsorted(vocabulary, np.array(window, np.uint64)) + 2
    return {"vocabulary": vocabulary, "phrases": phrases, "lengths": (phrases > 0).sum(axis=1), "owners": [sorted(x for x in o if x is not None) for o in owners.values()]}


def find_windows(table: dict, keys: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences (first word, length, phrase) of the phrases in a shard's word sequence."""
    none = np.zeros(0, np.int64)
    vocabulary = table["vocabulary"]
    if not len(vocabulary) or not len(keys):
        return none, none, none
    number = np.minimum(np.searchsorted(vocabulary, keys), len(vocabulary) - 1)
    known = vocabulary[number] == keys
    begins = known & np.r_[True, ~known[:-1] | (document[1:] != document[:-1])]
    run = np.cumsum(begins) - 1
    sizes = np.bincount(run[known], minlength=run[-1] + 1) if known.any() else none
    kept = np.flatnonzero(known)
    kept = kept[sizes[run[kept]] >= table["lengths"].min()]
    if not len(kept):
        return none, none, none
    place = np.arange(len(kept)) + np.cumsum(np.r_[0, run[kept][1:] != run[kept][:-1]])
    symbols = np.ones(place[-1] + 2, np.int64)
    symbols[place], symbols[-1] = number[kept] + 2, 0
    word_at = np.zeros(len(symbols), np.int64)
    word_at[place] = kept
    index = FmIndex(symbols)
    low, high = index.search(table["phrases"], table["lengths"])
    counts = high - low
    phrase = np.repeat(np.arange(len(counts)), counts)
    row = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrase]
    return word_at[index.locate(row)], table["lengths"][phrase], phrase


def benchmark_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, spans, items): merged spans of benchmark text in every document.

    A span is a half-open range of word numbers; items are the ids of the
    benchmark items of which a window occurs, sorted as strings. Every document
    has a row: one without words or hits has empty arrays, a null text has no
    words. Repeated items count once, items without words never occur, and an
    item with a null id marks spans but is not listed. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    items = benchmark.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    schema = "doc_id long, text_key long, n_words long, spans array<struct<start: long, end: long>>, items array<string>"
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        table = docs.sparkSession.sparkContext.broadcast(phrase_table([tuple(r) for r in part.collect()]))
        hits = docs.mapInArrow(_search_shards(table), schema)
        found = hits if found is None else found.unionByName(hits)
    if blocks == 1:
        return found.drop("text_key")
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))),
        F.lit(None).cast("array<struct<start: long, end: long>>"),
        lambda done, span: F.when(done.isNull(), F.array(span))
        .when(span["start"] <= F.element_at(done, -1)["end"], F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], span["end"]).alias("end"))),
        ))
        .otherwise(F.concat(done, F.array(span))),
    )
    # Rows with the same doc_id and text have the same result, which is returned once for each.
    return found.groupBy("doc_id", "text_key").agg(
        (F.count("*") / blocks).cast("int").alias("rows"),
        F.max("n_words").alias("n_words"),
        F.coalesce(merged, F.array().cast("array<struct<start: long, end: long>>")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).select("doc_id", "n_words", "spans", "items", F.explode(F.sequence(F.lit(1), "rows"))).drop("col")


def _search_shards(table):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, SHARD_BYTES):
            words = scan_words(data, offsets, SEPARATORS)
            start, length, phrase = find_windows(table.value, words.key, words.document)
            change = np.zeros(len(words.key) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + length, -1)
            # Two hits that touch across a document edge stay apart.
            hit = np.cumsum(change)[:-1] > 0
            edge = np.r_[True, words.document[1:] != words.document[:-1]] if len(hit) else hit
            first = np.flatnonzero(hit & (edge | ~np.r_[False, hit[:-1]]))
            last = np.flatnonzero(hit & np.r_[edge[1:] | ~hit[1:], True]) + 1 if len(hit) else first
            before = np.searchsorted(words.document, np.arange(rows.num_rows))
            spans: list[list[dict]] = [[] for _ in range(rows.num_rows)]
            items: list[set[str]] = [set() for _ in range(rows.num_rows)]
            for a, b in zip(first.tolist(), last.tolist(), strict=True):
                d = words.document[a]
                spans[d].append({"start": a - int(before[d]), "end": b - int(before[d])})
            for d, p in np.unique(np.stack([words.document[start], phrase]), axis=1).T.tolist() if len(start) else []:
                items[d].update(table.value["owners"][p])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").cast(pa.int64()),
                    rows.column("text_key"),
                    pa.array(words.per_document(rows.num_rows), pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                ],
                ["doc_id", "text_key", "n_words", "spans", "items"],
            )

    return search


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, and whether these make up a twentieth or more."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return (
        benchmark_spans(docs, benchmark)
        .withColumn("n_hit", hit)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        )
    )


def contamination_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark table."""
    return contamination_report(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
