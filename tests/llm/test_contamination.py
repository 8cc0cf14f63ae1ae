"""Benchmark passages against a direct search over every window of every item."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from meteolake.llm import contamination
from meteolake.llm.contamination import FmIndex, benchmark_spans, contamination_report, contamination_report_job

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def expected_report(docs: dict, items: list[tuple[object, str | None]]) -> dict:
    windows: dict[tuple, set[str]] = {}
    for name, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).update([] if name is None else [str(name)])
    lengths = sorted({len(w) for w in windows})
    out = {}
    for key, text in docs.items():
        words, hit, owners = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i : i + n])) in windows:
                    hit |= set(range(i, i + n))
                    owners |= windows[w]
        out[key] = (len(words), len(hit), len(owners), hashlib.sha256(",".join(sorted(owners)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words))
    return out


def as_dict(report) -> dict:
    return {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in report.collect()}


PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix potions"
DOCS = {
    1: None,
    2: "",
    3: PASSAGE,
    4: f"Before. {PASSAGE.upper()}!! after {PASSAGE} and {PASSAGE}",
    5: "short item",
    6: "short",
    7: "x " * 30_000 + PASSAGE,
    8: "item short item short item",
    9: PASSAGE.replace("wizards", "witches"),
    10: "naïve 漢字 42",
}
ITEMS = [(10, PASSAGE), (9, PASSAGE + " daily"), (9, PASSAGE), (None, "short item"), (3, "naïve 漢字"), (4, ""), (5, None), (6, "...")]


def tables(spark):
    docs = spark.createDataFrame([(k, t, 1) for k, t in DOCS.items()], "doc_id long, text string, items int")
    return docs, spark.createDataFrame([(i, t, "x") for i, t in ITEMS], "item_id long, text string, spans string")


def test_odd_rows_match_direct_search(spark):
    assert as_dict(contamination_report(*tables(spark))) == expected_report(DOCS, ITEMS)


def test_benchmark_in_blocks_gives_the_same_spans(spark, monkeypatch):
    docs, items = tables(spark)
    whole = {r.doc_id: r for r in benchmark_spans(docs, items).collect()}
    repeated = docs.unionByName(docs.limit(3)).unionByName(docs.limit(2).withColumn("text", F.lit("other text")))
    rows = sorted(benchmark_spans(repeated, items).collect(), key=str)
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 60)
    assert {r.doc_id: r for r in benchmark_spans(docs, items).collect()} == whole
    assert sorted(benchmark_spans(repeated, items).collect(), key=str) == rows and len(rows) == len(whole) + 5


def test_whole_table_matches_direct_search(spark, sf001):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").select(*(("doc_id", "text") if name == "documents" else ("item_id", "text"))).collect()]
    found = as_dict(contamination_report_job(spark, sf001))
    assert found == expected_report(dict(read("documents")), read("benchmark"))
    assert any(r[4] for r in found.values())


def test_empty_tables(spark):
    docs, items = tables(spark)
    assert contamination_report(docs.limit(0), items).collect() == []
    assert all(r[1] == 0 for r in as_dict(contamination_report(docs, items.limit(0))).values())


def test_index_counts_and_locates_every_phrase():
    rng = np.random.default_rng(0)
    text = np.r_[rng.integers(1, 5, 400), 0]
    index = FmIndex(text)
    for n in (1, 2, 5):
        for phrase in rng.integers(1, 6, (40, n)):
            low, high = index.search(phrase[None, :], np.array([n]))
            found = sorted(index.locate(np.arange(low[0], high[0])).tolist())
            assert found == [i for i in range(401 - n) if (text[i : i + n] == phrase).all()]
