"""Near-duplicate components against a direct computation over all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from meteolake.llm.near_duplicates import near_duplicates, near_duplicates_job, star_links

DOCS = "doc_id long, text string, fingerprint string, id string"


def expected_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    group = dict(zip(ids, ids, strict=True))
    for start in ids:
        if group[start] != start:
            continue
        waiting = [start]
        while waiting:
            near = np.flatnonzero(np.bitwise_count(values ^ np.uint64(prints[waiting.pop()])) <= radius)
            for i in (ids[n] for n in near):
                if group[i] == i and i != start:
                    group[i] = start
                    waiting.append(i)
    return group


def test_odd_rows_match_direct_computation(spark):
    long_text = " ".join(f"w{i % 977}" for i in range(40_000))
    texts = [None, "", " \n\t", "one", "ONE", "one two three", "a b c d e f g h", "A b  c\nd e f g h", long_text, long_text + " end", "é ü 漢字 🙂 x", "same", "same", None]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    prints = {i: expected_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: f % (1 << 64) for i, (f, _) in found.items()} == prints
    assert {i: c for i, (_, c) in found.items()} == expected_components(prints, 4)


def test_whole_table_matches_direct_computation(spark, sf001):
    rows = near_duplicates_job(spark, sf001).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    assert len(rows) == len(texts)
    assert all(prints[i] == expected_fingerprint(texts[i]) for i in list(texts)[::7])
    assert {r.doc_id: r.component_id for r in rows} == expected_components(prints, 4)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_links_connect_what_all_pairs_connect(seed):
    rng = np.random.default_rng(seed)
    centres = rng.integers(0, 1 << 63, 4).tolist()
    values = sorted({c ^ sum(1 << int(b) for b in rng.integers(0, 24, rng.integers(0, 9))) for c in centres for _ in range(150)})
    expected = expected_components(dict(enumerate(values)), 4)
    place = {v: i for i, v in enumerate(values)}
    group = {v: v for v in values} | dict(star_links(values, 4))
    assert len(dict(star_links(values, 4))) == len(list(star_links(values, 4)))
    parts = lambda names: {frozenset(i for i in names if names[i] == n) for n in set(names.values())}
    assert parts({place[v]: g for v, g in group.items()}) == parts(expected)
