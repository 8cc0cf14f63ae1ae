"""Shards, manifest and conversation trie against direct computations. All texts are made up."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.llm import conversation_trie, dataset_manifest, shuffled_shards

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, row_number string, shard string"


def made_up(texts, langs=("en", None, "é", "de")):
    return [(i, t, langs[i * i % 7 % len(langs)], None if i % 5 else "web", None if t is None else len(t), "clash", "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "A", "same", "same", "漢字 🙂", "Word " * 30_000, *[f"Text {i}" for i in range(4_500)]]
    return spark.createDataFrame(made_up(texts), DOCS)


def test_permutation_is_one_to_one_and_invertible():
    for size in (1, 2, 3, 7, 24, 1_000, 4_097):
        placed = shuffled_shards.permute(np.arange(size), size)
        assert sorted(placed.tolist()) == list(range(size))
        assert shuffled_shards.permute(placed, size, inverse=True).tolist() == list(range(size))
    assert (shuffled_shards.permute(np.arange(1_000), 1_000, seed=1) != shuffled_shards.permute(np.arange(1_000), 1_000, seed=2)).any()


def test_shards_are_even_gapless_and_computable(spark, docs, tmp_path):
    rows = shuffled_shards.assign_shards(docs.repartition(5)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert shuffled_shards.row_at(r.shard, r.slot, len(rows)) == r.doc_id  # doc_ids count from 0
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    by_id = {r.doc_id: r for r in rows}
    assert [by_id[0].size, by_id[0].text_crc32, by_id[5].size] == [8, 0, 8 + len("漢字 🙂".encode())]
    assert sorted(shuffled_shards.assign_shards(docs.coalesce(1)).collect()) == sorted(rows)
    assert shuffled_shards.assign_shards(docs.limit(0)).collect() == []
    repeated = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    assert len({(r.shard, r.slot) for r in shuffled_shards.assign_shards(repeated).collect()}) == 3

    shuffled_shards.write_shards(docs.where("doc_id < 100"), f"{tmp_path}/shards", shards=3)
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert Counter(r.shard for r in written.collect()) == {0: 34, 1: 33, 2: 33}


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    texts = [None if v is None else str(v) for v in (row.doc_id, row.source, row.lang, row.n_chars, text)]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def direct_tree(nodes):
    """Root and, for each node, the siblings on its way up; every level in full."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            run = place - place % 8
            siblings[leaf] += nodes[run:place] + nodes[place + 1 : run + 8]
        nodes, places = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [p // 8 for p in places]
    return nodes[0], siblings


def test_manifest_equals_trees_built_level_by_level(docs):
    received = docs.withColumn("received", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    found = {r.doc_id: r for r in dataset_manifest.audit(received, "received").collect()}
    rows = sorted(received.collect(), key=lambda r: r.doc_id)
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row.lang].append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: direct_tree([leaf_of(r, r.text) for r in by_lang[lang]]) for lang in langs}
    root, above = direct_tree([trees[lang][0] for lang in langs])
    assert len(found) == len(rows) and max(map(len, by_lang.values())) > dataset_manifest.BLOCK
    for lang, upper in zip(langs, above):
        for row, lower in zip(by_lang[lang], trees[lang][1]):
            r = found[row.doc_id]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf_of(row, row.text), trees[lang][0], root, digest(*lower, *upper))
            assert r.verified == (r.folded_root == root) == (row.text == row.received)


def test_manifest_of_few_rows(spark, docs):
    one = dataset_manifest.manifest(docs.where("doc_id = 1")).collect()
    assert [(r.leaf, r.witness) for r in one] == [(one[0].root, [])]
    assert dataset_manifest.manifest(docs.limit(0)).collect() == []
    repeated = spark.createDataFrame(made_up(["a"]) * 3 + [(None,) * 8], DOCS)
    assert [r.verified for r in dataset_manifest.audit(repeated, "text").collect()] == [True] * 4


def direct_trie(conversations):
    """Every node of the trie by its path, with its figures summed over all nodes below."""
    nodes = {turns[:d] for turns in conversations.values() for d in range(len(turns) + 1)}
    members = {n: sorted(c for c, turns in conversations.items() if turns[: len(n)] == n) for n in nodes}
    out = []
    for node in nodes:
        below = [n for n in nodes if n[: len(node)] == node]
        children = lambda n: sum(len(c) == len(n) + 1 and c[: len(n)] == n for c in nodes)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        out.append((len(node), members[node][0], members[node[:-1]][0] if node else None, len(members[node]), children(node), sum(not children(n) for n in below), saved, digest(ends)))
    return sorted(out, key=str)


FIGURES = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


@pytest.mark.parametrize("batch", [1, 3, 10_000])
def test_trie_equals_direct_counts(spark, batch):
    rng = random.Random(batch)
    conversations = {c: tuple(("user", "ab c"[: rng.randint(0, 4)]) for _ in range(rng.randint(0, 4))) for c in range(80)}
    conversations |= {c: conversations[7] + (("bot", "x y"),) for c in range(80, 110)}
    rows = [(c, t, role, text or None, "clash", "clash") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = conversation_trie.conversation_trie(turns.repartition(3), ids).select(FIGURES).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found), key=str) == direct_trie(conversations)


def test_trie_of_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    odd = [(1, None, None, None), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 3, None, ""), (None, 0, "user", "left out"), (3, 0, "user", "long " * 50_000)]
    found = conversation_trie.conversation_trie(spark.createDataFrame(odd, schema)).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in found) == [(0, 1, 3), (1, 1, 2), (1, 3, 1), (2, 1, 1), (3, 1, 1)]
    assert conversation_trie.conversation_trie(spark.createDataFrame([], schema)).collect() == []
