"""Odd rows, direct computations and held-out accuracy of the text operators. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import uuid
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meteolake.llm import class_model, fingerprints, language, quality, toxicity
from meteolake.llm.token_rollup import TokenRollup, read_ranks

SCHEMA = "doc_id long, text string, lang string, source string, score string, label string"
ODD = [None, "", " \n ", "x", "same text here", "same text here", "漢字 🙂 é", "word " * 30_000]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, None if i % 3 else "en", None, "clash", None) for i, t in enumerate(ODD)], SCHEMA)


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}


def remainder(doc_id: int, modulus: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % modulus


def test_classifiers_on_odd_and_empty_tables(spark, odd):
    sample = spark.createDataFrame([(1, "you idiot", 1), (2, "good day", 0), (3, None, 0), (4, "", None)], "doc_id long, text string, label int")
    for score in (toxicity.score_toxicity, quality.score_quality):
        for learned in (sample, sample.limit(0)):
            found = {r.doc_id: r.score for r in score(odd, learned).collect()}
            assert len(found) == len(ODD) and all(0 <= s <= 1 for s in found.values()) and found[4] == found[5]
        assert score(odd.limit(0), sample).collect() == []
    assert toxicity.drop_toxic(odd, sample).columns == odd.columns


def test_classifiers_separate_held_out_labels(spark, sf001):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    for job, label, least in ((quality.score_quality_job, "quality", 0.95), (toxicity.score_toxicity_job, "toxic", 0.9)):
        held = [(r.predicted, labels[r.doc_id][label]) for r in job(spark, sf001).collect() if r.held_out and r.doc_id in labels]
        assert sum(p == y for p, y in held) / len(held) >= least


def test_terms_are_found_misspelled_and_quoted():
    automaton = toxicity.TermAutomaton(["moron", "vequ*", "scum"])
    count = lambda text: toxicity.count_terms(automaton, [text])[0].tolist()
    assert count("Moron, m0ron! vequxyz scum") == [4, 0, 0, 0]
    assert count("morom maron moroon moon oron scam") == [0, 0, 4, 0]
    assert count('he said "you moron" and left') == [0, 1, 0, 0]
    assert count('"fine" you moron "fine"') == [1, 0, 0, 0]


def test_languages(spark, odd, sf001, texts):
    found = {r.doc_id: r for r in language.identify_languages(odd, odd).collect()}
    assert [found[i].lang_pred for i in range(3)] == ["und"] * 3 and found[4].lang_pred == "en"
    assert {r.lang_pred for r in language.identify_languages(odd, odd.limit(0)).collect()} == {"und"}
    held = [r.lang_pred == texts[r.doc_id].lang for r in language.identify_languages_job(spark, sf001).collect() if r.held_out]
    assert sum(held) / len(held) >= 0.97


def test_automaton_accepts_exactly_the_substrings():
    text = [0, 1, 0, 0, 1, 2, 0, 1, 0]
    table = language.suffix_automaton(text, 3)
    parts = {tuple(text[i:j]) for i in range(9) for j in range(i + 1, 10)}
    words = [(a, b, c, d)[:n] for a in range(3) for b in range(3) for c in range(3) for d in range(3) for n in range(1, 5)]
    for word in words:
        state = 0
        for symbol in word:
            state = table[state, symbol] if state >= 0 else -1
        assert (state >= 0) == (word in parts)


def test_fingerprints(spark, odd, sf001, texts):
    for docs in (texts, {r.doc_id: r for r in odd.collect()}):
        frame = odd if len(docs) == len(ODD) else spark.read.parquet(f"{sf001}/documents.parquet")
        found = {r.doc_id: r for r in fingerprints.fingerprint_documents(frame).collect()}
        order = sorted(docs, reverse=True)
        for key, after in zip(order, [*order[1:], order[0]], strict=True):
            text, following = docs[key].text or "", docs[after].text or ""
            edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
            assert (found[key].n_chars, found[key].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert (found[key].fingerprint == found[key].edited_fingerprint) == (text == edited)
    assert fingerprints.fingerprint_documents(odd.limit(0)).collect() == []


def test_common_extension_is_the_longest():
    a, b = fingerprints.PrefixHashes("xxabcdefg"), fingerprints.PrefixHashes("abcdeFg")
    assert (a.common_extension(2, b, 0), a.common_extension(0, b, 0)) == (5, 0)


@pytest.mark.parametrize("whole_counts", [True, False])
def test_language_model_counts(spark, sf001, texts, monkeypatch, whole_counts):
    if not whole_counts:
        monkeypatch.setattr(class_model, "BROADCAST", 500)  # most words then meet their counts in a join
    words = {i: re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (r.text or "").encode())) for i, r in texts.items()}
    seen = Counter(w for i, ws in words.items() if remainder(i, 7) != 2 for w in [*ws, b" end"])
    total, kinds, base, score = sum(seen.values()), len(seen), 0.0, 0.0
    rows = class_model.log_probabilities_job(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*words[r.doc_id], b" end"]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(tokens), sum(w in seen for w in tokens), total, remainder(r.doc_id, 7) == 2)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + kinds + 1)) for w in tokens))
        if r.held_out:
            base, score = base + r.base_score, score + r.score
    assert score > base


def test_exchange_ends_only_when_no_symbol_gains_by_moving():
    rng, size, classes = np.random.default_rng(3), 200, 8
    hidden = rng.integers(0, 20, size)
    follows = rng.dirichlet(np.full(20, 0.3), 20)[hidden][:, hidden] / np.arange(1, size + 1)
    pairs = np.zeros((class_model.SYMBOLS, class_model.SYMBOLS))
    pairs[:size, :size] = rng.poisson(follows * 30)
    group = class_model.exchange_classes(pairs, classes)[:size]

    def likelihood(group):
        member = np.eye(classes)[group]
        table = member.T @ pairs[:size, :size] @ member
        entropy = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return entropy(table) - entropy(table.sum(axis=0)) - entropy(table.sum(axis=1))

    best = likelihood(group)
    for symbol in np.flatnonzero(pairs[:size].any(axis=1)):
        for other in range(classes):
            moved = group.copy()
            moved[symbol] = other
            assert likelihood(moved) <= best + 1e-4


def test_language_model_on_odd_tables(spark, odd):
    assert {r.n_tokens for r in class_model.log_probabilities(odd, odd.limit(0)).collect()} == {1, 2, 4, 30_001}
    assert all(r.score < 0 for r in class_model.log_probabilities(odd, odd).collect())
    assert class_model.log_probabilities(odd.limit(0), odd).collect() == []


def test_token_rollup(spark, tmp_path):
    rollup, ranks = TokenRollup(spark, str(tmp_path / uuid.uuid4().hex)), read_ranks("byte_bpe_50k")
    docs = lambda *rows: spark.createDataFrame(list(rows), "doc_id long, text string, source string, lang string")
    gone = lambda *ids: spark.createDataFrame([(i,) for i in ids], "doc_id long")
    totals = lambda: {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in rollup.totals().collect()}
    assert totals() == {}
    first = docs((1, "a b c", "s", "en"), (2, "a b", "s", None), (3, None, "t", "en"), (1, "a b c", "s", "en"))
    assert rollup.commit("1", first, gone(), "v1", ranks) and not rollup.commit("1", first, gone(), "v1", ranks)
    assert totals() == {("s", "en", "v1"): (1, 3), ("s", None, "v1"): (1, 2), ("t", "en", "v1"): (1, 0)}
    rollup.commit("2", docs((1, "a", "t", "en")), gone(2, 99), "v2", ranks)
    assert totals() == {("t", "en", "v2"): (1, 1), ("t", "en", "v1"): (1, 0)}


def test_pipeline(spark, sf0001):
    import corpus_pipeline

    found = corpus_pipeline.run(spark, sf0001).collect()
    assert 100 < len(found) < 200 and all(r.lossless for r in found)
