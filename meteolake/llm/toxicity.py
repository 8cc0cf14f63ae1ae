"""Toxicity scoring with a misspelling-tolerant lexicon.

The lexicon is learned from labelled documents: words, and stems with any
ending, that toxic texts use in many different places and clean texts do not.
Its trie is intersected with Levenshtein automata of one edit, which gives one
deterministic automaton that reads every word of a text and tells whether it
is a term, a misspelled term or neither. One letter may be missing, added,
wrong or swapped with the next. A word's first letter must be right, digits
stand for the letters they resemble, and only words and stems of five or more
letters may be misspelled, a stem not in its last letter: with that open, it
would match too many other words.

Each term found is judged in a window of words around it: a term inside
quotation marks is being quoted and counts for less than the same term used
as abuse. A logistic model turns the four counts into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.labelled import labelled_sample
from meteolake.llm.textscan import LETTERS, crc_remainder, documents, text_slices
from meteolake.sources.raw import table_path

SAMPLE_ROWS = 8_000
SHORTEST_STEM, LONGEST_STEM = 4, 12
MISSPELLED_FROM = 5
ANY_ENDING = 2
WINDOW_CHARACTERS = 60
QUOTES = '"“”„«»'
# Digits and the letters they are written for.
LOOK_ALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
# Weights before any label is seen: terms, quoted terms, misspelled terms, quoted misspelled terms, bias.
PRIOR = np.array([4.0, 1.0, 2.0, 0.5, -3.0])

FOLDED = LETTERS.copy()
for digit in "0123456789":
    FOLDED[ord(digit)] = ord(LOOK_ALIKES.get(digit, digit))


def learn_lexicon(sample: DataFrame) -> list[str]:
    """Terms from (text, label) rows; a term ending in ``*`` is a stem.

    Support is the number of different words that a term follows, so a passage
    copied into many toxic documents supports its words only once. A term is
    kept if its support is more than chance gives any of the candidates.
    """
    word_list = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != "")
    words = sample.select("label", word_list.alias("words"))
    stems = F.transform(F.sequence(F.lit(SHORTEST_STEM), F.least(F.length("word"), F.lit(LONGEST_STEM))), lambda n: F.concat(F.substr("word", F.lit(1), n), F.lit("*")))
    terms = F.explode(F.concat(F.array("word"), stems)).alias("term")
    toxic = (
        words.where("label = 1")
        .select(F.explode(F.arrays_zip("words", F.concat(F.array(F.lit("")), "words").alias("before"))).alias("w"))
        .select(F.col("w.words").alias("word"), F.col("w.before").alias("before"))
        .where(F.length("word") >= SHORTEST_STEM)
        .distinct()
        .select(terms, "before")
        .groupBy("term")
        .agg(F.count_distinct("before").alias("support"))
        .where("support >= 3")
    )
    clean = (
        words.where("label = 0").select(F.explode("words").alias("word")).where(F.length("word") >= SHORTEST_STEM)
        .groupBy("word").agg(F.count("*").alias("n")).select(terms, "n").groupBy("term").agg(F.sum("n").alias("clean"))
    )
    rows = toxic.join(clean, "term", "left").select("term", "support", F.coalesce("clean", F.lit(0)).alias("clean")).checkpoint()
    totals = dict(sample.groupBy("label").agg(F.sum(F.length("text"))).collect())
    if not totals.get(1) or not totals.get(0):
        return []
    candidates = rows.count()
    chance = math.log((totals[0] + totals[1]) / totals[1])
    least = max(3, math.log(2 * candidates + 1) / chance)
    kept = {r.term: r.support for r in rows.where((F.col("support") >= least) & (F.col("clean") * 50 <= F.col("support"))).collect()}
    return most_specific(kept)


def most_specific(support: dict[str, int]) -> list[str]:
    """Of a word and its stems, keep the longest that still has nearly all the support."""
    chosen: list[str] = []
    for term in sorted((t for t in support if t.endswith("*")), key=len):
        if any(term.startswith(c[:-1]) for c in chosen if c.endswith("*")):
            continue
        while True:
            longer = [t for t in support if support[t] >= 0.9 * support[term] and (t.startswith(term[:-1]) and len(t) == len(term) + 1 and t.endswith("*") or t == term[:-1])]
            whole = [t for t in longer if not t.endswith("*")]
            if not longer or whole:
                chosen += whole or [term]
                break
            term = longer[0]
    return sorted(set(chosen))


class TermAutomaton:
    """Deterministic automaton of all terms and their misspellings, for words side by side."""

    NEITHER, TERM, MISSPELLED = 0, 1, 2

    def __init__(self, terms: list[str]):
        trie: list[dict[str, int]] = [{}]
        whole, stem, fuzzy, fuzzy_whole, fuzzy_stem = set(), set(), set(), set(), set()
        for term in terms:
            node, letters = 0, "".join(chr(FOLDED[ord(c)]) if ord(c) < 1 << 16 else c for c in term.rstrip("*"))
            path = []
            for letter in letters:
                if letter not in trie[node]:
                    trie[node][letter] = len(trie)
                    trie.append({})
                node = trie[node][letter]
                path.append(node)
            (stem if term.endswith("*") else whole).add(node)
            if len(letters) >= MISSPELLED_FROM:
                fuzzy.update(path)
                (fuzzy_stem if term.endswith("*") else fuzzy_whole).add(node)
        alphabet = sorted({c for children in trie for c in children})
        self.letter = np.full(1 << 16, len(alphabet), np.int32)
        for i, c in enumerate(alphabet):
            self.letter[ord(c)] = i
        self.width = len(alphabet) + 1

        # A state is a node with 0 or 1 edits, with the letter still due after a swap, or
        # with ANY_ENDING after a misspelled stem.
        def closure(states: set[tuple[int, int | str]]) -> frozenset:
            # A lexicon letter may be missing from the word, but not the first.
            skipped = {(child, 1) for node, edits in states if not edits and node for child in trie[node].values() if child in fuzzy}
            return frozenset(s for s in states | skipped if s[1] == 0 or (s[0], 0) not in states)

        start = closure({(0, 0)})
        number, waiting, rows, self.verdict = {frozenset(): 0, start: 1}, [start], {0: [0] * self.width}, [self.NEITHER, self.NEITHER]
        while waiting:
            current = waiting.pop()
            rows[number[current]] = row = []
            for letter in [*alphabet, None]:
                after: set[tuple[int, int | str]] = set()
                for node, edits in current:
                    if edits == ANY_ENDING:
                        after.add((node, edits))
                        continue
                    if isinstance(edits, str):
                        if edits == letter:
                            after.update((node, e) for e in ([1, ANY_ENDING] if node in fuzzy_stem else [1]))
                        continue
                    if node in stem and edits == 0:
                        after = {(node, 0)}
                        break
                    if letter in trie[node]:
                        after.add((trie[node][letter], edits))
                        if edits and trie[node][letter] in fuzzy_stem:
                            after.add((trie[node][letter], ANY_ENDING))
                    if not edits and node in fuzzy:
                        after.add((node, 1))
                        after.update((child, 1) for child in trie[node].values() if child in fuzzy)
                        after.update((trie[child][letter], due) for due, child in trie[node].items() if due != letter and letter in trie[child])
                after = {(n, e) for n, e in after if not e or n in fuzzy}
                if (target := closure(after)) not in number:
                    number[target] = len(number)
                    waiting.append(target)
                    exact = any(e == 0 and n in whole | stem for n, e in target)
                    self.verdict.append(self.TERM if exact else self.MISSPELLED if any(e == ANY_ENDING or e == 1 and n in fuzzy_whole for n, e in target) else self.NEITHER)
                row.append(number[target])
        self.verdict = np.array(self.verdict)
        self.table = np.array([rows[i] for i in range(len(number))], np.int32).ravel()

    def judge(self, letters: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For the words letters[start:end]: term, misspelled term or neither."""
        symbols = self.letter[letters]
        state = np.ones(len(start), np.int32)
        live, step = np.arange(len(start)), 0
        while len(live):
            state[live] = after = self.table[state[live] * self.width + symbols[start[live] + step]]
            step += 1
            live = live[(after > 0) & (start[live] + step < end[live])]
        return self.verdict[state]


def count_terms(automaton: TermAutomaton, texts: list[str]) -> np.ndarray:
    """[text, kind]: terms, quoted terms, misspelled terms, quoted misspelled terms."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    codes = np.where(codes > 0xFFFF, 0xFFFF, codes)
    letters = FOLDED[codes]
    inside = np.r_[False, letters > 0, False]
    start, end = np.flatnonzero(inside[1:-1] & ~inside[:-2]), np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    verdict = automaton.judge(letters, start, end)
    hit = np.flatnonzero(verdict)
    edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
    document = np.searchsorted(edges, start[hit], "right") - 1
    marks = np.flatnonzero(np.isin(codes, [ord(c) for c in QUOTES]))
    # A term is quoted between an odd number of marks since its text began and a closing mark nearby.
    before = np.searchsorted(marks, start[hit])
    opened = (before - np.searchsorted(marks, edges[document])) % 2 == 1
    near = np.r_[-WINDOW_CHARACTERS - 1, marks, len(codes) + WINDOW_CHARACTERS]
    quoted = opened & (start[hit] - near[before] <= WINDOW_CHARACTERS) & (near[before + 1] - end[hit] <= WINDOW_CHARACTERS) & (near[before + 1] < edges[document + 1])
    kind = 2 * (verdict[hit] - 1) + quoted
    return np.bincount(document * 4 + kind, minlength=4 * len(texts)).reshape(-1, 4)


def fit_scores(counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic weights of the logarithmic counts, held near PRIOR where the labels say little."""
    x = np.c_[np.log2(counts + 1), np.ones(len(counts))]
    weights = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - labels) + (weights - PRIOR)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(5), gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(sample: DataFrame):
    """A function from texts to (scores, term counts), learned from (text, label) rows.

    Without labels of both classes no term is known, and all texts get the
    lowest score.
    """
    sample = sample.where("label is not null").select(F.col("label").cast("int").alias("label"), F.coalesce("text", F.lit("")).alias("text")).checkpoint()
    automaton = sample.sparkSession.sparkContext.broadcast(TermAutomaton(learn_lexicon(sample)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches):
            counts = count_terms(automaton.value, rows.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([rows.column("label"), *(pa.array(c) for c in counts.T)], ["label", "a", "b", "c", "d"])

    measured = sample.mapInArrow(measure, "label int, a long, b long, c long, d long").toPandas().to_numpy(np.float64)
    weights = fit_scores(measured[:, 1:], measured[:, 0])

    def score(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts = count_terms(automaton.value, text.fill_null("").to_pylist())
        return 1 / (1 + np.exp(-(np.log2(counts + 1) @ weights[:4] + weights[4]))), counts.sum(axis=1)

    return score


def score_toxicity(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """(doc_id, score, n_terms) for every document; a score of 0.5 or more is toxic.

    ``sample`` has (text, label). Null and empty texts have no terms and get
    the lowest score. Other columns are ignored.
    """
    judge = fit_toxicity(sample)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), *map(pa.array, judge(rows.column("text")))], ["doc_id", "score", "n_terms"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, n_terms long")


def drop_toxic(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """The documents, with all their columns, that score below 0.5."""
    judge = fit_toxicity(sample)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches):
            yield rows.filter(pa.array(judge(rows.column("text"))[0] < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    held_out = crc_remainder("doc_id", 5) == 0
    scored = score_toxicity(docs, labelled_sample(docs, labels, "toxic", ~held_out, SAMPLE_ROWS))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_terms")


def score_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the table."""
    return score_documents(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))
