"""Class-based n-gram language model over whole documents.

Exchange clustering assigns words to classes so that the class of a word
predicts the class of the next; a text's probability is the product of class
transitions and word emissions.

Words are handled by how often the training text has them:

* the ``LEADING`` words set up the classes: they are exchanged between classes
  until none moves;
* every other word seen ``LEAST_SEEN`` times or more then moves to the class that
  suits the classes of its neighbours best, so the clustered words grow with
  the vocabulary of the corpus;
* rare and unseen words take part through their ending: the last two bytes of
  a word pick one of ``ENDINGS`` groups, and a group is clustered like a leading word. Within
  its group a word is emitted by its own discounted count, and the discounted
  mass is left to words that the training text lacks.

Counts and classes of the ``BROADCAST`` most frequent words travel to every task;
these cover most running text, and words beyond them go by their ending. The other words of a document are joined to their
counts on the word's 64-bit hash, one row per document and word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.textscan import Words, crc_remainder, documents, scan_words, text_slices

LEADING = 1000
LEAST_SEEN = 3
ENDINGS = 64
CLASSES = 40
BROADCAST = 1 << 18
END = LEADING + ENDINGS  # the symbol before the first word and after the last
SYMBOLS = END + 1


def endings(words: Words) -> np.ndarray:
    """Number of each word's ending."""
    last = words.text[words.end - 1].astype(np.int64)
    previous = np.where(words.end - words.start > 1, words.text[words.end - 2], 0).astype(np.int64)
    return (last * 31 + previous * 17) % ENDINGS


def _as_long(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def _counted(docs: DataFrame, rows_of: Callable[[Words, int], np.ndarray], names: tuple[str, str]) -> DataFrame:
    """Sums of the rows (key, other, 1) that ``rows_of`` gives for the words of a slice; each task sends one per key it saw."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((3, 0), np.int64)
        waiting: list[np.ndarray] = []
        held = 0
        for rows, data, offsets in text_slices(batches):
            part = _summed([rows_of(scan_words(data, offsets), rows.num_rows)])
            waiting.append(part)
            held += part.shape[1]
            if held > 1 << 21:
                seen, waiting, held = _summed([seen, *waiting]), [], 0
                if seen.shape[1] > 1 << 21:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in seen], [*names, "n"])
                    seen = seen[:, :0]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed([seen, *waiting])], [*names, "n"])

    return docs.select("text").mapInArrow(count, f"{names[0]} long, {names[1]} long, n long").groupBy(*names).agg(F.sum("n").alias("n"))


def word_counts(docs: DataFrame) -> DataFrame:
    """(key, ending, n) for every distinct word."""
    rows = lambda words, _: np.stack([words.key.view(np.int64), endings(words), np.ones(len(words.key), np.int64)])
    return _counted(docs, rows, ("key", "ending"))


def _summed(parts: list[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(parts, axis=1)
    keys, first, place = np.unique(rows[0], return_index=True, return_inverse=True)
    return np.stack([keys, rows[1][first], np.bincount(place, rows[2], len(keys)).astype(np.int64)])


def pair_counts(docs: DataFrame, numbering: "FrequentWords | Classes", size: int) -> np.ndarray:
    """Counts of neighbouring numbers over all documents; the last of ``size`` numbers stands for their ends."""
    shared = docs.sparkSession.sparkContext.broadcast(numbering)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for rows, data, offsets in text_slices(batches):
            words = scan_words(data, offsets)
            before, after = neighbours(shared.value.numbers(words), words.document, rows.num_rows, size - 1)
            total += np.bincount(before * size + after, minlength=len(total))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    counted = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size)
    out[counted.column("pair").to_numpy()] = counted.column("n").to_numpy()
    return out.reshape(size, size)


def neighbours(numbers: np.ndarray, document: np.ndarray, documents: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's predecessor and itself; every document, empty ones too, adds its end as a token."""
    place = np.arange(len(numbers)) + document
    line = np.full(len(numbers) + documents, end, np.int64)
    line[place] = numbers
    return np.r_[end, line[:-1]], line


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Assign symbols to classes so that neighbouring classes tell most about each other.

    Symbols start out dealt by frequency. In each pass every symbol moves to
    the class that gives the highest likelihood, until none moves.
    """
    n = len(pairs)
    order = np.argsort(-pairs.sum(axis=0), kind="stable")
    group = np.empty(n, np.int64)
    group[order] = np.arange(n) % classes
    group[END] = classes
    size = classes + 1
    table = np.zeros((size, size))
    np.add.at(table, (group[:, None], group[None, :]), pairs)
    entropy = lambda x: x * np.log(np.maximum(x, 1))
    total = pairs.sum()
    moved = 1
    while moved:
        moved = 0
        for s in order:
            if s == END or not pairs[s].any():
                continue
            out = np.bincount(group, pairs[s], size)
            into = np.bincount(group, pairs[:, s], size)
            own, self_pair = group[s], pairs[s, s]
            out[own] -= self_pair
            into[own] -= self_pair
            table[own] -= out
            table[:, own] -= into
            table[own, own] -= self_pair
            rows, columns = table.sum(axis=1) + into, table.sum(axis=0) + out
            # Likelihood gained by joining class c: its row, its column and the cell where they cross.
            gain = (entropy(table + out) - entropy(table)).sum(axis=1) + (entropy(table + into[:, None]) - entropy(table)).sum(axis=0)
            cell = np.diagonal(table)
            gain += entropy(cell + out + into + self_pair) - entropy(cell + out) - entropy(cell + into) + entropy(cell)
            gain -= entropy(rows + out.sum() + self_pair) - entropy(rows) + entropy(columns + into.sum() + self_pair) - entropy(columns)
            best = int(np.argmax(gain[:classes]))
            # A move must gain more than rounding errors, so that the passes come to an end.
            if gain[best] <= gain[own] + 1e-9 * total:
                best = own
            group[s] = best
            table[best] += out
            table[:, best] += into
            table[best, best] += self_pair
            moved += best != own
    return group


@dataclass
class FrequentWords:
    """Counts of the most frequent words, sorted by key, and the numbers of the leading ones."""

    key: np.ndarray
    count: np.ndarray
    leading: np.ndarray  # -1 for the other words

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.key):
            return np.zeros(len(words.key), np.int64), np.zeros(len(words.key), bool)
        place = np.minimum(np.searchsorted(self.key, words.key), len(self.key) - 1)
        return place, self.key[place] == words.key

    def own(self, words: Words, numbers: np.ndarray) -> np.ndarray:
        """The word's own entry in ``numbers``, or -1."""
        place, known = self.find(words)
        return np.where(known, numbers[place], -1) if len(numbers) else np.full(len(place), -1)

    def numbers(self, words: Words) -> np.ndarray:
        own = self.own(words, self.leading)
        return np.where(own >= 0, own, LEADING + endings(words))


@dataclass
class Classes:
    """The class of every clustered word and of every ending."""

    frequent: FrequentWords
    of_word: np.ndarray  # -1 where a word goes by its ending
    of_ending: np.ndarray

    def numbers(self, words: Words) -> np.ndarray:
        own = self.frequent.own(words, self.of_word)
        return np.where(own >= 0, own, self.of_ending[endings(words)])


def best_classes(docs: DataFrame, classes: Classes, table: np.ndarray) -> np.ndarray:
    """The class of each frequent word, moved for those without one to where its neighbours make it likeliest.

    ``table`` counts neighbouring classes. Spark adds up how often each word stands
    beside each class; a task then weighs the words of its partition all at once.
    """
    size = len(table)
    after = np.log((table + 0.5) / (table.sum(axis=1, keepdims=True) + 0.5 * size))
    before = np.log((table + 0.5) / (table.sum(axis=0, keepdims=True) + 0.5 * size))
    weights = np.concatenate([before, after.T])[:, :-1]  # by neighbour and class; the end is no class for words
    wanted = np.flatnonzero((classes.of_word < 0) & (classes.frequent.count >= LEAST_SEEN))
    if not len(wanted):
        return classes.of_word
    place = np.full(len(classes.of_word), -1)
    place[wanted] = np.arange(len(wanted))
    shared = docs.sparkSession.sparkContext.broadcast((classes, place))

    def beside(words: Words, documents: int) -> np.ndarray:
        found, number_of = shared.value
        number = number_of[found.frequent.find(words)[0]]
        number = np.where(found.frequent.find(words)[1], number, -1)
        previous, line = neighbours(found.numbers(words), words.document, documents, size - 1)
        at = np.arange(len(number)) + words.document
        rows = [np.stack([number, side, np.ones(len(number), np.int64)]) for side in (previous[at], line[at + 1] + size)]
        return np.concatenate([r[:, number >= 0] for r in rows], axis=1)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([c.to_numpy() for c in batch.columns]) for batch in batches]
        word, side, n = np.concatenate([np.zeros((3, 0), np.int64), *parts], axis=1)
        words, row = np.unique(word, return_inverse=True)
        counts = np.bincount(row * 2 * size + side, n, len(words) * 2 * size).reshape(-1, 2 * size)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array((counts @ weights).argmax(axis=1))], ["word", "class"])

    chosen = _counted(docs, beside, ("word", "side")).repartition("word").mapInArrow(choose, "word long, class long").toArrow()
    of_word = classes.of_word.copy()
    of_word[wanted[chosen.column("word").to_numpy()]] = chosen.column("class").to_numpy()
    return of_word


@dataclass
class ClassModel:
    classes: Classes
    transition: np.ndarray  # log10 probability of a class after a class
    word_share: np.ndarray  # log10 share of a clustered word, and of an ending, in its class
    ending_share: np.ndarray
    group_tokens: np.ndarray  # by ending: tokens and distinct words that go by it
    group_words: np.ndarray
    discount: float
    tokens: int
    distinct: int

    def emission(self, count: np.ndarray, ending: np.ndarray) -> np.ndarray:
        """log10 probability of a word within its ending's group; a count of 0 is any word not seen in training."""
        tokens = self.group_tokens[ending] + 1
        unseen = (self.discount * self.group_words[ending] + 1) / tokens
        return np.log10(np.where(count > 0, np.maximum(count - self.discount, 1e-9) / tokens, unseen))


def fit(docs: DataFrame, counts: DataFrame) -> ClassModel:
    """Fit the model on ``docs``, whose word counts are ``counts``."""
    # How many words occur how often, to three digits: enough for all totals and for the
    # cut-off of the broadcast table.
    step = F.pow(F.lit(10), F.greatest(F.floor(F.log10("n")) - 2, F.lit(0))).cast("long")
    levels = np.array(counts.groupBy((F.col("n") - F.col("n") % step).alias("level")).agg(F.count("*"), F.sum("n")).orderBy("level").collect(), np.int64).reshape(-1, 3)
    distinct, tokens = (int(x) for x in levels[:, 1:].sum(axis=0))
    above = np.cumsum(levels[::-1, 1])[::-1]
    least = next((int(n) for n, rest in zip(levels[:, 0], above, strict=True) if rest <= BROADCAST), 1 << 62)
    common = counts.where(F.col("n") >= least).select("key", "ending", "n").toArrow()
    key, ending, count = (common.column(name).to_numpy() for name in ("key", "ending", "n"))
    by_key = np.argsort(key.view(np.uint64))
    key, ending, count = key.view(np.uint64)[by_key], ending[by_key], count[by_key]
    leading = np.full(len(key), -1, np.int64)
    top = np.lexsort((key, -count))[:LEADING]
    leading[top] = np.arange(len(top))
    frequent = FrequentWords(key, count, leading)

    group = exchange_classes(pair_counts(docs, frequent, SYMBOLS))
    classes = Classes(frequent, np.where(leading >= 0, group[leading], -1), group[LEADING:END])
    classes.of_word = best_classes(docs, classes, pair_counts(docs, classes, CLASSES + 1))
    pairs = pair_counts(docs, classes, CLASSES + 1)

    groups = counts.groupBy("ending").agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).toArrow()
    clustered = classes.of_word >= 0  # these do not go by their ending
    group_tokens = -np.bincount(ending[clustered], count[clustered], ENDINGS)
    group_words = -np.bincount(ending[clustered], minlength=ENDINGS).astype(float)
    group_tokens[groups.column("ending").to_numpy()] += groups.column("tokens").to_numpy()
    group_words[groups.column("ending").to_numpy()] += groups.column("words").to_numpy()

    in_class = np.bincount(classes.of_word[clustered], count[clustered] + 0.5, CLASSES) + np.bincount(classes.of_ending, group_tokens + 0.5, CLASSES)
    once, twice = (int(levels[levels[:, 0] == n, 1].sum()) for n in (1, 2))
    return ClassModel(
        classes,
        smoothed_transitions(pairs),
        np.where(clustered, np.log10((count + 0.5) / np.maximum(in_class[classes.of_word], 0.5)), 0),
        np.log10((group_tokens + 0.5) / in_class[classes.of_ending]),
        group_tokens,
        group_words,
        (once + 0.5) / (once + 2 * twice + 1),
        tokens,
        distinct,
    )


def smoothed_transitions(pairs: np.ndarray) -> np.ndarray:
    """log10 P(class | previous class).

    A class's transitions are mixed with the overall class frequencies in
    proportion to how many different classes follow it (Witten-Bell).
    """
    overall = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * len(pairs))
    kinds = (pairs > 0).sum(axis=1, keepdims=True) + 1
    return np.log10((pairs + kinds * overall) / (pairs.sum(axis=1, keepdims=True) + kinds))


SCORED = "doc_id long, key long, times long, ending long, n_tokens long, n_known long, counted double, score double"


def log_probabilities(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every document.

    Tokens are the words between white space with A-Z in lower case, and one
    end per document, which also a null or empty text has. n_known counts the
    tokens that the training text has. base_score is the text's log10
    probability under add-one smoothed word counts, score under the class
    model. Documents that repeat a doc_id are scored together; without any
    training text, every word is unknown. Other columns are ignored.
    """
    docs, training = docs.select("doc_id", "text"), training.select("text")
    counts = word_counts(training).checkpoint()
    model = fit(training, counts)
    ends = training.count()
    total, distinct = model.tokens + ends, model.distinct + (ends > 0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: ClassModel = shared.value
        for rows, data, offsets in text_slices(batches):
            words = scan_words(data, offsets)
            frequent, ending = m.classes.frequent, endings(words)
            place, known = frequent.find(words)
            n = rows.num_rows
            before, after = neighbours(m.classes.numbers(words), words.document, n, CLASSES)
            ends_at = np.searchsorted(words.document, np.arange(n), "right") + np.arange(n)
            owner = np.repeat(np.arange(n), np.diff(np.r_[-1, ends_at]))
            logs = np.bincount(owner, m.transition[before, after], n)
            count = frequent.count[place[known]] if known.any() else np.zeros(0)
            by_ending = frequent.own(words, m.classes.of_word) < 0
            shares = np.where(by_ending, m.ending_share[ending], 0)
            shares[known] += np.where(by_ending[known], m.emission(count, ending[known]), m.word_share[place[known]] if known.any() else 0)
            logs += np.bincount(words.document, shares, n)
            counted = np.bincount(words.document[known], np.log10(count + 1), n) + np.log10(ends + 1)
            ids = rows.column("doc_id").cast(pa.int64())
            zero = np.zeros(n, np.int64)
            summary = [ids, pa.nulls(n, pa.int64()), zero, zero, words.per_document(n) + 1, np.bincount(words.document[known], minlength=n) + (ends > 0), counted, logs]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in summary], _NAMES)
            # Other words leave as one row per document and word, to meet their counts.
            rare = np.flatnonzero(~known)
            rare = rare[np.lexsort((words.key[rare], words.document[rare]))]
            first = np.flatnonzero(np.r_[True, (words.key[rare][1:] != words.key[rare][:-1]) | (words.document[rare][1:] != words.document[rare][:-1])]) if len(rare) else rare
            times = np.diff(np.r_[first, len(rare)])
            rare, none = rare[first], np.zeros(len(first))
            whole = none.astype(np.int64)
            columns = [ids.take(pa.array(words.document[rare])), _as_long(words.key[rare]), times, ending[rare], whole, whole, none, none]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _NAMES)

    parts = docs.mapInArrow(score, SCORED)
    counted = model.classes.frequent.count
    least = int(counted.min()) if len(counted) else 1 << 62
    groups = docs.sparkSession.createDataFrame(
        [(i, float(model.group_tokens[i]) + 1, float(model.group_words[i])) for i in range(ENDINGS)], "ending long, group_tokens double, group_words double"
    )
    n, tokens = F.coalesce("n", F.lit(0)), F.col("group_tokens")
    emission = F.log10(F.when(n > 0, (n - model.discount) / tokens).otherwise((model.discount * F.col("group_words") + 1) / tokens))
    joined = (
        parts.join(counts.where(F.col("n") < least).select("key", "n"), "key", "left")
        .join(F.broadcast(groups), "ending", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("counted") + F.col("times") * F.log10(n + 1)).alias("counted"),
            F.sum(F.col("score") + F.coalesce(F.col("times") * emission, F.lit(0.0))).alias("score"),
        )
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counted") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        "score",
    )


_NAMES = [column.split()[0] for column in SCORED.split(", ")]


def log_probabilities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of those outside the held-out seventh."""
    docs = documents(spark, data_dir)
    held_out = crc_remainder("doc_id", 7) == 2
    scored = log_probabilities(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
