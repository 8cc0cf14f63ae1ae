"""Language identification by cross-parsing entropy.

For each language, a suffix automaton of labelled sample text accepts exactly
the substrings of that sample. A document is parsed greedily into the longest
phrases that the sample contains; the closer the languages, the longer and
fewer the phrases. The language that needs the fewest phrases wins.

The automata become one transition table per language in which a missing
transition starts the next phrase, so a task parses thousands of text pieces
side by side, one character of each per step. Long documents are cut into
pieces of ``PIECE`` characters whose phrases are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.textscan import LETTERS, crc_remainder, documents, text_slices

SAMPLE_DOCUMENTS = 64
SAMPLE_CHARACTERS = 24_000  # per language, in equal shares from its sampled documents
PLACES, PLACE_CHARACTERS = 4, 750  # spread over a sampled document, from which its share is taken
PIECE = 192
UNDETERMINED = "und"
_NEW_PHRASE = 1 << 30


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of the texts with one space (0) between words, and the text of each.

    Letters beyond the basic plane count as one unknown letter, 1.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    letters = LETTERS[np.minimum(codes, 0xFFFF)]
    for place in np.flatnonzero(codes > 0xFFFF).tolist():
        letters[place] = chr(codes[place]).isalpha()
    kept = letters > 0
    kept[:-1] |= (letters[:-1] == 0) & (letters[1:] > 0) & (owner[1:] == owner[:-1])
    return letters[kept], owner[kept]


def suffix_automaton(symbols: list[int], alphabet: int) -> np.ndarray:
    """Transition table [state, symbol] of all substrings; a missing transition is -1."""
    table = np.full((2 * len(symbols) + 2, alphabet), -1, np.int32)
    link, length, last, size = [-1], [0], 0, 1
    for symbol in symbols:
        state, size = size, size + 1
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and table[at, symbol] < 0:
            table[at, symbol] = state
            at = link[at]
        if at >= 0:
            target = int(table[at, symbol])
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                copy, size = size, size + 1
                length.append(length[at] + 1)
                link.append(link[target])
                table[copy] = table[target]
                while at >= 0 and table[at, symbol] == target:
                    table[at, symbol] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return table[:size]


def equal_shares(documents: list[list[str]]) -> list[str]:
    """The beginning of every place of every document, as long as SAMPLE_CHARACTERS allow for all."""
    share = max(1, SAMPLE_CHARACTERS // (PLACES * len(documents)))
    return [place[:share] for places in documents for place in places]


class CrossParser:
    """Counts phrases of texts against the sample of every language, given as places of its documents."""

    def __init__(self, samples: dict[str, list[list[str]]]):
        self.languages = sorted(samples)
        lines = {lang: letters_of(equal_shares(samples[lang]))[0] for lang in self.languages}
        alphabet = np.unique(np.concatenate([np.zeros(1, np.uint16), *lines.values()]))
        # Letters that no sample has share the last number.
        self.number = np.full(1 << 16, len(alphabet), np.uint8 if len(alphabet) < 255 else np.uint16)
        self.number[alphabet] = np.arange(len(alphabet))
        self.width = len(alphabet) + 1
        self.tables, self.cost = [], []
        for lang in self.languages:
            table = suffix_automaton(self.number[lines[lang]].tolist(), self.width)
            again = np.where(table[0] < 0, 0, table[0]) | _NEW_PHRASE
            self.tables.append(np.where(table < 0, again, table).ravel())
            self.cost.append(np.log(len(lines[lang]) + 2))

    def phrases(self, letters: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """[language, text] phrase counts."""
        counts = np.bincount(owner, minlength=texts)
        first = np.cumsum(counts) - counts
        pieces = -(-counts // PIECE)
        document = np.repeat(np.arange(texts), pieces)
        start = first[document] + PIECE * (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        size = np.minimum(start + PIECE, (first + counts)[document]) - start
        by_size = np.argsort(-size, kind="stable")
        start, size, document = start[by_size], size[by_size], document[by_size]
        symbols = self.number[letters]
        live = np.searchsorted(-size, -np.arange(PIECE), "left")  # pieces longer than each step
        out = np.zeros((len(self.languages), texts))
        state = np.zeros((len(self.languages), len(start)), np.int32)
        phrases = np.ones((len(self.languages), len(start)), np.int32)
        for step in range(PIECE if len(size) else 0):
            if not (n := live[step]):
                break
            symbol = symbols[start[:n] + step]
            for k, table in enumerate(self.tables):
                found = table[state[k, :n] * self.width + symbol]
                phrases[k, :n] += found >> 30
                state[k, :n] = found & (_NEW_PHRASE - 1)
        for k in range(len(self.languages)):
            out[k] = np.bincount(document, phrases[k], texts)
        return out


def sample_by_language(training: DataFrame) -> dict[str, list[list[str]]]:
    """PLACES pieces of at most SAMPLE_DOCUMENTS texts per language, spread over the table by a hash of the key.

    Each is the smallest of its hash bucket, so partial aggregation leaves at
    most one text per language, bucket and task.
    """
    mark = F.xxhash64("doc_id")
    # A text that is no longer than its places together is taken whole.
    starts = [F.greatest(F.lit(i * PLACE_CHARACTERS), F.floor((F.length("text") - PLACE_CHARACTERS) * i / (PLACES - 1)).cast("int")) + 1 for i in range(PLACES)]
    places = F.array(*[F.substr("text", start, F.lit(PLACE_CHARACTERS)) for start in starts])
    rows = (
        training.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
        .groupBy("lang", F.pmod(mark, F.lit(SAMPLE_DOCUMENTS)).alias("bucket"))
        .agg(F.min(F.struct(mark.alias("mark"), places.alias("places"))).alias("first"))
        .select("lang", "first.mark", "first.places")
        .collect()
    )
    out: dict[str, list[list[str]]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.mark)):
        out.setdefault(row.lang, []).append(row.places)
    return out


def identify_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) for every document.

    ``training`` has (doc_id, text, lang); rows without text or language are
    not learned from. lang_pred is ``und`` with score 0 for a null text, a text
    without letters, or if there is nothing to learn from. The score is the
    winner's share when each phrase costs the logarithm of the sample's length;
    ties go to the language that sorts first. Other columns are ignored.
    """
    samples = sample_by_language(training.select("doc_id", "text", "lang"))
    parser = docs.sparkSession.sparkContext.broadcast(CrossParser(samples) if samples else None)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches):
            names, scores = [UNDETERMINED] * rows.num_rows, np.zeros(rows.num_rows)
            if parser.value:
                letters, owner = letters_of(rows.column("text").fill_null("").to_pylist())
                cost = parser.value.phrases(letters, owner, rows.num_rows) * np.array(parser.value.cost)[:, None]
                best = cost.argmin(axis=0)
                some = np.bincount(owner, minlength=rows.num_rows) > 0
                scores = np.where(some, 1 / np.exp(np.maximum(cost.min(axis=0) - cost, -700)).sum(axis=0), 0)
                names = [parser.value.languages[b] if s else UNDETERMINED for b, s in zip(best, some, strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def identify_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out quarter."""
    docs = documents(spark, data_dir)
    held_out = crc_remainder("doc_id", 4) == 2
    return identify_languages(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
