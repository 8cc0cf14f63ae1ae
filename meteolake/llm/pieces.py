"""SentencePiece encoding that keeps every piece's place in the original text.

A text is normalised by the longest matching rule of the model's compiled
character map, and the source position of every normalised character is
recorded. Byte-pair merges then run on the distinct words of a slice side by
side, and each piece is projected back to its span of original bytes.

No piece of a word-based model reaches from one word into the white space
after it, so words can be merged on their own and their results reused.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2 as model_format

from meteolake.llm.textscan import documents, text_slices

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
CACHED_WORDS = 150_000
LONG_WORD = 48
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")


class CharacterMap:
    """The compiled normalisation rules: a double-array trie and its replacement texts."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.texts = blob[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, str | None]:
        """Length and replacement of the longest rule that matches at a position, or (0, None)."""
        offset = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        best, place = (0, None), 0
        if not self.units:
            return best
        place ^= offset(self.units[0])
        for end in range(at, len(data)):
            place ^= data[end]
            if place >= len(self.units) or self.units[place] & 0x800000FF != data[end]:
                break
            unit = self.units[place]
            place ^= offset(unit)
            if unit >> 8 & 1:
                start = self.units[place] & 0x7FFFFFFF
                best = (end + 1 - at, self.texts[start : self.texts.index(0, start)].decode())
        return best


class Strings:
    """Byte strings by number, joined for whole sequences of numbers at once."""

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.size = np.array([len(s) for s in strings], np.int64)
        self.start = np.cumsum(self.size) - self.size

    def join(self, numbers: np.ndarray, edges: np.ndarray) -> list[bytes]:
        size = self.size[numbers]
        ends = np.r_[0, np.cumsum(size)]
        source = np.repeat(self.start[numbers] - ends[:-1], size) + np.arange(ends[-1])
        joined, cuts = self.data[source].tobytes(), ends[edges].tolist()
        return [joined[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@dataclass
class Encoded:
    """Pieces of several texts: text i has ids[edges[i]:edges[i + 1]], from bytes start to end of its original."""

    ids: np.ndarray
    edges: np.ndarray
    start: np.ndarray
    end: np.ndarray


class PieceModel:
    """A byte-pair SentencePiece model read from its serialised form."""

    def __init__(self, serialised: bytes):
        model = model_format.ModelProto()
        model.ParseFromString(serialised)
        trainer, rules = model.trainer_spec, model.normalizer_spec
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix or not rules.add_dummy_prefix:
            raise ValueError("only byte-pair models with byte fallback and white space before words are supported")
        self.rules = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.trim = rules.remove_extra_whitespaces
        mergeable = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        if any(SPACE in piece.lstrip(SPACE) for piece in mergeable) or any(p.type in (USER_DEFINED, UNUSED) for p in model.pieces):
            raise ValueError("pieces that reach over white space, user-defined and unused pieces are not supported")
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.surfaces = Strings([self._surface(p) for p in model.pieces])
        self.decimals = Strings([b"%d," % i for i in range(len(model.pieces))])
        # Characters a piece moves on by; of a character given as bytes, the first byte does.
        self.steps = np.array([(self._surface(p)[0] & 0xC0) != 0x80 if p.type == BYTE else len(p.piece) for p in model.pieces], np.int64)
        # Characters that only occur inside pieces get numbers after the pieces.
        self.number = dict(mergeable)
        for char in sorted({c for piece in mergeable for c in piece} - mergeable.keys()):
            self.number[char] = len(model.pieces) + len(self.number) - len(mergeable)
        self.known = len(model.pieces)
        self.characters = np.full(max(ord(c) for c in self.number if len(c) == 1) + 2, -1, np.int64)
        for char in self.number:
            if len(char) == 1:
                self.characters[ord(char)] = self.number[char]
        self.radix = self.known + len(self.number) + 1
        pairs = {
            self.number[piece[:i]] * self.radix + self.number[piece[i:]]: number
            for piece, number in mergeable.items()
            for i in range(1, len(piece))
            if piece[:i] in self.number and piece[i:] in self.number
        }
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_pieces = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.score = np.array([p.score for p in model.pieces])
        self.cache: dict[str, bytes] = {}

    def _surface(self, piece) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        return {CONTROL: b"", UNKNOWN: " ⁇ ".encode()}.get(piece.type, piece.piece.replace(SPACE, " ").encode())

    def normalise(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The normalised texts, each led by a space, and the place in its original text of every character.

        Places count UTF-8 bytes; after a text's characters stands the place of its end.
        """
        if self.rules or self.trim:
            done = [self._apply_rules(t.encode()) for t in texts]
            return [t for t, _ in done], np.array([place for _, places in done for place in places], np.int64)
        normal = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        codes = np.frombuffer("".join([f" {t}\n" if t else "\n" for t in texts]).encode("utf-32-le"), np.uint32)
        widths = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        sizes = np.array([len(t) for t in normal]) + 1
        first = np.cumsum(sizes) - sizes
        widths[first[sizes > 1]] = 0
        places = np.cumsum(widths) - widths
        return normal, places - np.repeat(places[first], sizes)

    def _apply_rules(self, data: bytes) -> tuple[str, list[int]]:
        out, places, at, after_space = [SPACE], [0], 0, self.trim
        while at < len(data):
            size, new = self.rules.longest(data, at) if self.rules else (0, None)
            if not size:
                size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                new = data[at : at + size].decode()
            if after_space:
                new = new.lstrip(" ")
            out += new.replace(" ", SPACE)
            places += [at] * len(new)
            after_space = self.trim and (new.endswith(" ") or not new and after_space)
            at += size
        end = len(data)
        while out and (self.trim and out[-1] == SPACE or len(out) == 1 and not data):
            out.pop()
            end = places.pop()
        return "".join(out), [*places, end]

    def encode(self, texts: list[str]) -> Encoded:
        """Piece ids of all texts with the byte spans they come from.

        A character without a piece becomes its bytes, which all share its span.
        """
        normal, places = self.normalise(texts)
        # A run of spaces belongs to the word after it; the last space before a word is left out.
        split = [[] if not t else t[1:].split(SPACE) if SPACE * 2 not in t else [w[1:] for w in WORDS.findall(t)] for t in normal]
        distinct = set().union(*split)
        new = list(distinct - self.cache.keys())
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache = {w: self.cache[w] for w in distinct & self.cache.keys()}
        self.cache.update(zip(new, self._merge([SPACE + w for w in new]), strict=True))
        coded = [b"".join(map(self.cache.__getitem__, words)) for words in split]
        edges = np.cumsum([0, *(len(c) // 4 for c in coded)])
        ids = np.frombuffer(b"".join(coded), np.int32)
        steps = self.steps[ids]
        # Each text's end adds a place that no piece moves over.
        after = np.cumsum(steps) + np.repeat(np.arange(len(texts)), np.diff(edges))
        return Encoded(ids, edges, places[after - np.maximum(steps, 1)], places[after])

    def _merge(self, words: list[str]) -> list[bytes]:
        """Ids of every word's pieces, as packed 32-bit integers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(w) for w in words], np.int64)
        first = np.cumsum(sizes) - sizes
        short = sizes <= LONG_WORD
        parts = [self._merge_side_by_side(codes, first[short], sizes[short])]
        for i in np.flatnonzero(~short).tolist():
            symbols, lengths = zip(*self._merge_long(words[i]), strict=True)
            parts.append((first[i] + np.cumsum(lengths) - lengths, np.array(symbols)))
        place, symbol = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(place)
        place, symbol = place[order], symbol[order]
        count = np.ones(len(place), np.int64)
        spelled = np.flatnonzero((symbol < 0) | (symbol >= self.known))
        as_bytes = [[self.bytes[b] for b in chr(c).encode()] for c in codes[place[spelled]].tolist()]
        count[spelled] = [len(b) for b in as_bytes]
        ids = np.repeat(symbol, count).astype(np.int32)
        ids[np.repeat(np.isin(np.arange(len(place)), spelled), count)] = [i for b in as_bytes for i in b]
        edges = (4 * np.r_[0, np.cumsum(count)][np.searchsorted(place, np.r_[first, len(codes)])]).tolist()
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def _pieces_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two symbols join to, or -1."""
        key = np.where((left >= 0) & (right >= 0), left * self.radix + right, -1)
        place = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[place] == key, self.pair_pieces[place], -1)

    def _merge_side_by_side(self, codes: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and symbol of all that is left when each word, round by round, merges its best pair, the leftmost of equals."""
        word = np.repeat(np.arange(len(first)), sizes)
        place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[word]
        symbol = self.characters[np.minimum(codes[place], len(self.characters) - 1)]
        joins = np.full(len(word), -1, np.int64)
        joins[:-1] = np.where(word[1:] == word[:-1], self._pieces_of(symbol[:-1], symbol[1:]), -1)
        done = [(place[:0], symbol[:0])]
        while len(word):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            score = np.where(joins >= 0, self.score[joins], -np.inf)
            best = np.maximum.reduceat(score, starts)
            lengths = np.diff(np.r_[starts, len(word)])
            at = np.flatnonzero((score == np.repeat(best, lengths)) & (joins >= 0))
            at = at[np.r_[True, word[at[1:]] != word[at[:-1]]]] if len(at) else at
            symbol[at] = joins[at]
            live = np.repeat(best > -np.inf, lengths)
            done.append((place[~live], symbol[~live]))
            kept = live.copy()
            kept[at + 1] = False
            at = np.cumsum(kept)[at] - 1
            place, symbol, word, joins = place[kept], symbol[kept], word[kept], joins[kept]
            changed = np.r_[at, at[at > 0] - 1]
            after = np.minimum(changed + 1, len(word) - 1)
            joins[changed] = np.where((after > changed) & (word[after] == word[changed]), self._pieces_of(symbol[changed], symbol[after]), -1)
        return tuple(np.concatenate(x) for x in zip(*done, strict=True))

    def _merge_long(self, word: str) -> list[tuple[int, int]]:
        """The same merges for one long word, from a queue of its pairs."""
        symbol = [self.number.get(c, -1) for c in word]
        size = [1] * len(word)
        queue: list[tuple[float, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if right < len(word) and symbol[left] >= 0 and symbol[right] >= 0:
                piece = self.pairs.get(symbol[left] * self.radix + symbol[right])
                if piece is not None:
                    heapq.heappush(queue, (-self.score[piece], left, right, size[left] + size[right], piece))

        before = list(range(-1, len(word) - 1))
        for i in range(len(word) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, total, piece = heapq.heappop(queue)
            if not size[left] or not size[right] or left + size[left] != right or size[left] + size[right] != total:
                continue
            symbol[left], size[left], size[right] = piece, total, 0
            if left + total < len(word):
                before[left + total] = left
                offer(left, left + total)
            if before[left] >= 0:
                offer(before[left], left)
        return [(s, n) for s, n in zip(symbol, size, strict=True) if n]

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each sequence of pieces, without the space put before its first word."""
        return [t.removeprefix(b" ") for t in self.surfaces.join(ids, edges)]


def read_model(path: str | None = None) -> bytes:
    """A serialised model; by default the byte-pair model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


_LOADED: dict[bytes, PieceModel] = {}


def _model(serialised: bytes) -> PieceModel:
    """The parsed model, kept for the tasks of one worker process."""
    key = hashlib.sha256(serialised).digest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = PieceModel(serialised)
    return _LOADED[key]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, starts, ends, lossless): pieces of every text and their original byte spans.

    lossless says whether the pieces decode to the same text. A null or empty
    text has no pieces. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches):
            texts, model = rows.column("text").fill_null("").to_pylist(), _model(shared.value)
            coded = model.encode(texts)
            same = [t.encode() == d for t, d in zip(texts, model.decode(coded.ids, coded.edges), strict=True)]
            edges = pa.array(coded.edges, pa.int32())
            lists = [pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int32))) for x in (coded.ids, coded.start, coded.end)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), *lists, pa.array(same, pa.bool_())], ["doc_id", "ids", "starts", "ends", "lossless"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, starts array<int>, ends array<int>, lossless boolean")


def round_trips(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, n_bytes_covered): encode and decode every text.

    The digests are of the ids in decimal, joined by commas, and of the decoded
    text; n_bytes_covered says how far the spans reach into the original.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches):
            model = _model(shared.value)
            coded = model.encode(rows.column("text").fill_null("").to_pylist())
            ids = [hashlib.sha256(x[:-1]).hexdigest() for x in model.decimals.join(coded.ids, coded.edges)]
            texts = [hashlib.sha256(x).hexdigest() for x in model.decode(coded.ids, coded.edges)]
            count = np.diff(coded.edges)
            covered = np.where(count > 0, np.r_[0, coded.end][coded.edges[1:]], 0)
            columns = [rows.column("doc_id").cast(pa.int64()), *map(pa.array, (count, ids, texts, covered))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_bytes_covered"])

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, n_bytes_covered long")


def round_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trips of every document of the table."""
    return round_trips(documents(spark, data_dir), read_model())
