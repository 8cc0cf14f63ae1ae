"""Encoding against the sentencepiece library, and spans against the original text."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from meteolake.llm.pieces import PieceModel, encode_documents, read_model, round_trips, round_trips_job


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded(model, texts):
    """(ids, starts, ends, decoded text) of each text."""
    coded = model.encode(texts)
    cuts = list(zip(coded.edges[:-1], coded.edges[1:], strict=True))
    decoded = model.decode(coded.ids, coded.edges)
    return [(coded.ids[a:b], coded.start[a:b], coded.end[a:b], t.decode()) for (a, b), t in zip(cuts, decoded, strict=True)]


@pytest.fixture(scope="module")
def model():
    return PieceModel(read_model())


# Made-up texts with odd white space, scripts, control characters and special-looking words.
TEXTS = [
    "", " ", "  ", "a", " a  b   c ", "Hello world", "line\none\r\n\ttab", "<s> </s> <unk> <0x0A>", "▁x ▁▁y", "naïve café ½",
    "漢字かな交じり文", "🙂🙂 é ​ ﻿", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "\x00\x01 z", "x" + " " * 70 + "y", "http://example.com/a_b?c=%20",
]


def test_pieces_and_text_equal_the_library(model, library):
    rng = random.Random(1)
    mixed = ["".join(rng.choice(TEXTS[rng.randrange(len(TEXTS))] or " ") for _ in range(rng.randrange(120))) for _ in range(400)]
    texts = [*TEXTS, *mixed, "".join(TEXTS) * 300]
    for text, (ids, starts, ends, decoded) in zip(texts, encoded(model, texts), strict=True):
        assert ids.tolist() == library.encode(text), text[:80]
        assert decoded == library.decode(ids.tolist())
        data = text.encode()
        assert (starts[1:] >= starts[:-1]).all() and (not len(ids) or (starts[0], ends[-1]) == (0, len(data)))
        for i, a, b in zip(ids.tolist(), starts.tolist(), ends.tolist(), strict=True):
            if (piece := library.id_to_piece(i)).startswith("<0x"):
                assert bytes([int(piece[3:5], 16)]) in data[a:b]
            else:
                assert data[a:b].decode().replace(" ", "▁") in (piece, piece[1:])


def test_whole_table_equals_the_library(spark, sf001, library):
    found = {r.doc_id: r for r in round_trips_job(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len(rows)
    for row in rows:
        ids = library.encode(row.text)
        expected = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        assert [len(ids), *expected] == [found[row.doc_id].n_tokens, found[row.doc_id].ids_sha256, found[row.doc_id].decoded_sha256]


def test_odd_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "a b", None), (3, "a b", None)], "doc_id long, text string, ids string")
    found = sorted((r.doc_id, len(r.ids), len(r.starts), r.ends[-1:]) for r in encode_documents(docs, read_model()).collect())
    assert found == [(1, 0, 0, []), (2, 0, 0, []), (3, 2, 2, [3]), (3, 2, 2, [3])]
    assert round_trips(docs.limit(0), read_model()).collect() == []


def compiled(rules: dict[str, str]) -> bytes:
    """A character map in compiled form: a double-array trie over the UTF-8 keys, then the texts."""
    texts, values = b"", {}
    for key, text in rules.items():
        values[key.encode()] = len(texts)
        texts += text.encode() + b"\0"
    units = {0: 0}

    def place(prefix: bytes, position: int) -> None:
        after = sorted({k[len(prefix)] for k in values if len(k) > len(prefix) and k.startswith(prefix)})
        base = (max(units) // 256 + 1) * 256
        units[position] |= ((position ^ base) << 10) | (0x100 if prefix in values else 0)
        units[base] = 0x80000000 | values.get(prefix, 0)
        for byte in after:
            units[base ^ byte] = byte
        for byte in after:
            place(prefix + bytes([byte]), base ^ byte)

    place(b"", 0)
    array = [units.get(i, 0x80000000) for i in range(max(units) + 256)]
    return struct.pack("<I", 4 * len(array)) + struct.pack(f"<{len(array)}I", *array) + texts


def test_character_map_keeps_source_positions(library):
    proto = model_format.ModelProto()
    proto.ParseFromString(read_model())
    proto.normalizer_spec.precompiled_charsmap = compiled({"ﬁ": "fi", "A": "a", "AB": "xyz", "\t": " ", "​": "", "…": "..."})
    proto.normalizer_spec.remove_extra_whitespaces = True
    changed = PieceModel(proto.SerializeToString())
    same = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = ["ﬁne ABA", "  A\t\tB…  ", "​ ​x​", "é  ABAB ", "   ", "\t", "a​ b"]
    for text, (ids, _, _, decoded) in zip(texts, encoded(changed, texts), strict=True):
        assert ids.tolist() == same.encode(text), text
        assert decoded == same.decode(ids.tolist())
    normal, places = changed.normalise(["ﬁne ABA"])
    assert (normal, places.tolist()) == (["▁fine▁xyza"], [0, 0, 0, 3, 4, 5, 6, 6, 6, 8, 9])
