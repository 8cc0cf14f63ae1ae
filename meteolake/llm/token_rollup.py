"""Token totals by source, language and tokenizer version, kept current by signed changes.

Documents are inserted, revised and deleted in batches. A batch is turned into
signed entries: what a document counted before is taken back, what it counts
now is added. Totals are the sum of all committed batches' additions, so a
batch costs as much as the documents in it and never a recount.

Each attempt to write a batch has a folder of its own and counts only once a
marker names it. A batch that is already committed is skipped, so a repeated
or interrupted batch is never counted twice or in part.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.textscan import text_slices
from meteolake.sources.store import committed_versions, publish_pointer

# How the tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]
ENTRIES = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("counted", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def read_ranks(version: str, folder: str | None = None) -> bytes:
    """The rank file of a tokenizer version; by default from the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{version}.tiktoken"), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, source, lang, tokens) of every document; a null text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches):
            encode = _encoding(shared.value).encode_ordinary
            tokens = np.array([len(encode(t)) for t in rows.column("text").fill_null("").to_pylist()], np.int64)
            names = ["doc_id", "source", "lang"]
            yield pa.RecordBatch.from_arrays([*map(rows.column, names), pa.array(tokens)], [*names, "tokens"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    return docs.mapInArrow(count, "doc_id long, source string, lang string, tokens long")


class TokenRollup:
    """Token totals stored under one shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _committed(self) -> dict[str, str]:
        """Folder of every committed batch."""
        return {v.rpartition(".")[0]: f"{self.folder}/{v}" for v in committed_versions(self.spark, self.folder)}

    def _read(self, table: str, schema: str) -> DataFrame:
        folders = [f"{path}/{table}" for path in self._committed().values()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def commit(self, batch: str, upserts: DataFrame, deletes: DataFrame, version: str, ranks: bytes) -> bool:
        """Apply a batch; False if it was committed before.

        ``upserts`` has the new state (doc_id, text, source, lang) of inserted
        and revised documents, ``deletes`` the doc_id of removed ones; a
        document in both is revised. Of rows that repeat a doc_id, the one with
        the most tokens counts, then the greatest source and lang. Deleting an unknown
        document changes nothing. Batches must be committed one after another.
        """
        if batch in self._committed():
            return False
        attempt = f"{batch}.{uuid.uuid4().hex[:12]}"
        state = F.struct("tokens", "source", "lang")
        new = count_tokens(upserts, ranks).groupBy("doc_id").agg(F.max(state).alias("now")).select("doc_id", "now.*").checkpoint()
        touched = new.select("doc_id").unionByName(deletes.select(F.col("doc_id").cast("long"))).distinct()
        before = self._read("entries", ENTRIES).join(touched, "doc_id", "left_semi").groupBy("doc_id", *GROUP)
        taken_back = before.agg((-F.sum("documents")).alias("documents"), (-F.sum("tokens")).alias("tokens")).where("documents != 0 or tokens != 0")
        added = new.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), F.lit(1).cast("long").alias("documents"), "tokens")
        path = f"{self.folder}/{attempt}"
        taken_back.unionByName(added).write.parquet(f"{path}/entries")
        entries = self.spark.read.schema(ENTRIES).parquet(f"{path}/entries")
        entries.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).write.parquet(f"{path}/changes")
        publish_pointer(self.spark, self.folder, attempt)
        return True

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) of all groups that have documents; null is a group of its own."""
        changes = self._read("changes", ENTRIES.removeprefix("doc_id long, "))
        return changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")
