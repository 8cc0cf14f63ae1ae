"""Quality classifier: naive Bayes support vectors over character n-grams.

A text is described by which n-grams it contains, whatever their number. Each
indicator is scaled by the log ratio of its counts in the two classes, and a
linear model with hinge loss is fitted to the scaled indicators by dual
coordinate descent. The model is fitted on a bounded sample of labelled
documents and scores whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.labelled import labelled_sample
from meteolake.llm.textscan import crc_remainder, documents, text_slices
from meteolake.sources.raw import table_path

SAMPLE_ROWS = 12_000
GRAMS = (1, 2, 3)
FEATURE_BITS = 17
SLICE_ROWS = 256  # bounds the table of documents by features


def indicators(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed byte n-grams of each document: (document, feature), one row for each."""
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64), np.diff(offsets))
    pairs = []
    gram = np.zeros(len(data), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        size = max(0, len(data) - n + 1)
        gram = (gram[:size] << np.uint32(8)) | data[n - 1 :]
        if n in GRAMS and size:
            feature = (gram * np.uint32(0x9E3779B1) + np.uint32(n * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(32 - FEATURE_BITS)
            inside = owner[:size] == owner[n - 1 :]
            pairs.append((owner[:size][inside] << FEATURE_BITS) | feature[inside])
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Marking each pair's cell removes repeats without a sort.
    pair = np.concatenate(pairs)
    seen = np.zeros((len(offsets) - 1) << FEATURE_BITS, bool)
    seen[pair] = True
    pair = np.flatnonzero(seen)
    return pair >> FEATURE_BITS, pair & ((1 << FEATURE_BITS) - 1)


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 30) -> np.ndarray:
    """Weights of the indicators, the bias last.

    Scaled rows have unit length. Dual coordinate descent visits the examples
    in a fixed pseudo-random order and stops when the largest change is small.
    """
    size = 1 << FEATURE_BITS
    sign = np.where(labels > 0, 1.0, -1.0)
    counts = np.ones((2, size))
    for features, s in zip(rows, sign, strict=True):
        counts[int(s > 0), features] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    scale = [ratio[f] / max(np.sqrt((ratio[f] ** 2).sum()), 1e-9) for f in rows]
    # Both classes weigh the same in total, however rare one is.
    limit = cost * np.where(sign > 0, 0.5 / max((sign > 0).mean(), 1e-9), 0.5 / max((sign < 0).mean(), 1e-9))
    weights, bias, dual = np.zeros(size), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        change = 0.0
        for i in order.permutation(len(rows)):
            gradient = sign[i] * (scale[i] @ weights[rows[i]] + bias) - 1
            step = min(max(dual[i] - gradient / 2, 0.0), limit[i]) - dual[i]
            if step:
                dual[i] += step
                weights[rows[i]] += step * sign[i] * scale[i]
                bias += step * sign[i]
                change = max(change, abs(step))
        if change < 1e-3:
            break
    return np.r_[weights, ratio, bias]


def score_quality(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """(doc_id, score) for every document: near 1 where label 1 is likelier.

    ``sample`` has (text, label). A null or empty text has no indicators and
    gets the score of the bias alone; with labels of one class or none, every
    score is 0.5. Other columns are ignored.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, most_rows=SLICE_ROWS):
            document, feature = indicators(data, offsets)
            edges = np.searchsorted(document, np.arange(rows.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(feature.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([rows.column("label"), lists], ["label", "features"])

    fitted = sample.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(describe, "label int, features array<int>").toArrow()
    labels = fitted.column("label").to_numpy()
    model = fit_weights([x.values.to_numpy() for x in fitted.column("features")], labels) if len(np.unique(labels)) == 2 else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, most_rows=SLICE_ROWS):
            margin = np.zeros(rows.num_rows)
            if shared.value is not None:
                weights, ratio, bias = shared.value[: 1 << FEATURE_BITS], shared.value[1 << FEATURE_BITS : -1], shared.value[-1]
                document, feature = indicators(data, offsets)
                total = np.bincount(document, (weights * ratio)[feature], rows.num_rows)
                length = np.sqrt(np.bincount(document, (ratio**2)[feature], rows.num_rows))
                margin = total / np.maximum(length, 1e-9) + bias
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(1 / (1 + np.exp(-2 * margin)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def score_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out third."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels"))
    held_out = crc_remainder("doc_id", 3) == 1
    scored = score_quality(docs, labelled_sample(docs, labels, "quality", ~held_out, SAMPLE_ROWS))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
