"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, bound: int) -> DataFrame:
    """(doc_id, text, label) of at most ``bound`` labelled documents, picked by a hash of the key.

    ``usable`` says which rows of ``labels`` may be learned from; rows without
    a label never are.
    """
    picked = (
        labels.where(usable & F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(bound)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
