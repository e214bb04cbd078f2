"""Bounded samples of labelled texts to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Texts and labels of at most ``size`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``label``; rows without either are left out.
    The chosen ids are at most ``size`` rows, so they go to every task.
    """
    known = labels.where("doc_id is not null and label is not null")
    chosen = known.orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(size)
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a quarter of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
