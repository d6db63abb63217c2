"""Choosing labelled documents to learn from, apart from those held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept away from training: a fifth, by the checksum of its id (null: held out)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(text, label)`` of up to ``rows`` labelled documents outside the held-out fifth.

    Ids are taken in the order of a hash, so the choice is even over the table
    and the same on every run. An id with several labels counts as its
    greatest; rows without an id or label are left out. The chosen ids are few
    by construction, which is why they may be broadcast.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
