"""Prepare a training corpus: five stages from raw documents to token ids.

Each stage is a function of ``(spark, docs, base)``, where ``docs`` is what the
stage before it left and ``base`` the folder with the other tables. All but the
last return the columns of ``docs``. ``run`` writes each stage's rows to the
shared working folder before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import bpe, contamination, near_text, secrets, toxicity
from keyedflow.llm.tables import stage
from keyedflow.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold, learned from ``labels``."""
    return toxicity.without_toxic(docs, read_table(spark, base, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-copies, and all documents without words."""
    return near_text.one_per_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without any passage of ``benchmark``."""
    return contamination.without_benchmark(docs, read_table(spark, base, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secrets.redacted(docs)


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document; ``intact`` says that decoding them gives the text back.

    The ids are written before they are decoded. In one step, each task would hold
    two Python processes, each with tables of its own.
    """
    rank_file = bpe.default_rank_file()
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    ids = stage(bpe.encode(docs.select("doc_id", "text", digest.alias("_digest")), rank_file), "token_ids")
    return bpe.decode(ids, rank_file).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), (F.sha2("decoded", 256) == F.col("_digest")).alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, base, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, base), f"corpus_{name}")
    return docs
