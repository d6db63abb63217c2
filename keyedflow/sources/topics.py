"""Message topics: live broker subscriptions and landed topic records.

Both forms yield the same columns, so every downstream operator works on
either: ``topic``, ``kpartition``, ``koffset``, ``kafka_ts``, ``kkey`` and
``value`` (UTF-8 text, null for a tombstone).

A *record* is one ``(topic, kpartition, koffset)``. Landed data may hold exact
copies of a record (the lander retried); they are collapsed to one. A message
re-sent by its producer gets a new offset and is a new record.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from keyedflow.sources.tables import table_stream

RECORD_KEY = ["topic", "kpartition", "koffset"]

LANDED_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("kpartition", IntegerType()),
    StructField("koffset", LongType()),
    StructField("kafka_ts", TimestampType()),
    StructField("kkey", StringType()),
    StructField("value", StringType()),
])


def decode_utf8(c: Column | str) -> Column:
    """Message bytes as UTF-8 text; text passes through; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                 options: dict | None = None,
                 decoder: Callable[[Column], Column] = decode_utf8) -> DataFrame:
    """Subscribe to ``topics`` on a broker as one stream of records.

    Offsets are kept in the query's checkpoint, so a restarted query resumes
    where it stopped; ``starting_offsets`` (``earliest``, ``latest`` or a
    JSON map of per-partition offsets) only applies to a new checkpoint.
    ``decoder`` turns the message bytes into the ``value`` column (UTF-8 text
    by default). Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        "topic",
        F.col("partition").alias("kpartition"),
        F.col("offset").alias("koffset"),
        F.col("timestamp").alias("kafka_ts"),
        decode_utf8("key").alias("kkey"),
        decoder(F.col("value")).alias("value"),
    )


def landed_topics(spark: SparkSession, path: str, topics: Sequence[str] | None = None) -> DataFrame:
    """Landed topic records (batch); the topic filter reaches the Parquet scan."""
    df = spark.read.schema(LANDED_SCHEMA).parquet(path)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def landed_topics_stream(spark: SparkSession, base: str, table: str, topics: Sequence[str] | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic records of ``<base>/<table>.parquet``, one file or a folder of them, read as a stream of its files.

    The stream's read positions are the files already seen, kept in the
    checkpoint, so a restart neither loses nor repeats a file.
    """
    df = table_stream(spark, base, table, max_files_per_trigger, LANDED_SCHEMA)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def distinct_records(df: DataFrame, copy_delay: str | None = None) -> DataFrame:
    """One row per record ``(topic, kpartition, koffset)``.

    Landing copies of a record are equal in every column, so in batch this is
    a hash ``distinct`` (partially applied before its shuffle, no sort); the
    record key is near-unique, so the shuffle is never skewed.

    On a stream the seen record keys are kept as state. By default nothing is
    ever dropped and the state holds every key. When copies are known to land
    within ``copy_delay`` of the newest broker time, a watermark bounds the
    state instead; rows older than that watermark are then discarded by Spark,
    so only set it when no record can arrive that late. A live broker
    subscription has no landing copies and needs neither.
    """
    if df.isStreaming:
        if copy_delay:
            return df.withWatermark("kafka_ts", copy_delay).dropDuplicatesWithinWatermark(RECORD_KEY)
        return df.dropDuplicates(RECORD_KEY)
    return df.distinct()
