"""Shards by jump consistent hashing.

A row's key and the number of shards alone decide its shard, without any table
of shards. When a shard is appended, the rows that move all go to the new one,
and they are no more than its fair share. Within a shard, rows are numbered
without gaps: rows are counted per piece of a written file, and each piece
continues where the pieces before it end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.tables import stage
from keyedflow.session import read_table

SHARDS = 24
PIECE_ROWS = 1 << 18


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key."""
    key = keys.astype(np.int64).view(np.uint64).copy()
    shard, ahead = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
    live = np.arange(len(key))
    while len(live):
        shard[live] = ahead[live]
        key[live] = key[live] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (key[live] >> np.uint64(33)).astype(np.float64) + 1
        ahead[live] = ((shard[live] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        live = live[ahead[live] < shards]
    return shard


def with_shards(rows: DataFrame, key: str, counts: dict[str, int]) -> DataFrame:
    """``rows`` with an int column per entry of ``counts``: the shard among that many.

    Keys may be of any type; a null key is a key like any other.
    """
    kept = [c for c in rows.columns if c not in counts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("_key").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(jump(keys, n), pa.int32()) for n in counts.values()], [*kept, *counts])

    schema = rows.select(*kept).withColumns({c: F.lit(0) for c in counts}).schema
    return rows.select(*kept, F.xxhash64(key).alias("_key")).mapInArrow(run, schema)


def numbered(rows: DataFrame, group: str, to: str = "slot", piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``rows`` with ``to``, a number from 0 without gaps within each ``group``."""
    source = stage(rows.drop(to), "shards")
    placed = source.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    placed = placed.withColumn("_piece", F.expr(f"_row div {piece_rows}"))
    place = [group, "_file", "_piece"]
    before = Window.partitionBy(group).orderBy("_file", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    begin = placed.groupBy(*place).count().withColumn("_begin", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    inside = F.row_number().over(Window.partitionBy(*place).orderBy("_row")) - 1
    return (placed.join(begin, place).withColumn(to, (F.col("_begin") + inside).cast("long"))
            .select(*source.columns, to))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and place of every document among 24 shards, and its shard among 25.

    One row per row of ``documents``. ``size`` is the text's UTF-8 length plus
    8; a null text has no bytes and the checksum of an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = numbered(with_shards(rows, "doc_id", {"shard": SHARDS, "grown_shard": SHARDS + 1}), "shard")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
