"""Near-copies of documents by the share of their word shingles (Jaccard similarity).

Each distinct text gets a HyperMinHash sketch: its shingle hashes fall into 128
buckets, and each bucket keeps only the leading-zero count of its least hash
and ten mantissa bits after it. Texts that agree in a whole band of four
registers meet in a task, where the share of equal registers, corrected for
chance collisions, estimates their similarity. Texts that may be similar form
clusters, and within a cluster every pair is confirmed on the full shingle
sets. Equal texts are handled once, and a group larger than a tile is spread
over several tasks.

Words are runs of characters other than ASCII white space, with A-Z lowered. A
text with fewer words than a shingle is one shingle; a text without words, or a
null text, has none and is linked with nothing.

A pair just at the threshold escapes all 32 bands with a chance of about 5 in a
million; the estimate is given five standard deviations of room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.grouping import Forest, components, groups, tiled
from keyedflow.llm.hashing import RangeHasher, mix, spans
from keyedflow.llm.tables import flat_bytes, stage, text_blocks
from keyedflow.session import read_table

SHINGLE_WORDS = 5
PERCENT = 75
BUCKETS = 128
BAND_ROWS = 4
MANTISSA_BITS = 10
EMPTY = 0xFFFF
TILE_ROWS = 1500
# Hashing needs some 50 bytes of memory per byte of text in a block.
BLOCK = 1 << 19


class Shingler:
    """Sorted distinct shingle hashes of texts, a block of texts at a time."""

    def __init__(self, size: int):
        self.size = size
        self.hasher = RangeHasher()
        self.space = np.zeros(256, bool)
        self.space[[0x20, *range(0x09, 0x0E)]] = True
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        self.factor = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        body, ends = flat_bytes(texts)
        self.hasher.load(self.lower[body])
        inside = ~self.space[body]
        start, end = spans(inside, ends)
        word = mix(self.hasher.ranges(start, end))
        first = np.searchsorted(start, ends)
        padded = np.concatenate([word, np.zeros(self.size, np.uint64)])
        shingle = mix(sum(padded[k:k + len(word)] * self.factor[k] for k in range(self.size))) if len(word) else word
        out = []
        for a, b in zip(first.tolist(), first[1:].tolist()):
            if b - a >= self.size:
                out.append(np.unique(shingle[a:b - self.size + 1]))
            elif b > a:
                out.append(mix(np.sum(word[a:b] * self.factor[:b - a], dtype=np.uint64, keepdims=True)))
            else:
                out.append(shingle[:0])
        return out


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of HyperMinHash registers per set of hashes."""
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    edge = np.arange(BUCKETS, dtype=np.uint64) << shift
    least = np.zeros((len(sets), BUCKETS), np.uint64)
    there = np.zeros((len(sets), BUCKETS), bool)
    for i, hashes in enumerate(sets):
        if len(hashes):
            value = hashes[np.minimum(np.searchsorted(hashes, edge), len(hashes) - 1)]
            there[i] = (value >> shift) == np.arange(BUCKETS, dtype=np.uint64)
            least[i] = value
    rest = (least << np.uint64(BUCKETS.bit_length() - 1)) | np.uint64(1 << 12)
    zeros = (53 - np.frexp((rest >> np.uint64(11)).astype(np.float64))[1]).astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    return np.where(there, (zeros << np.uint64(MANTISSA_BITS)) | mantissa, np.uint64(EMPTY)).astype(np.uint16)


def sketches(docs: DataFrame, text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without its text, with ``n_shingles`` and the sketch ``registers`` added."""
    kept = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)
        for block in text_blocks(batches, text, BLOCK):
            sets = shingler.sets(block.column(text))
            rows = registers(sets)
            yield pa.RecordBatch.from_arrays(
                [block.column(c) for c in kept] + [pa.array([len(s) for s in sets], pa.int64()),
                                                   pa.array([r.tobytes() for r in rows], pa.binary())],
                [*kept, "n_shingles", "registers"])

    schema = docs.select(*kept).withColumns({"n_shingles": F.lit(0).cast("long"), "registers": F.lit(b"")}).schema
    return docs.select(*kept, text).mapInArrow(run, schema)


def _bands(sketched: DataFrame) -> DataFrame:
    """One row ``(band, node)`` per band of registers that is not wholly empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint64).reshape(batch.num_rows, -1)
            number = np.arange(rows.shape[1], dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            key = mix(mix(rows) + number).view(np.int64)
            i, j = np.nonzero(rows != np.uint64(0xFFFFFFFFFFFFFFFF))
            yield pa.RecordBatch.from_arrays([pa.array(key[i, j]), batch.column("node").take(pa.array(i))], ["band", "node"])

    return sketched.select("node", "registers").mapInArrow(run, "band long, node binary")


def _may_be_similar(members: DataFrame, percent: int) -> DataFrame:
    """Links ``(node, root)`` that join the texts of a band whose estimated similarity is high enough."""
    chance = sum(4.0 ** -(z + 1) for z in range(50)) / (1 << MANTISSA_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()
        for table in groups(batches, "tile"):
            nodes = table["node"].to_pylist()
            rows = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(len(nodes), -1)
            used = rows != EMPTY
            todo = np.arange(len(nodes))
            while len(todo):
                # all texts reachable from one, breadth first: each is compared once with those not yet reached
                front, todo = todo[:1], todo[1:]
                while len(front) and len(todo):
                    i, front = front[0], front[1:]
                    equal = ((rows[todo] == rows[i]) & used[i]).sum(1)
                    either = np.maximum((used[todo] | used[i]).sum(1), 1)
                    share = (equal / either - chance) / (1 - chance)
                    near = share >= percent / 100 - 5 * np.sqrt(0.25 / either)
                    for j in todo[near].tolist():
                        forest.link(nodes[i], nodes[j])
                    front, todo = np.concatenate([front, todo[near]]), todo[~near]
        found = forest.edges()
        if found:
            node, root = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.binary()), pa.array(root, pa.binary())], ["node", "root"])

    return (members.select("tile", "node", "registers").repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(run, "node binary, root binary"))


def similar_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Every pair of sets with ``100 * shared >= percent * union``, by products of 0/1 matrices."""
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        if 100 * shared >= percent * (size.sum() - shared):
            yield 0, 1
        return
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    common = count[column] > 1
    row, column = row[common], (np.cumsum(count > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        shared += part @ part.T
    for i in range(len(sets) - 1):
        both = shared[i, i + 1:].astype(np.int64)
        for j in np.flatnonzero(100 * both >= percent * (size[i] + size[i + 1:] - both)).tolist():
            yield i, i + 1 + j


def _confirmed(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(node, root)`` between texts of one tile whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, forest = Shingler(size), Forest()
        for table in groups(batches, "tile"):
            nodes, sets = table["node"].to_pylist(), []
            for block in text_blocks(iter(table.to_batches()), "text", BLOCK):
                sets += shingler.sets(block.column("text"))
            for i, j in similar_pairs(sets, percent) if len(sets) > 1 else ():
                forest.link(nodes[i], nodes[j])
        found = forest.edges()
        if found:
            node, root = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.binary()), pa.array(root, pa.binary())], ["node", "root"])

    return (members.select("tile", "node", "text").repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(run, "node binary, root binary"))


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                percent: int = PERCENT) -> DataFrame:
    """The group of near-copies of every row.

    Returns one row per row of ``docs``: its id, ``node`` (the digest of its
    text), ``n_shingles``, ``root`` (a value shared by all texts of a group;
    null for a text without words) and ``component_id``, the least id in the
    group. A null id is never the least; where a group has only null ids, or
    a text no words, ``component_id`` is the row's own id.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.unhex(F.md5(F.coalesce(text, F.lit("")))).alias("node"), F.col(text).alias("text"))
    rows = stage(sketches(source, "text", size), "sketches")
    texts = stage(rows.where("n_shingles > 0").groupBy("node")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers")), "texts")

    bands = _bands(texts)
    shared = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stage(bands.join(shared, "band"), "bands").join(texts.select("node", "registers"), "node")
    maybe = components(_may_be_similar(tiled(members, "band", "node", "size", TILE_ROWS), percent))

    clusters = maybe.select("node", "root").unionByName(maybe.select(F.col("root").alias("node"), "root").distinct())
    sizes = clusters.groupBy("root").agg(F.count("*").alias("size"))
    chosen = clusters.join(sizes, "root").join(texts.select("node", "doc_id"), "node")
    full = (source.alias("s").join(chosen.alias("c"), (F.col("s.node") == F.col("c.node")) & F.col("s.doc_id").eqNullSafe(F.col("c.doc_id")))
            .select("s.node", "s.text", "c.root", "c.size"))
    linked = components(_confirmed(tiled(full, "root", "node", "size", TILE_ROWS), size, percent))

    grouped = texts.select("node", "doc_id").join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = grouped.select("node", "root").join(least, "root")
    return (rows.drop("registers").join(labels, "node", "left")
            .select("doc_id", "node", "n_shingles", "root", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_copy_report(spark: SparkSession, base: str) -> DataFrame:
    """Group of near-copies for every document: shingle count, least id of the group, and whether it is kept.

    One row per row of ``documents``. Rows without an id are never kept here,
    as no id can name them.
    """
    found = near_copies(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-copies; texts without words all stay.

    The row with the least id stays. Columns are those of ``docs``.
    """
    found = near_copies(docs)
    keep = (found.where("root IS NOT NULL").groupBy("root")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "node")).alias("first"))
            .select(F.col("first.node").alias("_node"), F.col("first.doc_id").alias("_id")))
    marked = docs.withColumn("_text", F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    kept = (marked.join(keep, (F.col("_text") == F.col("_node")) & F.col("doc_id").eqNullSafe(F.col("_id")))
            .dropDuplicates(["_text", "doc_id"]))
    bare = docs.where(~F.coalesce("text", F.lit("")).rlike("[^\\x20\\x09-\\x0D]"))
    return kept.select(*docs.columns).unionByName(bare)
