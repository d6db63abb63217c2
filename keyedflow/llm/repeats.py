"""Passages of a given length in bytes that stand in the texts more than once.

Sorting every suffix of a corpus would move each byte's suffix through a
shuffle. A cover of the texts avoids that: every window of ``size`` bytes owns
the shorter string with the least hash inside it, its anchor. Equal windows own
equal anchors at the same distance, wherever they stand, so only suffixes that
begin at anchors need to be told apart, about one in seventy bytes.

Suffixes with equal anchors form a bucket, and most buckets hold one suffix and
are dropped. In the others, the windows around an anchor form a run. A run
whose bytes all stand elsewhere around an equal anchor is a repeat as a whole.
What is left are runs at the borders of repeated passages. They are cut into
pieces of a few windows, which are compared in the same way by the bytes that
their windows have in common, and only what is still open is compared window by
window. Every hash is joined with that of its anchor, 128 bits in all.

Texts are UTF-8 bytes, a null text is empty, and no window crosses from one text
into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.hashing import RangeHasher, mix
from keyedflow.llm.tables import flat_bytes, stage, text_blocks
from keyedflow.session import read_table

SIZE = 400
BLOCK = 2 << 20
RUN = "struct<start:int,windows:int,whole:boolean,expand:boolean,name:long,place:int>"


def anchor_size(size: int) -> int:
    """Length of an anchor: longer ones are rarer by chance, shorter ones leave fewer suffixes."""
    return max(1, size * 16 // 25)


def runs(body: np.ndarray, ends: np.ndarray, size: int, hasher: RangeHasher) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: text number, start, windows, anchor's place, anchor's name, content.

    ``start`` counts from the beginning of the text.
    """
    none = tuple(np.zeros(0, np.int64) for _ in range(4)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    if len(body) < size:
        return none
    hasher.load(body)
    short, bits = anchor_size(size), np.uint64(len(body).bit_length())
    name = mix(hasher.windows(short))
    least = (name >> bits << bits) | np.arange(len(name), dtype=np.uint64)
    span, reach = size - short + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[:reach - span], least[span - reach:])
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    last = np.repeat(ends[1:] - size, np.diff(ends))[:len(at)]
    first = np.flatnonzero(np.arange(len(at)) <= last)
    if not len(first):
        return none
    opens = np.ones(len(first), bool)
    opens[1:] = (at[first[1:]] != at[first[:-1]]) | (first[1:] != first[:-1] + 1)
    where = np.flatnonzero(opens)
    start, count = first[where], np.diff(np.append(where, len(first)))
    place = at[start] - start
    whole = mix(mix(hasher.ranges(start, start + count + size - 1)) + (place * 1_000_003 + count).astype(np.uint64))
    text = np.searchsorted(ends, start, side="right") - 1
    return text, start - ends[text], count, place, name[at[start]], whole


def _suffixes(docs: DataFrame, size: int) -> DataFrame:
    """One row per run of windows with its text's key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for block in text_blocks(batches, "text", BLOCK):
            body, ends = flat_bytes(block.column("text"))
            text, start, count, place, name, whole = runs(body, ends, size, hasher)
            yield pa.RecordBatch.from_arrays(
                [block.column("key").take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                 pa.array(place.astype(np.int32)), pa.array(name.view(np.int64)), pa.array(whole.view(np.int64))],
                ["key", "start", "windows", "place", "name", "content"])

    return docs.select("key", "text").mapInArrow(run, "key binary, start int, windows int, place int, name long, content long")


def _pieces(candidates: DataFrame, size: int, step: int) -> DataFrame:
    """The runs to be expanded, cut into pieces of up to ``step`` neighbouring windows.

    The cuts lie at fixed distances from the anchor, and ``name`` stands for the bytes that all windows between two
    cuts have in common, so equal windows are in pieces of equal name. ``content`` stands for all bytes of the piece.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for block in text_blocks(batches, "text", BLOCK):
            body, ends = flat_bytes(block.column("text"))
            hasher.load(body)
            flat = block.column("runs").flatten()
            start, windows, place = (flat.field(f).to_numpy().astype(np.int64) for f in ("start", "windows", "place"))
            lowest = place - windows + 1
            count = place // step - lowest // step + 1
            of = np.repeat(np.arange(len(count)), count)
            cut = place[of] // step - (np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count))
            high, low = np.minimum(place[of], cut * step + step - 1), np.maximum(lowest[of], cut * step)
            text = np.repeat(np.arange(block.num_rows), np.diff(block.column("runs").offsets.to_numpy()))[of]
            anchor = ends[text] + start[of] + place[of]
            common = mix(mix(hasher.ranges(anchor - cut * step, anchor - cut * step + size - step + 1)) + cut.astype(np.uint64))
            name = flat.field("name").to_numpy()[of] ^ common.view(np.int64)
            content = mix(mix(hasher.ranges(anchor - high, anchor - low + size)) + (high * 1_000_003 + low).astype(np.uint64))
            pieces = pa.RecordBatch.from_arrays(
                [block.column("number").take(pa.array(text)), pa.array((start[of] + place[of] - high).astype(np.int32)),
                 pa.array((high - low + 1).astype(np.int32)), pa.array(high.astype(np.int32)), pa.array(name),
                 pa.array(content.view(np.int64))], ["number", "start", "windows", "place", "name", "content"])
            for at in range(0, len(of), 200_000):
                yield pieces.slice(at, 200_000)

    open_runs = F.filter("runs", lambda r: r.expand)
    return candidates.select("number", "text", open_runs.alias("runs")).where(F.size("runs") > 0).mapInArrow(
        run, "number long, start int, windows int, place int, name long, content long")


def _listed(runs: DataFrame, text: str) -> DataFrame:
    """Per text, named by the column ``text``, its runs that are repeated as a ``whole`` and those to ``expand``.

    A run is whole if an equal one stands elsewhere. One of each kind is expanded if its anchor has runs of other kinds.
    All questions about an anchor are answered where its runs are sorted, so these cross one shuffle and are never written.
    """
    bucket, own = Window.partitionBy("name"), F.struct(text, "start")
    kind = Window.partitionBy("name", "content").orderBy(text, "start")
    marked = (runs.withColumns({"n": F.count("*").over(bucket), "least": F.min("content").over(bucket), "most": F.max("content").over(bucket)})
              .where("n > 1").withColumns({"before": F.lag(own).over(kind), "after": F.lead(own).over(kind)})
              .where(~own.eqNullSafe(F.col("before")))  # copies of a text list its runs once
              .withColumns({"whole": F.expr("before IS NOT NULL OR after IS NOT NULL"), "expand": F.expr("before IS NULL AND least < most")})
              .where("whole OR expand"))
    return marked.groupBy(text).agg(F.collect_list(F.struct("start", "windows", "whole", "expand", "name", "place")).cast(f"array<{RUN}>").alias("runs"))


def covered(spans: np.ndarray) -> np.ndarray:
    """Sorted ``(start, end)`` spans joined where they touch or overlap."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    end = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > end[:-1])
    return np.stack([spans[new, 0], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]], 1)


def _without(candidates: DataFrame, size: int) -> DataFrame:
    """Per text key: bytes removed, number of removed runs, and the bytes that are left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK):
            body, ends = flat_bytes(block.column("text"))
            removed, number, left = [], [], []
            for i, found in enumerate(block.column("runs")):
                start = found.values.field("start").to_numpy().astype(np.int64)
                end = start + found.values.field("windows").to_numpy() + size - 1
                spans = covered(np.stack([start, end], 1))
                text = body[ends[i]:ends[i + 1]].tobytes()
                edge = [0, *spans.ravel().tolist(), len(text)]
                left.append(b"".join([text[a:b] for a, b in zip(edge[::2], edge[1::2])]))
                removed.append(len(text) - len(left[-1]))
                number.append(len(spans))
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), pa.array(removed, pa.int64()), pa.array(number, pa.int64()), pa.array(left, pa.binary())],
                ["key", "n_removed", "n_spans", "kept"])

    return candidates.select("key", "text", "runs").mapInArrow(run, "key binary, n_removed long, n_spans long, kept binary")


def without_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """What is left of each text that holds a string of ``size`` bytes found at any other place too.

    ``docs`` has ``doc_id`` and ``text``. Returns one row per distinct text with
    repeats: ``key`` (the MD5 digest of the text), ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``, the remaining bytes.
    """
    source = docs.select("doc_id", F.col("text"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key")).where(F.octet_length("text") >= size)
    one = source.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    listed = _listed(_suffixes(source, size), "key").join(one, "key")
    candidates = (source.alias("s").join(listed.alias("l"), (F.col("s.key") == F.col("l.key")) & F.col("s.doc_id").eqNullSafe(F.col("l.doc_id")))
                  .select("s.key", "s.text", "l.runs"))
    # short numbers for the texts, as each of the many pieces carries one
    candidates = stage(candidates.withColumn("number", F.monotonically_increasing_id()), "repeat_candidates")
    pieces = stage(_listed(_pieces(candidates, size, max(1, size // 25)), "number"), "repeat_pieces")
    windows = _listed(_pieces(candidates.select("number", "text").join(pieces, "number"), size, 1), "number")
    repeated = F.expr("transform(filter(runs, r -> r.whole), r -> struct(r.start, r.windows))")
    every = (candidates.select("number", "key", "text", repeated.alias("long"))
             .join(pieces.select("number", repeated.alias("short")), "number", "left")
             .join(windows.select("number", repeated.alias("single")), "number", "left")
             .withColumn("runs", F.concat("long", F.coalesce("short", F.array()), F.coalesce("single", F.array()))))
    return _without(every, size).where("n_removed > 0").dropDuplicates(["key"])


def repeat_report(spark: SparkSession, base: str) -> DataFrame:
    """Bytes of every document that stand in 400-byte strings found elsewhere, and a digest of the rest.

    One row per row of ``documents``.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit("")).cast("binary")
    digests = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.unhex(F.md5(text)).alias("key"), F.sha2(text, 256).alias("whole"))
    found = without_repeats(docs).select("key", "n_removed", "n_spans", F.sha2("kept", 256).alias("rest"))
    return digests.join(found, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("rest", "whole").alias("kept_sha256"))
