"""Keyed records carried from one micro-batch to the next, with hot keys spread over tasks.

A stored keyed state hands all rows of a key to one call in one task. The jobs
here run inside ``foreachBatch`` instead, where a micro-batch is an ordinary
DataFrame: its rows can be pre-aggregated, cut into chunks of their order and
joined with what earlier micro-batches left.

:class:`CommitLog` keeps what a job writes. Every attempt at a micro-batch writes
to a folder of its own, and one ledger row makes the attempt count. A
micro-batch replayed after a failure is therefore applied once, half-written
attempts are never read, and nothing has to be deleted.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyedflow.operators.running import ordinal_chunk
from keyedflow.sources.tables import read_if_present

LEDGER = "version bigint, batch bigint, attempt string, clock bigint"


@dataclass
class CommitLog:
    """What a job wrote under ``folder``, in the order of its commits; one job at a time may write."""

    spark: SparkSession
    folder: str
    _entries: list | None = field(default=None, init=False)
    _lock: threading.RLock = field(default_factory=threading.RLock, init=False, repr=False)

    @property
    def entries(self) -> list:
        """Committed ``(version, batch, attempt, clock)`` rows, one per micro-batch or closing."""
        if self._entries is None:
            ledger = read_if_present(self.spark, f"{self.folder}/ledger", LEDGER)
            self._entries = [] if ledger is None else [tuple(r) for r in ledger.orderBy("version").collect()]
        return self._entries

    def committed(self, batch_id: int) -> bool:
        return any(batch == batch_id for _, batch, _, _ in reversed(self.entries))

    def commit(self, batch_id: int | None, attempt: str, clock: int | None = None) -> None:
        entry = (len(self.entries), batch_id, attempt, clock)
        self.spark.createDataFrame([entry], LEDGER).coalesce(1).write.mode("append").parquet(f"{self.folder}/ledger")
        self.entries.append(entry)

    def path(self, name: str, attempt: str) -> str:
        return f"{self.folder}/{name}/attempt={attempt}"

    def batch_rows(self, batch_id: int) -> DataFrame:
        """The ``rows`` that a committed micro-batch wrote."""
        attempt = next(a for _, batch, a, _ in reversed(self.entries) if batch == batch_id)
        return self.spark.read.parquet(self.path("rows", attempt))

    def _counted(self, rows: DataFrame) -> DataFrame:
        """``rows`` of committed attempts only; the few attempts go to the rows, as most rows share one."""
        attempts = self.spark.createDataFrame([(e[2],) for e in self.entries], "attempt string")
        return rows.join(F.broadcast(attempts), "attempt", "left_semi").drop("attempt")

    def read(self, name: str) -> DataFrame:
        """The rows called ``name`` of all committed attempts."""
        return self._counted(self.spark.read.parquet(f"{self.folder}/{name}"))

    def stream(self, name: str) -> DataFrame:
        """The rows called ``name`` of the attempts committed so far as a stream, for a job that runs after this one."""
        fields = [f for f in self.spark.read.parquet(f"{self.folder}/{name}").schema if f.name != "attempt"]
        schema = StructType([*fields, StructField("attempt", StringType())])
        return self._counted(self.spark.readStream.schema(schema).parquet(f"{self.folder}/{name}"))


def with_earlier(rows: DataFrame, keys: Sequence[str], before: DataFrame | None, record: str) -> DataFrame:
    """``rows`` with their key's record in ``before`` as a column ``before`` (null for a new key); ``record`` is its type."""
    if before is None:
        return rows.withColumn("before", F.lit(None).cast(record))
    known = before.select(F.struct(*keys).alias("_key"), F.col("record").alias("before"))
    return rows.withColumn("_key", F.struct(*keys)).join(known, "_key", "left").drop("_key")


@dataclass
class CarriedRecords(CommitLog):
    """A record per key that every row of a stream changes, one output row per input row.

    ``step(rows, before)`` gets a micro-batch and the records that earlier ones
    left, ``(*keys, record)``, and returns the rows with a column ``record``: the
    key's record after that row. The record of the last row in ``order`` is
    carried on. :meth:`attach` joins the earlier records to rows. Where a key's
    record can be told from the micro-batch without running through its rows in
    order, as with totals, ``latest(rows, before)`` gives ``(*keys, record)``, and
    the written rows are not read back for it.

    A micro-batch writes the records of its own keys only; every ``full_every``
    micro-batches all records are written together, so reading them back takes
    at most so many small parts.
    """

    keys: Sequence[str] = ()
    order: str = "seq"
    step: Callable[[DataFrame, DataFrame | None], DataFrame] = None
    full_every: int = 16
    latest: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None

    def attach(self, rows: DataFrame, before: DataFrame | None, record: str) -> DataFrame:
        """``rows`` with their key's earlier record as ``before`` (null for a new key); ``record`` is its type."""
        return with_earlier(rows, self.keys, before, record)

    def records(self) -> DataFrame | None:
        """The latest record of every key; None before the first micro-batch."""
        if not self.entries:
            return None
        newest = len(self.entries) - 1
        parts = [self.spark.read.parquet(self.path("records", attempt)).withColumn("_version", F.lit(version))
                 for version, _, attempt, _ in self.entries[newest - newest % self.full_every:]]
        while len(parts) > 1:
            parts = [parts[0].unionByName(parts[1]), *parts[2:]]
        return parts[0].groupBy(*self.keys).agg(F.max_by("record", "_version").alias("record"))

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        with self._lock:
            if self.committed(batch_id):
                return
            attempt, before = uuid.uuid4().hex, self.records()
            self.step(rows, before).write.parquet(self.path("rows", attempt))
            if self.latest is not None:
                latest = self.latest(rows, before)
            else:
                written = self.spark.read.parquet(self.path("rows", attempt))
                latest = written.groupBy(*self.keys).agg(F.max_by("record", self.order).alias("record"))
            if before is not None and len(self.entries) % self.full_every == 0:
                latest = latest.withColumn("_new", F.lit(1)).unionByName(before.withColumn("_new", F.lit(0)))
                latest = latest.groupBy(*self.keys).agg(F.max_by("record", "_new").alias("record"))
            latest.write.parquet(self.path("records", attempt))
            self.commit(batch_id, attempt)


@dataclass
class DistinctRecords(CarriedRecords):
    """The records of a stream without those that came before, at about one bit of memory per record.

    A record is known by a group (``keys``, such as topic and partition) and an
    ``offset`` within it, which never is negative. Copies are equal in all columns.
    Seen offsets are kept as bitmaps of 32,768 offsets each, so a busy group is
    spread over tasks, and copies are found however late they come.
    """

    offset: str = "koffset"

    def __post_init__(self) -> None:
        self.keys = [*self.keys, "_block"]

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        with self._lock:
            if self.committed(batch_id):
                return
            attempt, before = uuid.uuid4().hex, self.records()
            block, bit = F.bitmap_bucket_number(self.offset), F.bitmap_bit_position(self.offset)
            fresh = rows.distinct()
            if before is not None:
                byte = F.conv(F.hex(F.substring("record", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
                seen = F.coalesce(F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1, F.lit(False))
                fresh = fresh.withColumn("_block", block).join(before, self.keys, "left").where(~seen).select(*rows.columns)
            fresh.write.parquet(self.path("rows", attempt))
            marks = self.spark.read.parquet(self.path("rows", attempt)).withColumn("_block", block)
            marks = marks.groupBy(*self.keys).agg(F.bitmap_construct_agg(bit).alias("record"))
            if before is not None:
                # Blocks that got new marks are written whole, the others only from time to time.
                how = "full" if len(self.entries) % self.full_every == 0 else "left"
                old = before.withColumnRenamed("record", "_old")
                marks = marks.join(old, self.keys, how).select(*self.keys, F.array("record", "_old").alias("_both"))
                marks = marks.select(*self.keys, F.explode("_both").alias("record")).groupBy(*self.keys).agg(
                    F.bitmap_or_agg("record").alias("record"))
            marks.write.parquet(self.path("records", attempt))
            self.commit(batch_id, attempt)


def joined_spans(spans: DataFrame, by: Sequence[str], gap: int) -> DataFrame:
    """``(start, last, total)`` spans of each group, joined where the next begins at most ``gap`` after all before it."""
    w = Window.partitionBy(*by).orderBy("start", "last")
    reach = F.max("last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reach.isNull() | (F.col("start") - reach > gap), 1).otherwise(0)
    numbered = spans.withColumn("_new", begins).withColumn("_span", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*by, "_span").agg(
        F.min("start").alias("start"), F.max("last").alias("last"), F.sum("total").cast("bigint").alias("total")).drop("_span")


@dataclass
class LiveSessions(CommitLog):
    """Sums per key over sessions of a live feed, each emitted once, when it closes.

    Rows are stamped with their time of arrival, which never goes back along
    the feed. A row at most ``gap_us`` after its key's row before joins that
    row's session. The clock of the job is the greatest arrival so far: whatever
    key a row has, it closes the sessions of all keys that were silent for
    longer than the gap. On a silent feed, :meth:`close_idle` moves the clock by
    a timer, and :meth:`close_all` ends the sessions left at the end of input.
    Results don't depend on the cuts between micro-batches, nor on when they ran.
    """

    keys: Sequence[str] = ()
    arrival: str = "arrival"
    value: str = "num"
    gap_us: int = 5_000_000
    # Sessions are first joined within slices of time, so that a busy key is spread over tasks.
    slice_us: int = 3_600_000_000

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        at = F.unix_micros(self.arrival)
        with self._lock:
            if self.committed(batch_id):
                return
            spans = rows.select(*self.keys, at.alias("start"), at.alias("last"), F.col(self.value).cast("bigint").alias("total"))
            clock = max([c for c in (rows.agg(F.max(at)).first()[0], self._clock()) if c is not None], default=None)
            sliced = spans.withColumn("_slice", ordinal_chunk("start", self.slice_us))
            self._advance(joined_spans(sliced, [*self.keys, "_slice"], self.gap_us).drop("_slice"), batch_id, clock)

    def close_idle(self, now_us: int) -> None:
        """Close the sessions that were silent for longer than the gap at ``now_us``; no earlier row may still arrive."""
        with self._lock:
            if self.entries and now_us > (self._clock() or now_us - 1) and not self._open(now_us - self.gap_us).isEmpty():
                self._advance(None, None, now_us)

    def close_all(self) -> None:
        """Close every session: the input has ended."""
        with self._lock:
            if self.entries and not self._open().isEmpty():
                self._advance(None, None, self._clock(), all_closed=True)

    def _clock(self) -> int | None:
        return self.entries[-1][3] if self.entries else None

    def _open(self, silent_since: int | None = None) -> DataFrame:
        found = self.spark.read.parquet(self.path("sessions", self.entries[-1][2])).where("NOT closed").drop("closed")
        return found if silent_since is None else found.where(F.col("last") < silent_since)

    def _advance(self, spans: DataFrame | None, batch_id: int | None, clock: int | None, all_closed: bool = False) -> None:
        attempt = uuid.uuid4().hex
        if self.entries:
            spans = self._open() if spans is None else spans.unionByName(self._open())
        joined = joined_spans(spans, self.keys, self.gap_us)
        closed: Column = F.lit(True) if all_closed else F.col("last") + self.gap_us < F.lit(clock).cast("bigint")
        joined.withColumn("closed", F.coalesce(closed, F.lit(False))).write.parquet(self.path("sessions", attempt))
        self.commit(batch_id, attempt, clock)

    def result(self) -> DataFrame:
        """Closed sessions: keys, first arrival, last arrival plus the gap, and the sum."""
        return self.read("sessions").where("closed").select(
            *self.keys, F.timestamp_micros("start").alias("window_start"),
            F.timestamp_micros(F.col("last") + self.gap_us).alias("window_end"), "total")
