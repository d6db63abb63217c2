"""Keyed result stores with last-write-wins upserts, written by streaming jobs.

A keyed store holds the latest value per key, like a hash in a key-value
store or a table with a primary key. Jobs write *absolute* values (current
totals), never increments, so writing the same batch twice leaves the store
unchanged.

:class:`TableKeyedStore` keeps the store as files under one folder:

- ``log/query=<id>/batch=<n>/attempt=<a>/``: the rows one micro-batch wrote;
- ``ledger/query=<id>/batch=<n>/``: one row per committed micro-batch, with
  its attempt and its place in the order of commits.

A batch counts only once its ledger row exists, and a batch whose ledger row
exists is skipped, so a micro-batch replayed after a failure is applied at
most once and a half-written batch is never visible. ``<id>`` is the id that
Spark keeps in the query's checkpoint: a query resumed from its checkpoint
continues its own ledger, and one started on a new checkpoint gets a new one.
Commits are counted, not timed, so clocks have no say in which value is the
latest. Every step is a Spark job; no row passes through the driver.

:class:`HashClientSink` writes the same rows to a live key-value store through
a client opened once per task.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from typing import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.sources.tables import read_if_present

LEDGER = "query string, batch bigint, attempt string, commit bigint"
INITIAL = "initial"


def one_row_per_key(df: DataFrame, keys: Sequence[str], order: str | None) -> DataFrame:
    """Reduce a batch to one row per key: the row latest in ``order``.

    Rows that are already unique per key (an aggregate in update mode) pass
    through unchanged when ``order`` is None.
    """
    if order is None:
        return df
    values = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*values), F.col(order))
    return df.groupBy(*keys).agg(best.alias("_v")).select(*keys, *[F.col(f"_v.{c}") for c in values if c != order])


@dataclass
class TableKeyedStore:
    """A keyed store kept as Parquet files with a batch ledger (see module doc).

    Jobs that follow each other may write the same keys: the later job wins.
    Jobs that run at the same time should write different keys.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    values: Sequence[str]
    _last_commit: int | None = field(default=None, init=False)

    def initialize(self, initial: DataFrame) -> "TableKeyedStore":
        """Load the content from before the first job; a store that has it already keeps its own."""
        if not self.committed(INITIAL, 0):
            self._append(initial, INITIAL, 0)
        return self

    def _ledger(self, below: str = "") -> DataFrame | None:
        return read_if_present(self.spark, f"{self.path}/ledger{below}", LEDGER, f"{self.path}/ledger")

    def committed(self, query_id: str, batch_id: int) -> bool:
        done = self._ledger(f"/query={query_id}/batch={batch_id}")
        return done is not None and not done.isEmpty()

    def write_batch(self, rows: DataFrame, batch_id: int, query_id: str = "q",
                    order: str | None = None) -> bool:
        """Upsert one micro-batch; returns False when the batch was already committed.

        A replayed batch is still run to the end through the ``noop`` sink:
        a stateful query commits its state only when every partition of the
        batch has been processed.
        """
        if self.committed(query_id, batch_id):
            rows.write.format("noop").mode("overwrite").save()
            return False
        self._append(one_row_per_key(rows, self.keys, order), query_id, batch_id)
        return True

    def _append(self, rows: DataFrame, query_id: str, batch_id: int) -> None:
        if self._last_commit is None:
            done = self._ledger()
            self._last_commit = (done.agg(F.max("commit")).first()[0] or 0) if done is not None else 0
        attempt = uuid.uuid4().hex
        where = f"query={query_id}/batch={batch_id}"
        rows.select(*self.keys, *self.values).write.parquet(f"{self.path}/log/{where}/attempt={attempt}")
        self.spark.range(1).select(
            F.lit(attempt).alias("attempt"), F.lit(self._last_commit + 1).cast("bigint").alias("commit"),
        ).write.mode("append").parquet(f"{self.path}/ledger/{where}")
        self._last_commit += 1

    def foreach_batch(self, order: str | None = None) -> Callable:
        """A ``foreachBatch`` function that upserts each micro-batch under its query's own id."""

        def write(batch_df: DataFrame, batch_id: int) -> None:
            self.write_batch(batch_df, batch_id, running_query_id(batch_df.sparkSession), order)

        return write

    def read(self) -> DataFrame:
        """Current content: per key, the value of the latest committed write."""
        ledger = self._ledger()
        if ledger is None or ledger.isEmpty():
            raise FileNotFoundError(f"empty keyed store: {self.path}")
        log = self.spark.read.parquet(f"{self.path}/log")
        log = log.select(*self.keys, *self.values, F.col("query").cast("string"),
                         F.col("batch").cast("bigint"), F.col("attempt").cast("string"))
        best = F.max_by(F.struct(*[F.col(v) for v in self.values]), F.col("commit"))
        return log.join(ledger, ["query", "batch", "attempt"]).groupBy(*self.keys).agg(best.alias("_v")).select(
            *self.keys, *[F.col(f"_v.{v}").alias(v) for v in self.values])


def running_query_id(spark: SparkSession) -> str:
    """Inside ``foreachBatch``: the id of the streaming query, which its checkpoint keeps."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


class HashClientSink:
    """Write ``(hash_name, field, value)`` rows to a live key-value store.

    ``client_factory()`` opens a client (one per task) with ``hset(name,
    mapping)`` and ``close()``. Rows of a batch are first reduced to one per
    ``(hash_name, field)``; each task then sends its rows in pipelined groups of
    ``group_size``. A dropped connection is re-opened up to ``retries`` times;
    as values are absolute, re-sending a group is harmless.
    """

    def __init__(self, client_factory: Callable, group_size: int = 500, retries: int = 3,
                 retry_wait_s: float = 1.0):
        self.client_factory = client_factory
        self.group_size = group_size
        self.retries = retries
        self.retry_wait_s = retry_wait_s

    def _send_partition(self, rows: Iterable) -> None:
        factory, size, retries, wait = (self.client_factory, self.group_size, self.retries,
                                        self.retry_wait_s)
        client = None
        group: dict = {}
        count = 0
        try:
            for r in rows:
                group.setdefault(r["hash_name"], {})[r["field"]] = r["value"]
                count += 1
                if count >= size:
                    client = _send_group(client, factory, group, retries, wait)
                    group, count = {}, 0
            if group:
                client = _send_group(client, factory, group, retries, wait)
        finally:
            if client is not None:
                _close_quietly(client)

    def write(self, rows: DataFrame, order: str | None = None) -> None:
        batch = one_row_per_key(rows, ["hash_name", "field"], order).select("hash_name", "field", "value")
        batch.foreachPartition(self._send_partition)

    def foreach_batch(self, order: str | None = None) -> Callable:
        def write(batch_df: DataFrame, batch_id: int) -> None:
            self.write(batch_df, order)

        return write


def _send_group(client, factory, group: dict, retries: int, wait: float):
    """Send a group and return the client in use; a failed reconnect counts as one of the retries."""
    for attempt in range(retries + 1):
        try:
            client = client or factory()
            for name, mapping in group.items():
                client.hset(name, mapping=mapping)
            return client
        except ConnectionError:
            if client is not None:
                _close_quietly(client)
                client = None
            if attempt == retries:
                raise
            time.sleep(wait)


def _close_quietly(client) -> None:
    try:
        client.close()
    except ConnectionError:
        pass
