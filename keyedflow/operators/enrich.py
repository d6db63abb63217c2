"""Enrichment of event rows from dimension tables, region tables and services.

Every enrichment here is a left join that returns exactly one row per input
row. Spark chooses by size in bytes whether to broadcast the smaller side or to
shuffle both, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

import functools
import inspect
import threading
import time
from collections import deque
from typing import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from keyedflow.functions.json import PROVINCE_PATH, has_regeocode, parse_reply, path_string

# When calls have held all places for so long, the task fails and is tried again with a new client.
HANGING_S = 300

def latest_per_key(dim: DataFrame, key: str, value: str, version: str) -> DataFrame:
    """Reduce a dimension to one row per key: the row with the latest ``version``.

    Ties (copies or equal versions) go to the greatest ``value``; a null value
    ranks lowest. This is a grouped max over a struct, so it is partially
    aggregated before the shuffle.
    """
    best = F.max(F.struct(F.col(version).alias("v"), F.col(value).alias("x")))
    return dim.groupBy(key).agg(best["x"].alias(value))


def lookup_name(rows: DataFrame, dim: DataFrame, row_key: str, dim_key: str,
                dim_value: str, version: str, out: str) -> DataFrame:
    """Add ``out`` = the dimension value of the latest row whose key equals ``row_key``.

    Keys match only when equal as text. A miss gives null; exactly one output
    row per input row.
    """
    latest = latest_per_key(dim, dim_key, dim_value, version).select(
        F.col(dim_key).alias("_dim_key"), F.col(dim_value).alias(out))
    joined = rows.join(latest, rows[row_key] == latest["_dim_key"], "left")
    return joined.drop("_dim_key")


def _cells(lo: Column, hi: Column, cell: float) -> Column:
    """Grid cells that the half-open interval ``[lo, hi)`` overlaps."""
    first = F.floor(lo / F.lit(cell))
    last = F.ceil(hi / F.lit(cell)) - 1
    return F.sequence(first, F.greatest(first, last))


def region_lookup(points: DataFrame, regions: DataFrame, lon: str = "longitude",
                  lat: str = "latitude", out: str = "province", cell: float = 1.0) -> DataFrame:
    """Add the region (``province``) whose box contains each point, else null.

    A box holds points with ``lon_min <= lon < lon_max`` and
    ``lat_min <= lat < lat_max``; boxes must not overlap, so a point on a
    shared edge belongs to the box whose lower bound it equals. A bare range
    condition would plan as a nested-loop join, so boxes are first expanded to
    the grid cells of size ``cell`` they overlap, and points are equi-joined to
    their cell before the exact bounds test.
    """
    boxes = regions.select(
        F.col("province").alias("_prov"), "lon_min", "lon_max", "lat_min", "lat_max",
        F.explode(_cells(F.col("lon_min"), F.col("lon_max"), cell)).alias("_cx"),
    ).select("*", F.explode(_cells(F.col("lat_min"), F.col("lat_max"), cell)).alias("_cy"))
    pts = points.withColumn("_px", F.floor(F.col(lon) / F.lit(cell))).withColumn(
        "_py", F.floor(F.col(lat) / F.lit(cell)))
    cond = [
        pts["_px"] == boxes["_cx"], pts["_py"] == boxes["_cy"],
        pts[lon] >= boxes["lon_min"], pts[lon] < boxes["lon_max"],
        pts[lat] >= boxes["lat_min"], pts[lat] < boxes["lat_max"],
    ]
    joined = pts.join(boxes, cond, "left")
    return joined.select(*[pts[c] for c in points.columns], F.col("_prov").alias(out))


# ---------------------------------------------------------------------------
# External services, called from executors.
# ---------------------------------------------------------------------------

REPLY_SCHEMA = StructType([
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
])


class ServiceError(RuntimeError):
    """A transport failure of an external service (no reply at all)."""


def _service_partition(batches: Iterator[pd.DataFrame], factory: Callable, args: Sequence[str],
                       mode: str, max_in_flight: int, timeout: float | None,
                       out_cols: Sequence[str]) -> Iterator[pd.DataFrame]:
    client = factory()
    try:
        bounded = BoundedCalls(client, max_in_flight, timeout)
        for pdf in batches:
            calls = list(zip(*[pdf[a].tolist() for a in args]))
            if mode == "sync":
                replies = [client.call(*c) for c in calls]
            else:
                replies = bounded.replies(calls)
            status = [r[0] if r is not None else None for r in replies]
            body = [r[1] if r is not None else None for r in replies]
            out = pdf[list(out_cols)].copy()
            out["http_status"] = pd.array(status, dtype="Int32")
            out["body"] = body
            yield out
    finally:
        client.close()


class BoundedCalls:
    """Calls of one client, never more than ``limit`` at a time, each answered within ``timeout`` seconds or not at all.

    A call that outlasts its time gives no reply, but keeps its place until it
    ends, since the service is still busy with it. A client whose ``call`` takes
    a ``timeout`` argument is told the limit, so that it can end the call itself.
    """

    def __init__(self, client, limit: int, timeout: float | None):
        self.call, self.limit, self.timeout = client.call, limit, timeout
        if timeout is not None and "timeout" in inspect.signature(client.call).parameters:
            self.call = functools.partial(client.call, timeout=timeout)
        # When the present call of each thread began; a thread makes one call after the other.
        self.running: dict[threading.Thread, float] = {}
        self.ended = threading.Condition()

    def _work(self, calls: deque, replies: list) -> None:
        me = threading.current_thread()
        try:
            while True:
                # The time is set before a call is taken, so a call just taken never looks overdue.
                self.running[me] = began = time.monotonic()
                try:
                    i, args = calls.popleft()
                except IndexError:
                    return
                try:
                    reply = self.call(*args)
                except Exception:
                    continue
                if self.timeout is None or time.monotonic() - began < self.timeout:
                    replies[i] = reply
        finally:
            with self.ended:
                del self.running[me]
                self.ended.notify()

    def replies(self, calls: list[tuple]) -> list:
        """The reply to each call; None where it failed or took too long."""
        waiting, replies = deque(enumerate(calls)), [None] * len(calls)
        with self.ended:
            while True:
                for _ in range(min(self.limit - len(self.running), len(waiting))):
                    # A daemon thread doesn't keep the process alive when its call hangs.
                    thread = threading.Thread(target=self._work, args=(waiting, replies), daemon=True)
                    self.running[thread] = time.monotonic()
                    thread.start()
                left, began, now = len(waiting), list(self.running.values()), time.monotonic()
                in_time = [at for at in began if self.timeout is None or now - at < self.timeout]
                if not in_time and not left:
                    return list(replies)
                if not in_time and now - min(began) >= HANGING_S:
                    raise ServiceError(f"{len(began)} calls have hung for {HANGING_S} s and none can be started")
                # No call can become overdue before this time is over.
                self.ended.wait(None if self.timeout is None else min([*in_time, now]) + self.timeout - now)


def call_service(rows: DataFrame, client_factory: Callable, args: Sequence[str],
                 mode: str = "sync", max_in_flight: int = 10,
                 timeout: float | None = None) -> DataFrame:
    """Call an external service once per row from the executors.

    ``client_factory()`` opens one client per task (setup), which is closed
    when the task ends (teardown). ``client.call(*args)`` returns
    ``(http_status, body)``. In ``sync`` mode every call blocks and a raised
    error fails the task (and, after retries, the job). In ``async`` mode up
    to ``max_in_flight`` calls run at once per task; a call that raises or
    does not finish within its own ``timeout`` seconds gives a null reply and
    the row is kept, while all other rows are still asked. A call that hangs
    counts as running until it ends (see :class:`BoundedCalls`). Output order
    within a batch is the input order.
    """
    out_cols = list(rows.columns)
    schema = StructType(list(rows.schema.fields) + list(REPLY_SCHEMA.fields))

    def fn(batches):
        return _service_partition(batches, client_factory, args, mode, max_in_flight,
                                  timeout, out_cols)

    return rows.mapInPandas(fn, schema)


def geocode(rows: DataFrame, client_factory: Callable, lon: str = "longitude",
            lat: str = "latitude", out: str = "province", mode: str = "sync",
            max_in_flight: int = 10, timeout: float | None = None) -> DataFrame:
    """Resolve positions to provinces through a reverse-geocoding service.

    The service is called from Python; the reply is parsed on the JVM side:
    ``province`` is the string at ``regeocode.addressComponent.province`` of a
    status-200 reply, else null.
    """
    replied = call_service(rows, client_factory, [lon, lat], mode, max_in_flight, timeout)
    reply = parse_reply(F.col("body"))
    found = F.when((F.col("http_status") == 200) & has_regeocode(reply), path_string(reply, PROVINCE_PATH))
    return replied.select(*rows.columns, found.alias(out))
