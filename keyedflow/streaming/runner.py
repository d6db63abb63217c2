"""Running streaming queries to completion, with restarts on failure.

A query is described by a function that builds a fresh ``DataStreamWriter``;
it always runs on the same checkpoint location, so a restarted query resumes
from the offsets and state of its last committed micro-batch. Sinks must be
idempotent per batch id (a failed batch is replayed with the same id), which
the sinks in :mod:`keyedflow.sinks` are.
"""

from __future__ import annotations

import time
from typing import Callable

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_RESTARTS = 3
DEFAULT_RESTART_WAIT_S = 2.0


def start_available_now(writer: DataStreamWriter, checkpoint: str,
                        name: str | None = None) -> StreamingQuery:
    """Start a query that reads everything available now, then stops by itself."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    return w.start()


def run_available_now(build: Callable[[], DataStreamWriter], checkpoint: str,
                      restarts: int = DEFAULT_RESTARTS,
                      restart_wait_s: float = DEFAULT_RESTART_WAIT_S,
                      name: str | None = None, stop_after: int | None = None) -> int:
    """Run a query to the end of its input, restarting it after a failure.

    With ``stop_after`` the query is stopped earlier, once that many
    micro-batches are committed; a later run on the checkpoint continues it.

    Up to ``restarts`` restarts, ``restart_wait_s`` apart, each on the same
    checkpoint. Returns the number of restarts used; raises the last error
    when they are exhausted.
    """
    attempt = 0
    while True:
        q = start_available_now(build(), checkpoint, name)
        try:
            if stop_after is None:
                q.awaitTermination()
            else:
                while not q.awaitTermination(0.05):
                    if q.lastProgress is not None and q.lastProgress.batchId + 1 >= stop_after:
                        q.stop()
            if q.exception() is None:
                return attempt
            err: Exception = RuntimeError(str(q.exception()))
        except Exception as e:
            err = e
        finally:
            if q.isActive:
                q.stop()
        if attempt >= restarts:
            raise err
        attempt += 1
        time.sleep(restart_wait_s)


def start_continuous(writer: DataStreamWriter, checkpoint: str, interval: str = "5 seconds",
                     name: str | None = None) -> StreamingQuery:
    """Start a long-running query with a micro-batch every ``interval``.

    Each micro-batch commits its offsets and state to the checkpoint, which
    plays the role of a periodic exactly-once checkpoint.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval)
    if name:
        w = w.queryName(name)
    return w.start()


def watch_silence(query: StreamingQuery, on_silence: Callable[[int], None], every_s: float = 1.0, settle_s: float = 1.0) -> None:
    """While ``query`` runs, tell a job the time whenever its feed is silent.

    Spark runs no micro-batch without new data, so a timer has to close what is
    over. ``on_silence`` gets epoch microseconds, ``settle_s`` behind the clock:
    a row must be readable that long after its arrival at the latest.
    """
    while not query.awaitTermination(every_s):
        if not (query.status["isDataAvailable"] or query.status["isTriggerActive"]):
            on_silence(int((time.time() - settle_s) * 1_000_000))
