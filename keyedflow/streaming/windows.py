"""Event-time and processing-time windows on live streams, with Spark's watermarks.

These are the streaming forms of :mod:`keyedflow.operators.windows`. Spark
keeps one watermark per query, moved once per micro-batch to the greatest
event time seen minus the delay; with several inputs it takes the least of
the inputs' watermarks. A window is emitted once in ``append`` mode when the
watermark passes its end, and rows for windows already emitted are dropped.
The stored-log forms apply the same rule row by row instead.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_time_window_sums(stream: DataFrame, keys: Sequence[str], ts: str, value: str,
                           size: str, slide: str | None = None, delay: str | None = "0 seconds",
                           total: str = "total") -> DataFrame:
    """Per key, sums over tumbling (or sliding) event-time windows; use ``append`` mode.

    ``delay=None`` keeps the watermark the stream already has (for example
    from :func:`union_watermarked`).
    """
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    marked = stream if delay is None else stream.withWatermark(ts, delay)
    g = (marked.groupBy(*keys, w.alias("_w"))
         .agg(F.sum(value).cast("bigint").alias(total)))
    return g.select(*keys, F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), total)


def event_time_session_sums(stream: DataFrame, keys: Sequence[str], ts: str, value: str,
                            gap: str, delay: str | None = "0 seconds", total: str = "total") -> DataFrame:
    """Per key, sums over event-time sessions (rows one gap apart still merge); ``append`` mode."""
    w = F.session_window(ts, gap)
    marked = stream if delay is None else stream.withWatermark(ts, delay)
    g = (marked.groupBy(*keys, w.alias("_w"))
         .agg(F.sum(value).cast("bigint").alias(total)))
    return g.select(*keys, F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), total)


def union_watermarked(inputs: Sequence[DataFrame], ts: str, delay: str = "0 seconds") -> DataFrame:
    """Watermark each parallel input on its own, then combine them.

    The query's watermark is then the least of the inputs' watermarks, so a
    window closes only once every input has passed its end.
    """
    marked = [df.withWatermark(ts, delay) for df in inputs]
    out = marked[0]
    for df in marked[1:]:
        out = out.unionByName(df)
    return out


def processing_time_window_sums(stream: DataFrame, keys: Sequence[str], value: str, size: str,
                                slide: str | None = None, clock: str | None = None,
                                total: str = "total") -> DataFrame:
    """Per key, sums over processing-time windows; use ``update`` mode on a live feed.

    The clock is ``clock`` (an arrival-time column) when given, else the time
    each micro-batch starts.
    """
    d = stream if clock else stream.withColumn("_arrival", F.current_timestamp())
    ts = clock or "_arrival"
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    g = d.groupBy(*keys, w.alias("_w")).agg(F.sum(value).cast("bigint").alias(total))
    return g.select(*keys, F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), total)
