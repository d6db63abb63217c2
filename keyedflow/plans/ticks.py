"""Event-time jobs over timed lines ``epoch_ms,word,num`` from parallel inputs.

On the stored log, watermarks follow the bounded-out-of-orderness rule row by
row in arrival order (``seq``): the watermark before a row is the greatest
event time of the earlier valid rows minus a delay, and a row is late for a
window whose end minus 1 ms is at or before it. Prefix maxima are computed in
chunks of ``seq`` (see :mod:`keyedflow.operators.running`), never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.parse import Parsed, parse_ticks
from keyedflow.operators.windows import (is_late, session_sums, sliding_event_sums,
                                         tumbling_event_sums, window_start_ms,
                                         with_min_inputs_watermark, with_watermark_log)
from keyedflow.session import read_table, work_dir
from keyedflow.sources.tables import table_stream
from keyedflow.streaming.event_windows import RowWatermarkSessions, RowWatermarkWindows
from keyedflow.streaming.runner import run_available_now

DEFAULT_CHUNK_ROWS = 1 << 20
INPUTS = (0, 1, 2, 3)


def ticks(spark: SparkSession, base: str) -> DataFrame:
    """Valid timed lines: ``seq, src, ms, word, num, event_time``."""
    return parse_ticks(read_table(spark, base, "tick_lines")).valid


def tick_parse(spark: SparkSession, base: str, quarantine: str | None = "auto") -> DataFrame:
    """Timed lines parsed; malformed lines are quarantined."""
    p: Parsed = parse_ticks(read_table(spark, base, "tick_lines"))
    if quarantine == "auto":
        quarantine = work_dir(spark, "parsed-tick_lines")
    rows = p.store(quarantine) if quarantine else p.valid
    return rows.select("seq", "src", "event_time", "word", "num")


def tick_watermark(spark: SparkSession, base: str, delay_ms: int = 2000,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per line, the watermark after it: greatest event time so far minus the delay."""
    d = with_watermark_log(ticks(spark, base), "seq", "ms", delay_ms, chunk_rows,
                           before="_wb", after="_wa")
    return d.select("seq", "event_time", F.timestamp_millis("_wa").alias("watermark"))


def _watermarked(spark: SparkSession, base: str, delay_ms: int, chunk_rows: int) -> DataFrame:
    return with_watermark_log(ticks(spark, base), "seq", "ms", delay_ms, chunk_rows, before="wm")


def stream_windows(spark: SparkSession, base: str, name: str, size_ms: int,
                   slide_ms: int | None = None, delay_ms: int = 0, by_input: bool = False,
                   max_files_per_trigger: int | None = None, work: str | None = None) -> RowWatermarkWindows:
    """Run the timed-line stream through a row-watermark window job; returns the job.

    With the ``work`` folder of an earlier run, the job continues that run.
    """
    work = work or work_dir(spark, name)
    job = RowWatermarkWindows(spark, f"{work}/windows", ["word"], "ms", "num", size_ms, slide_ms,
                              delay_ms, "seq", "src" if by_input else None,
                              list(INPUTS) if by_input else None)
    rows = parse_ticks(table_stream(spark, base, "tick_lines", max_files_per_trigger)).valid
    run_available_now(lambda: rows.writeStream.foreachBatch(job.write_batch), f"{work}/checkpoint")
    return job


def tick_tumbling_event(spark: SparkSession, base: str, size_ms: int = 5000,
                        delay_ms: int = 2000, work: str | None = None) -> DataFrame:
    """Stream the timed lines; per word, sums in 5-second event-time windows.

    A 2-second watermark delay; rows for windows that have closed are dropped,
    and every window is emitted once, when it closes (or at the end of input).
    """
    return stream_windows(spark, base, "tick_tumbling_event", size_ms, None, delay_ms, work=work).result()


def tick_sliding_event(spark: SparkSession, base: str, size_ms: int = 6000, slide_ms: int = 2000,
                       delay_ms: int = 0, work: str | None = None) -> DataFrame:
    """Stream the timed lines; per word, sums in sliding event-time windows (zero delay)."""
    return stream_windows(spark, base, "tick_sliding_event", size_ms, slide_ms, delay_ms, work=work).result()


def tick_tumbling_min_inputs(spark: SparkSession, base: str, size_ms: int = 5000,
                             delay_ms: int = 0, work: str | None = None) -> DataFrame:
    """Stream four inputs as one; a window closes once every input has passed its end."""
    return stream_windows(spark, base, "tick_tumbling_min_inputs", size_ms, None, delay_ms,
                          by_input=True, work=work).result()


def tumbling_event_log(spark: SparkSession, base: str, size_ms: int = 5000,
                       delay_ms: int = 2000, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The stored-log form of :func:`tick_tumbling_event`."""
    d = _watermarked(spark, base, delay_ms, chunk_rows)
    return tumbling_event_sums(d, ["word"], "ms", "num", size_ms, watermark="wm")


def tick_late_rows(spark: SparkSession, base: str, size_ms: int = 5000,
                   delay_ms: int = 2000, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The rows the tumbling job drops as late, with the watermark that rejected each."""
    d = _watermarked(spark, base, delay_ms, chunk_rows)
    d = d.withColumn("_ws", window_start_ms("ms", size_ms))
    late = d.where(is_late(F.col("_ws") + F.lit(size_ms), F.col("wm")))
    return late.select("seq", "word", "event_time",
                       F.timestamp_millis("_ws").alias("window_start"),
                       F.timestamp_millis("wm").alias("watermark"))


def sliding_event_log(spark: SparkSession, base: str, size_ms: int = 6000, slide_ms: int = 2000,
                      delay_ms: int = 0, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The stored-log form of :func:`tick_sliding_event`; a late row leaves only closed windows."""
    d = _watermarked(spark, base, delay_ms, chunk_rows)
    return sliding_event_sums(d, ["word"], "ms", "num", size_ms, slide_ms, watermark="wm")


def tick_session_event(spark: SparkSession, base: str, gap_ms: int = 5000,
                       delay_ms: int = 0, work: str | None = None) -> DataFrame:
    """Stream the timed lines; per word, sums over event-time sessions (zero delay).

    Late rows are dropped first; each session is emitted once, when no on-time
    row can reach it any more (or at the end of input).
    """
    work = work or work_dir(spark, "tick_session_event")
    job = RowWatermarkSessions(spark, f"{work}/sessions", ["word"], "ms", "num", gap_ms, None, delay_ms)
    rows = parse_ticks(table_stream(spark, base, "tick_lines")).valid
    run_available_now(lambda: rows.writeStream.foreachBatch(job.write_batch), f"{work}/checkpoint")
    return job.result()


def session_event_log(spark: SparkSession, base: str, gap_ms: int = 5000, delay_ms: int = 0,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The stored-log form of :func:`tick_session_event`.

    A row is late when its own session window ``[t, t + gap)`` has closed.
    """
    d = _watermarked(spark, base, delay_ms, chunk_rows)
    kept = d.where(~is_late(F.col("ms") + F.lit(gap_ms), F.col("wm")))
    return session_sums(kept, ["word"], "event_time", "num", gap_ms * 1000)


def tumbling_min_inputs_log(spark: SparkSession, base: str, size_ms: int = 5000,
                            delay_ms: int = 0, inputs=INPUTS,
                            chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The stored-log form of :func:`tick_tumbling_min_inputs`."""
    d = with_min_inputs_watermark(ticks(spark, base), "seq", "ms", "src", list(inputs),
                                  delay_ms, chunk_rows, before="wm")
    return tumbling_event_sums(d, ["word"], "ms", "num", size_ms, watermark="wm")
