"""Time and count windows over keyed rows, for stored logs.

Time windows are ``[start, end)`` and aligned to the epoch. Tumbling and
sliding windows are plain grouped aggregates (partial aggregation before the
shuffle, so hot keys are combined map-side). Sessions and count windows depend
on each key's order, and are built on the two-level scheme of
:mod:`keyedflow.operators.running` so that no key needs a task of its own.

Event-time jobs on a stored log follow the bounded-out-of-orderness rule row
by row: the watermark before a row is the greatest event time of the earlier
rows (in arrival order) minus a delay, and a row is late when the end of its
window minus 1 ms is at or before that watermark. The streaming forms in
:mod:`keyedflow.streaming.windows` use Spark's own watermarks instead, which
advance once per micro-batch.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.operators.running import Agg, ordinal_chunk, running_aggregate

HOUR_US = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start_ms(ms: str | Column, size_ms: int, back: int = 0, slide_ms: int | None = None) -> Column:
    """Start (epoch ms) of the window of length ``size_ms`` holding ``ms``.

    With ``slide_ms`` the windows slide; ``back = k`` gives the k-th earlier
    window that still holds the row (``k < size_ms / slide_ms``).
    """
    m = _col(ms)
    step = slide_ms or size_ms
    return m - F.pmod(m, F.lit(step)) - F.lit(back * step)


def with_watermark_log(df: DataFrame, order: str, ms: str, delay_ms: int,
                       chunk_rows: int | None = None, before: str = "wm_before",
                       after: str | None = None) -> DataFrame:
    """Add the per-row watermark of a stored log, in epoch ms.

    ``before`` is ``max(ms of earlier rows) - delay_ms`` (null for the first
    row), ``after`` includes the row itself. The prefix maximum runs over the
    global ``order`` in chunks of ``chunk_rows``, so it never runs in a single
    task.
    """
    chunk = [ordinal_chunk(order, chunk_rows)] if chunk_rows else None
    aggs = [Agg("_wm_b", "max", ms, inclusive=False)]
    if after:
        aggs.append(Agg("_wm_a", "max", ms, inclusive=True))
    out = running_aggregate(df, [], [order], aggs, chunk)
    out = out.withColumn(before, F.col("_wm_b") - F.lit(delay_ms)).drop("_wm_b")
    if after:
        out = out.withColumn(after, F.col("_wm_a") - F.lit(delay_ms)).drop("_wm_a")
    return out


def with_min_inputs_watermark(df: DataFrame, order: str, ms: str, src: str,
                              inputs: Sequence, delay_ms: int = 0,
                              chunk_rows: int | None = None,
                              before: str = "wm_before") -> DataFrame:
    """Watermark before each row over several parallel inputs.

    Each input's watermark is the greatest event time of its own earlier rows
    minus ``delay_ms``; the combined watermark is the least of them, and is
    null until every input in ``inputs`` has had a row.
    """
    chunk = [ordinal_chunk(order, chunk_rows)] if chunk_rows else None
    aggs = [
        Agg(f"_wm_{i}", "max", F.when(F.col(src) == F.lit(v), F.col(ms)), inclusive=False)
        for i, v in enumerate(inputs)
    ]
    out = running_aggregate(df, [], [order], aggs, chunk)
    parts = [F.col(f"_wm_{i}") for i in range(len(inputs))]
    any_missing = F.lit(False)
    for p in parts:
        any_missing = any_missing | p.isNull()
    lowest = parts[0] if len(parts) == 1 else F.least(*parts)
    combined = F.when(~any_missing, lowest - F.lit(delay_ms))
    return out.withColumn(before, combined).drop(*[f"_wm_{i}" for i in range(len(inputs))])


def is_late(window_end_ms: Column, watermark_ms: Column) -> Column:
    """A window has closed when its end minus 1 ms is at or before the watermark."""
    return F.coalesce(window_end_ms - F.lit(1) <= watermark_ms, F.lit(False))


def tumbling_event_sums(rows: DataFrame, keys: Sequence[str], ms: str, value: str,
                        size_ms: int, watermark: str | None = None,
                        total: str = "total") -> DataFrame:
    """Sum ``value`` per key and tumbling event-time window, leaving out late rows."""
    start = window_start_ms(ms, size_ms)
    d = rows.withColumn("_ws", start)
    if watermark:
        d = d.where(~is_late(F.col("_ws") + F.lit(size_ms), F.col(watermark)))
    return _finish_windows(d, keys, value, size_ms, total)


def sliding_event_sums(rows: DataFrame, keys: Sequence[str], ms: str, value: str,
                       size_ms: int, slide_ms: int, watermark: str | None = None,
                       total: str = "total") -> DataFrame:
    """Sum per key and sliding window; a late row leaves only the closed windows."""
    n = -(-size_ms // slide_ms)
    d = rows.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    d = d.withColumn("_ws", window_start_ms(ms, size_ms, slide_ms=slide_ms) - F.col("_k") * F.lit(slide_ms))
    d = d.where(F.col(ms) < F.col("_ws") + F.lit(size_ms))
    if watermark:
        d = d.where(~is_late(F.col("_ws") + F.lit(size_ms), F.col(watermark)))
    return _finish_windows(d, keys, value, size_ms, total)


def _finish_windows(d: DataFrame, keys: Sequence[str], value: str, size_ms: int,
                    total: str) -> DataFrame:
    g = d.groupBy(*keys, "_ws").agg(F.sum(value).cast("bigint").alias(total))
    return g.select(
        *keys,
        F.timestamp_millis(F.col("_ws")).alias("window_start"),
        F.timestamp_millis(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
        total,
    )


def time_window_sums(rows: DataFrame, keys: Sequence[str], ts: str, value: str,
                     size: str, slide: str | None = None, total: str = "total") -> DataFrame:
    """Sum per key over Spark's epoch-aligned ``window(ts, size[, slide])``.

    The same expression serves a processing-time clock (an ``arrival`` column)
    in batch and in a stream.
    """
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    g = rows.groupBy(*keys, w.alias("_w")).agg(F.sum(value).cast("bigint").alias(total))
    return g.select(*keys, F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), total)


def session_sums(rows: DataFrame, keys: Sequence[str], ts: str, value: str,
                 gap_us: int, chunk_us: int = HOUR_US, total: str = "total") -> DataFrame:
    """Sum per key over gap-based sessions of a timestamp column.

    A row joins the previous row's session (of the same key, in time order)
    when it is at most ``gap_us`` later; ``window_start`` is the first time of
    a session and ``window_end`` its last time plus the gap.

    Sessions are cut per ``(key, time chunk)`` first (chunks of ``chunk_us``,
    at least one gap long), then glued across chunk borders with a per-key
    prefix scan over the chunk summaries, so a busy key is spread over its
    chunks instead of one task.
    """
    if chunk_us < gap_us:
        raise ValueError("chunk_us must be at least the session gap")
    keys = list(keys)
    d = rows.select(*keys, F.struct(*keys).alias("_key"), F.unix_micros(_col(ts)).alias("_t"),
                    F.col(value).alias("_v"))
    d = d.withColumn("_ck", ordinal_chunk("_t", chunk_us))
    w = Window.partitionBy("_key", "_ck").orderBy("_t")
    gap_before = F.col("_t") - F.lag("_t").over(w)
    d = d.withColumn("_new", F.when(gap_before.isNull() | (gap_before > gap_us), 1).otherwise(0))
    d = d.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local = d.groupBy("_key", "_ck", "_sid").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_last"), F.sum("_v").alias("_tot"))

    per_chunk = local.groupBy("_key", "_ck").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_start").alias("_cfirst"),
        F.max("_last").alias("_clast"))
    wk = Window.partitionBy("_key").orderBy("_ck")
    merge = (
        (F.lag("_ck").over(wk) == F.col("_ck") - 1)
        & (F.col("_cfirst") - F.lag("_clast").over(wk) <= gap_us)
    )
    per_chunk = per_chunk.withColumn("_merge", F.coalesce(merge, F.lit(False)).cast("bigint"))
    offset = (
        F.coalesce(F.sum("_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        - F.sum("_merge").over(wk.rowsBetween(Window.unboundedPreceding, 0))
    )
    offsets = per_chunk.select(F.col("_key").alias("_j_key"), F.col("_ck").alias("_j_ck"),
                               offset.alias("_off"))
    cond = [local["_key"] == offsets["_j_key"], local["_ck"] == offsets["_j_ck"]]
    glued = local.join(offsets, cond, "inner").withColumn("_gsid", F.col("_off") + F.col("_sid"))
    g = glued.groupBy("_key", "_gsid").agg(
        F.min("_start").alias("_s"), F.max("_last").alias("_l"),
        F.sum("_tot").cast("bigint").alias(total))
    return g.select(
        *[F.col(f"_key.{k}").alias(k) for k in keys],
        F.timestamp_micros(F.col("_s")).alias("window_start"),
        F.timestamp_micros(F.col("_l") + F.lit(gap_us)).alias("window_end"),
        total,
    )


def count_window_sums(rows: DataFrame, keys: Sequence[str], order: str, value: str,
                      size: int, chunk_rows: int | None = None,
                      total: str = "total") -> DataFrame:
    """Sum each key's rows in consecutive groups of ``size`` in ``order``.

    Rows are numbered per key (0, 1, 2, ...) with a chunked running count;
    rows ``k*size .. k*size+size-1`` form group ``window_index = k``. Only
    complete groups are returned: an incomplete last group is still pending.
    """
    chunk = [ordinal_chunk(order, chunk_rows)] if chunk_rows else None
    numbered = running_aggregate(rows, keys, [order], [Agg("_rn", "count")], chunk)
    idx = ((F.col("_rn") - 1 - F.pmod(F.col("_rn") - 1, F.lit(size))) / F.lit(size)).cast("bigint")
    g = numbered.groupBy(*keys, idx.alias("window_index")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).cast("bigint").alias(total))
    return g.where(F.col("_n") == size).select(*keys, "window_index", total)


def with_session_start(rows: DataFrame, keys: Sequence[str], time_us: str, order: Sequence[str], gap_us: int,
                       out: str = "session_start", chunk_us: int = HOUR_US) -> DataFrame:
    """Add the time at which each row's session began, in microseconds.

    A row joins the session of its key's row before, in the order of ``time_us``
    and then ``order``, when it is at most ``gap_us`` later. ``order`` may be empty:
    rows of one time are always in one session. What to compute per session is
    left to a plain ``groupBy`` on keys and start.

    Sessions are found within chunks of time, so a busy key is spread over tasks.
    Only a session that comes within a gap of its chunk's border can go on in
    another chunk; just these, one row each, are compared per key.
    """
    at, others = F.col(time_us), [c for c in rows.columns if c not in keys]
    d = rows.select(*others, F.struct(*keys).alias("_key"), ordinal_chunk(time_us, chunk_us).alias("_chunk"))
    w = Window.partitionBy("_key", "_chunk").orderBy(time_us, *order)
    d = d.withColumn("_before", F.lag(time_us).over(w))
    d = d.withColumn("_begun", F.max(_session_begin(at, gap_us)).over(w))

    # The last row of each session in a chunk, if the session comes near the chunk's border.
    border, after = F.col("_chunk") * chunk_us, F.lead(time_us).over(w)
    edges = d.select("_key", "_chunk", "_begun", at.alias("_last"), (after - at <= gap_us).alias("_goes_on"))
    edges = edges.where(~F.coalesce("_goes_on", F.lit(False)) & (
        (F.col("_begun") - border <= gap_us) | (border + chunk_us - F.col("_last") <= gap_us)))
    edges = running_aggregate(edges, ["_key"], ["_begun"], [Agg("_before", "max", "_last", inclusive=False)], chunk=[])
    edges = running_aggregate(edges, ["_key"], ["_begun"], [Agg("_start", "max", _session_begin(F.col("_begun"), gap_us))], chunk=[])
    # Of a chunk's sessions only the first can have begun in an earlier chunk.
    continued = edges.where(F.col("_start") < F.col("_begun")).select("_key", "_chunk", F.col("_begun").alias("_first"), "_start")

    start = F.when(F.col("_begun") == F.col("_first"), F.col("_start")).otherwise(F.col("_begun"))
    names = [F.col(f"_key.{c}").alias(c) if c in keys else F.col(c) for c in rows.columns]
    return d.join(continued, ["_key", "_chunk"], "left").select(*names, start.alias(out))


def _session_begin(at: Column, gap_us: int) -> Column:
    """The time ``at`` of a row that begins a session, else null; ``_before`` is the latest time before it."""
    return F.when(F.col("_before").isNull() | (at - F.col("_before") > gap_us), at)
