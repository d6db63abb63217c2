"""User-managed keyed state on streams (``applyInPandasWithState``).

A keyed stream operator with state emits one row per input row, in arrival
order, and keeps what it needs between micro-batches in Spark's state store,
which is saved with every checkpoint and restored on restart.

Within a micro-batch a key's rows arrive as unordered chunks; they are joined
and sorted by the order columns before the state is advanced. One key's rows
of one micro-batch are processed by one task, so micro-batch size (files or
offsets per trigger) bounds the memory a hot key needs.

:func:`running_sum_value_state` and :func:`running_count_record_state` also take
the rows of one micro-batch inside ``foreachBatch``, with the records stored so
far (see :class:`keyedflow.streaming.carried.CarriedRecords`). They then work in
chunks of the order, which spreads a hot key over tasks and holds no key in memory.
"""

from __future__ import annotations

from typing import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from keyedflow.operators.running import Agg, running_aggregate
from keyedflow.streaming.carried import with_earlier


def _sorted(pdfs: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    pdf = pd.concat(list(pdfs), ignore_index=True)
    return pdf.sort_values(list(order), kind="stable", ignore_index=True)


def running_sum_value_state(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                            value: str, out: str, passthrough: Sequence[str] = (),
                            before: DataFrame | None = None, chunk: Sequence[Column] | None = None) -> DataFrame:
    """Per row, the key's stored sum after the row (one 64-bit value per key).

    The stored value is absent at first; a row sets it to its value when
    absent, else adds to it. Works on streams and on the rows of one micro-batch,
    where ``before`` holds the values stored so far, ``(*keys, record)``, and
    ``chunk`` cuts the order as in :func:`~keyedflow.operators.running.running_aggregate`.
    """
    keys, order, passthrough = list(keys), list(order), list(passthrough)
    cols = list(dict.fromkeys(keys + order + passthrough))
    if not df.isStreaming:
        rows = df.select(*cols, F.col(value).cast("bigint").alias("_v"))
        summed = running_aggregate(rows, keys, order, [Agg("_sum", "sum", "_v")], chunk or [F.lit(0)])
        stored = F.coalesce("before", F.lit(0).cast("bigint"))
        return with_earlier(summed, keys, before, "bigint").select(*cols, (stored + F.col("_sum")).alias(out))
    fields = [f for f in df.select(*cols).schema.fields]
    out_schema = StructType(fields + [StructField(out, LongType())])
    state_schema = StructType([StructField("total", LongType())])

    def step(key, pdfs, state: GroupState):
        pdf = _sorted(pdfs, order)
        start = state.get[0] if state.exists else 0
        sums = start + np.cumsum(pdf["_v"].to_numpy(dtype="int64"))
        state.update((int(sums[-1]),))
        res = pdf[cols].copy()
        res[out] = sums
        yield res

    staged = df.select(*cols, F.col(value).cast("bigint").alias("_v"))
    return staged.groupBy(*keys).applyInPandasWithState(step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def running_count_record_state(df: DataFrame, key: str, order: Sequence[str], out: str,
                               passthrough: Sequence[str] = (), before: DataFrame | None = None,
                               chunk: Sequence[Column] | None = None) -> DataFrame:
    """Per row, the running count of its key, with the whole ``(key, count)`` record as state.

    On the rows of one micro-batch, ``before`` holds the records stored so far and the
    result has the record after each row as ``record``; ``chunk`` cuts the order.
    """
    order, passthrough = list(order), list(passthrough)
    cols = list(dict.fromkeys([key] + order + passthrough))
    if not df.isStreaming:
        counted = running_aggregate(df.select(*cols), [key], order, [Agg("_n", "count")], chunk or [F.lit(0)])
        held = with_earlier(counted, [key], before, "struct<key:string,count:bigint>")
        count = F.coalesce("before.count", F.lit(0).cast("bigint")) + F.col("_n")
        return held.select(*cols, count.alias(out), F.struct(F.col(key).alias("key"), count.alias("count")).alias("record"))
    fields = [f for f in df.select(*cols).schema.fields]
    out_schema = StructType(fields + [StructField(out, LongType())])
    state_schema = StructType([StructField("key", StringType()), StructField("count", LongType())])

    def step(k, pdfs, state: GroupState):
        pdf = _sorted(pdfs, order)
        record = state.get if state.exists else (k[0], 0)
        counts = record[1] + np.arange(1, len(pdf) + 1, dtype="int64")
        state.update((record[0], int(counts[-1])))
        res = pdf[cols].copy()
        res[out] = counts
        yield res

    return df.select(*cols).groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def _apply(df: DataFrame, keys: Sequence[str], step, out_schema: StructType,
           state_schema: StructType, timeout: str = GroupStateTimeout.NoTimeout) -> DataFrame:
    if df.isStreaming:
        return df.groupBy(*keys).applyInPandasWithState(step, out_schema, state_schema, "append", timeout)
    # Batch form: every key starts without state and sees all its rows at once.

    def once(key, pdf: pd.DataFrame) -> pd.DataFrame:
        parts = list(step(key, iter([pdf]), _FreshState()))
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=out_schema.names)

    return df.groupBy(*keys).applyInPandas(once, out_schema)


class _FreshState:
    """A stand-in for ``GroupState`` with no stored value, for batch input."""

    exists = False
    get = None

    def update(self, value) -> None:
        self.get = value

    def remove(self) -> None:
        self.get = None


SESSION_STATE = StructType([
    StructField("start", TimestampType()),
    StructField("last", TimestampType()),
    StructField("total", LongType()),
])


def idle_sessions(df: DataFrame, key: str, ts: str, value: str, gap_seconds: float) -> DataFrame:
    """Per-key sessions on a live feed, closed after ``gap_seconds`` without rows.

    Rows of a key, in ``ts`` order, extend the open session while they are at
    most one gap after its last row; a larger step emits the session and opens
    a new one. When a key receives nothing for a gap of processing time, a
    timeout emits its open session, so an idle feed still closes sessions.
    Output: ``key, window_start, window_end = last + gap, total``.
    """
    gap = pd.Timedelta(seconds=gap_seconds)
    out_schema = StructType([
        df.schema[key], StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()), StructField("total", LongType()),
    ])

    def step(k, pdfs, state: GroupState):
        rows = []
        if state.hasTimedOut:
            start, last, total = state.get
            rows.append((k[0], start, last + gap, total))
            state.remove()
        else:
            pdf = _sorted(pdfs, [ts])
            start, last, total = state.get if state.exists else (None, None, 0)
            for t, v in zip(pdf[ts], pdf["_v"]):
                if start is not None and t - last > gap:
                    rows.append((k[0], start, last + gap, total))
                    start, total = None, 0
                if start is None:
                    start = t
                last, total = t if last is None else max(last, t), total + int(v)
            state.update((start, last, total))
            state.setTimeoutDuration(int(gap_seconds * 1000))
        if rows:
            yield pd.DataFrame(rows, columns=out_schema.names)

    staged = df.select(key, ts, F.col(value).cast("bigint").alias("_v"))
    return staged.groupBy(key).applyInPandasWithState(
        step, out_schema, SESSION_STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)


BUCKET_STATE = StructType([
    StructField("keys", ArrayType(StringType())),
    StructField("counts", ArrayType(LongType())),
])


def running_count_bucketed(df: DataFrame, key: str, order: Sequence[str], out: str,
                           passthrough: Sequence[str] = (), buckets: int = 1024) -> DataFrame:
    """Per row, the running count of its (string) key, with state kept per hash bucket.

    Equivalent to a count stored per key, but the state is keyed by
    ``hash(key) % buckets`` and holds that bucket's keys and counts, so one
    Python call advances many keys with vectorised pandas instead of one call
    per key. Choose ``buckets`` from the cluster's parallelism (a few per
    core), not from the data.
    """
    order, passthrough = list(order), list(passthrough)
    cols = list(dict.fromkeys([key] + order + passthrough))
    fields = [f for f in df.select(*cols).schema.fields]
    out_schema = StructType(fields + [StructField(out, LongType())])

    def step(bucket, pdfs, state: GroupState):
        pdf = _sorted(pdfs, order)
        if state.exists:
            keys, counts = state.get
            prior = pd.Series(np.asarray(counts, dtype="int64"), index=pd.Index(keys, dtype="object"))
        else:
            prior = pd.Series([], dtype="int64", index=pd.Index([], dtype="object"))
        k = pdf[key].astype("object")
        before = k.map(prior).fillna(0).to_numpy(dtype="int64")
        counts_now = before + pdf.groupby(k, sort=False).cumcount().to_numpy(dtype="int64") + 1
        last = pd.Series(counts_now, index=k).groupby(level=0, sort=False).last()
        merged = pd.concat([prior[~prior.index.isin(last.index)], last])
        state.update((merged.index.tolist(), [int(c) for c in merged.to_numpy()]))
        res = pdf[cols].copy()
        res[out] = counts_now
        yield res

    staged = df.select(*cols, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).alias("_bucket"))
    if not df.isStreaming:
        return _apply(staged, ["_bucket"], step, out_schema, BUCKET_STATE)
    return staged.groupBy("_bucket").applyInPandasWithState(
        step, out_schema, BUCKET_STATE, "append", GroupStateTimeout.NoTimeout)
