"""Running (prefix) aggregates in arrival order, per key, without hot-key tasks.

A keyed aggregate on a stream emits one row per input row: ``a a b`` gives
``(a,1) (a,2) (b,1)``. On a stored log the same result is a window aggregate
``ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW`` per key, but a plain
``Window.partitionBy(key)`` puts every row of a key into one task, and one key
may hold a third of all rows.

:func:`running_aggregate` therefore runs in two levels:

1. rows are bucketed into *chunks* of the order (for example ``seq // 2**20``),
   and each ``(key, chunk)`` computes its local prefix aggregate; a hot key is
   spread over as many tasks as it has chunks;
2. a summary per ``(key, chunk)`` (partially aggregated before its shuffle) is
   prefix-scanned per key over the chunk order - a table of at most one row
   per chunk for any key - and the carry of earlier chunks is joined back on
   ``(key, chunk)``, which the local step is already partitioned by.

Only associative aggregates take this path: sum, count, max, min and the
value of the first row. :func:`running_reduce` applies an arbitrary
order-dependent user function instead, sequentially per key.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

DEFAULT_CHUNK_ROWS = 1 << 20


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output ``name``, kind ``how`` over ``col``.

    ``how`` is ``sum``, ``count``, ``max``, ``min`` or ``first`` (the value
    of the first row in order). ``inclusive=False`` leaves the current row
    out, which gives "before this row" values such as a watermark.
    """

    name: str
    how: str
    col: str | Column | None = None
    inclusive: bool = True


def _c(c: str | Column | None) -> Column:
    if c is None:
        return F.lit(1)
    return F.col(c) if isinstance(c, str) else c


def ordinal_chunk(col: str | Column, rows: int = DEFAULT_CHUNK_ROWS) -> Column:
    """Chunk of a non-negative ordinal column: ``col // rows`` (floor for negatives too)."""
    c = _c(col).cast("bigint")
    return ((c - F.pmod(c, F.lit(rows))) / F.lit(rows)).cast("bigint")


def _local(how: str, col: Column, frame) -> Column:
    if how == "sum":
        return F.sum(col).over(frame)
    if how == "count":
        return F.count(col).over(frame)
    if how == "max":
        return F.max(col).over(frame)
    if how == "min":
        return F.min(col).over(frame)
    if how == "first":
        return F.first(col).over(frame)
    raise ValueError(f"unsupported running aggregate: {how}")


def _chunk_total(how: str, col: Column, order_struct: Column) -> Column:
    if how == "sum":
        return F.sum(col)
    if how == "count":
        return F.count(col)
    if how == "max":
        return F.max(col)
    if how == "min":
        return F.min(col)
    return F.min_by(col, order_struct)


def _carry(how: str, col: Column, frame) -> Column:
    if how in ("sum", "count"):
        return F.sum(col).over(frame)
    if how == "max":
        return F.max(col).over(frame)
    if how == "min":
        return F.min(col).over(frame)
    return F.first(col).over(frame)


def _combine(how: str, carry: Column, local: Column) -> Column:
    if how in ("sum", "count"):
        return (F.when(carry.isNull(), local).when(local.isNull(), carry)
                .otherwise(carry + local))
    if how == "max":
        return F.greatest(carry, local)
    if how == "min":
        return F.least(carry, local)
    return F.coalesce(carry, local)


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      aggs: Sequence[Agg], chunk: Sequence[Column] | None = None,
                      summary_from_local: bool = False) -> DataFrame:
    """Add one column per ``Agg``: its value over the key's rows up to each row.

    ``order`` must be unique within a key. ``chunk`` are coarse, non-null
    expressions that never decrease along ``order`` (default:
    ``order[0] // 2**20``). Keys may be null; null is a key value of its own.
    With an empty ``chunk`` each key is handled by one task in a single step,
    which suits tables with few rows per key, such as summaries.

    The keys travel as one struct column, whose equality treats null fields
    as equal, so the join of the carries uses plain equality on
    ``(key, chunk)`` and keeps the partitioning of the local step: only the
    small carry table is shuffled for it.

    By default the chunk summaries are aggregated from ``df`` again (partial
    aggregation, one more scan of the input). With ``summary_from_local`` they
    are taken from the windowed rows instead, which reuses the local step's
    shuffle - the better choice when ``df`` is expensive to compute.
    """
    keys, order = list(keys), list(order)
    if chunk is not None and not chunk:
        rows = Window.partitionBy(*keys).orderBy(*order)
        return df.select("*", *[
            _local(a.how, _c(a.col), rows.rowsBetween(Window.unboundedPreceding, Window.currentRow if a.inclusive else -1)).alias(a.name)
            for a in aggs])
    # A first value travels in a struct, so that a null one differs from no row yet.
    boxed = {a.name for a in aggs if a.how == "first"}
    aggs = [replace(a, col=F.struct(_c(a.col).alias("v"))) if a.name in boxed else a for a in aggs]
    if chunk is None:
        chunk = [ordinal_chunk(order[0])]
    ck = [f"_ck{i}" for i in range(len(chunk))]
    group = ["_key"] if keys else []
    key_col = [F.struct(*keys).alias("_key")] if keys else []
    d = df.select("*", *key_col, *[c.alias(n) for c, n in zip(chunk, ck)])

    wl = Window.partitionBy(*group, *ck).orderBy(*order)
    incl = wl.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = wl.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = [_local(a.how, _c(a.col), incl if a.inclusive else excl).alias(f"_l_{a.name}")
                  for a in aggs]
    if summary_from_local:
        local_cols += [_local(a.how, _c(a.col), incl).alias(f"_li_{a.name}")
                       for a in aggs if not a.inclusive]
    local = d.select("*", *local_cols)

    order_struct = F.struct(*[F.col(o) for o in order])
    if summary_from_local:
        def inclusive(a: Agg) -> Column:
            return F.col(f"_l_{a.name}" if a.inclusive else f"_li_{a.name}")

        def total(a: Agg) -> Column:
            if a.how in ("sum", "count"):
                return F.max_by(inclusive(a), order_struct)
            if a.how == "max":
                return F.max(inclusive(a))
            if a.how == "min":
                return F.min(inclusive(a))
            return F.min_by(inclusive(a), order_struct)

        summary = local.groupBy(*group, *ck).agg(*[total(a).alias(f"_s_{a.name}") for a in aggs])
    else:
        summary = d.groupBy(*group, *ck).agg(*[
            _chunk_total(a.how, _c(a.col), order_struct).alias(f"_s_{a.name}") for a in aggs
        ])
    wk = Window.partitionBy(*group).orderBy(*ck) if group else Window.orderBy(*ck)
    prev = wk.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *[F.col(k).alias(f"_j_{k}") for k in group + ck],
        *[_carry(a.how, F.col(f"_s_{a.name}"), prev).alias(f"_p_{a.name}") for a in aggs],
    )
    cond = [local[k] == carry[f"_j_{k}"] for k in group + ck]
    joined = local.join(carry, cond, "left")

    def result(a: Agg) -> Column:
        both = _combine(a.how, F.col(f"_p_{a.name}"), F.col(f"_l_{a.name}"))
        return (both["v"] if a.name in boxed else both).alias(a.name)

    return joined.select(*[F.col(c) for c in df.columns], *[result(a) for a in aggs])


def _in_key_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  num_partitions: int | None) -> DataFrame:
    parts = df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    return parts.sortWithinPartitions(*keys, *order)


def running_reduce(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   reduce_fn: Callable[[dict, dict], dict], result_cols: Sequence[str],
                   num_partitions: int | None = None) -> DataFrame:
    """Apply an order-dependent user reduce ``(previous_result, row) -> result``.

    The first row of a key seeds the result; every row emits the result after
    it: the input row with ``result_cols`` taken from the result. Rows are
    hash-partitioned by key and sorted by ``(key, order)`` inside each
    partition, then streamed through in Arrow batches; the result is carried
    across batch boundaries, so no key is ever held in memory whole. Because
    the function need not be associative, one key's rows are reduced by one
    task; use :func:`running_aggregate` where the reduce is a sum, count,
    minimum or maximum.

    ``reduce_fn`` receives and returns plain ``dict`` rows of Python values, so
    integers stay exact.
    """
    keys, result_cols = list(keys), list(result_cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, result = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                key = [row[c] for c in keys]
                result = dict(row) if result is None or key != current else reduce_fn(result, row)
                current = key
                out.append({**row, **{c: result[c] for c in result_cols}})
            yield pa.RecordBatch.from_pylist(out, batch.schema)

    return _in_key_order(df, keys, order, num_partitions).mapInArrow(run, df.schema)


def running_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], seed: object,
                 fold_fn: Callable[[object, dict], object], out: StructField,
                 num_partitions: int | None = None, start: str | None = None) -> DataFrame:
    """Apply an order-dependent user fold ``(accumulator, row) -> accumulator`` from ``seed``.

    The accumulator has a type of its own, that of the new column ``out``;
    every row emits its value after the row. ``fold_fn`` returns a new value
    and leaves the one it was given unchanged. With ``start``, a key whose
    rows hold a value in that column begins from it instead of the seed. Runs
    like :func:`running_reduce`: one task per key, streamed.
    """
    keys = list(keys)
    value_type = to_arrow_type(out.dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, value = None, seed
        for batch in batches:
            values = []
            for row in batch.to_pylist():
                key = [row[c] for c in keys]
                if key != current:
                    value = seed if start is None or row[start] is None else row[start]
                value = fold_fn(value, row)
                current = key
                values.append(value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, value_type)],
                                             [*batch.schema.names, out.name])

    return _in_key_order(df, keys, order, num_partitions).mapInArrow(run, StructType([*df.schema.fields, out]))


def running_reduce_associative(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                               reduce_fn: Callable[[dict, dict], dict], result_cols: Sequence[str],
                               chunk: Sequence[Column] | None = None) -> DataFrame:
    """:func:`running_reduce` for an associative ``reduce_fn``, without hot-key tasks.

    ``reduce_fn(a, b)`` must satisfy ``f(f(a, b), c) == f(a, f(b, c))`` over
    records that carry ``result_cols`` (the first row of a run seeds from the
    row itself). Each ``(key, chunk)`` is reduced in order on its own; the
    chunk results of a key (one per chunk) are reduced in chunk order into a
    carry, and each row's result is ``f(carry, local result)``.
    """
    keys, order, result_cols = list(keys), list(order), list(result_cols)
    if chunk is None:
        chunk = [ordinal_chunk(order[0])]
    ck = [f"_ck{i}" for i in range(len(chunk))]
    d = df.select("*", F.struct(*keys).alias("_key"), *[c.alias(n) for c, n in zip(chunk, ck)])
    local = running_reduce(d, ["_key", *ck], order, reduce_fn, result_cols)

    # The last local result of each chunk, then a small sequential reduce over
    # at most one row per chunk, shifted by one, gives what came before a chunk.
    last = F.max_by(F.struct(*result_cols), F.struct(*[F.col(o) for o in order]))
    totals = local.groupBy("_key", *ck).agg(last.alias("_t")).select("_key", *ck, "_t.*")
    prefix = running_reduce(totals, ["_key"], ck, reduce_fn, result_cols)
    prev = Window.partitionBy("_key").orderBy(*ck)
    carry = prefix.select(F.col("_key").alias("_j_key"), *[F.col(c).alias(f"_j_{c}") for c in ck],
                          F.lag(F.struct(*result_cols)).over(prev).alias("_before"))
    cond = [local["_key"] == carry["_j_key"]] + [local[c] == carry[f"_j_{c}"] for c in ck]
    joined = local.join(carry, cond, "left").select(*df.columns, "_before")

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([batch.schema.field(c) for c in df_columns])
            rows = []
            for row in batch.to_pylist():
                before = row.pop("_before")
                if before is not None:
                    after = reduce_fn(before, {c: row[c] for c in result_cols})
                    row.update({c: after[c] for c in result_cols})
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema)

    df_columns = df.columns
    return joined.mapInArrow(combine, df.schema)
