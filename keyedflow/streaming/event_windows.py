"""Event-time windows on a stream, with the bounded-out-of-orderness rule per row.

Spark's own watermark moves once per micro-batch. This job applies the
row-by-row rule instead, so a stream gives exactly the result of the same job
over the stored log, however the input is cut into micro-batches:

- the watermark before a row is the greatest event time of the earlier rows
  (in ``order``) minus a delay; with several inputs it is the least of the
  inputs' own watermarks, and there is none until every input has a row;
- a row is left out of a window whose end minus 1 ms is at or before it;
- a window is emitted once, when the watermark after a micro-batch passes its
  end; since the watermark never goes back, nothing can join it afterwards.

Between micro-batches the job keeps two small things under its folder: the
greatest event time per input so far (``marks/``) and the sums of the windows
still open (``windows/batch=<n>/closed=false``). Every micro-batch writes its
windows (closed and open in one pass), late rows and marks under its batch id,
so a replayed batch rewrites the same files, and a ledger marker makes the
batch count. At the end of a bounded input, :meth:`result` also returns the
windows still open, as a final watermark at infinity would.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.operators.running import Agg, running_aggregate
from keyedflow.operators.windows import is_late, window_start_ms

# Sessions are first joined within slices of time this many gaps long.
SESSION_SLICE_GAPS = 1000


@dataclass
class RowWatermarkWindows:
    spark: SparkSession
    folder: str
    keys: Sequence[str]
    ms: str
    value: str
    size_ms: int
    slide_ms: int | None = None
    delay_ms: int = 0
    order: str = "seq"
    src: str | None = None
    inputs: Sequence | None = None

    # ------------------------------------------------------------------ state

    def _read(self, path: str) -> DataFrame | None:
        """Files under ``path``, or None where nothing was written; unreadable state is an error."""
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def _ledger(self) -> DataFrame | None:
        return self._read(f"{self.folder}/ledger")

    def _status(self, batch_id: int) -> tuple[bool, int | None]:
        """Whether ``batch_id`` is committed, and the batch before it, whose state it continues."""
        if self._read(f"{self.folder}/ledger/batch={batch_id}") is not None:
            return True, None
        if batch_id == 0:
            return False, None
        if self._read(f"{self.folder}/ledger/batch={batch_id - 1}") is None:
            raise FileNotFoundError(f"batch {batch_id} has no state of the batch before it in {self.folder}")
        return False, batch_id - 1

    def _marks(self, batch_id: int) -> dict:
        """Greatest event time per input after ``batch_id`` (empty before the first)."""
        m = self._read(f"{self.folder}/marks/batch={batch_id}")
        if m is None:
            return {}
        return {str(r.input): r.max_ms for r in m.collect()}

    def _inputs(self) -> list:
        return list(self.inputs) if self.inputs is not None else ["all"]

    # ------------------------------------------------------------------ one batch

    def _with_watermark(self, rows: DataFrame, marks: dict) -> DataFrame:
        names = self._inputs()
        if self.src is None:
            aggs = [Agg("_m0", "max", self.ms, inclusive=False)]
        else:
            aggs = [Agg(f"_m{i}", "max", F.when(F.col(self.src) == F.lit(v), F.col(self.ms)),
                        inclusive=False) for i, v in enumerate(names)]
        d = running_aggregate(rows, [], [self.order], aggs)
        per_input = []
        for i, name in enumerate(names):
            before = F.col(f"_m{i}")
            if marks.get(str(name)) is not None:
                before = F.greatest(F.lit(int(marks[str(name)])), before)
            per_input.append(before)
        missing = F.lit(False)
        for p in per_input:
            missing = missing | p.isNull()
        lowest = per_input[0] if len(per_input) == 1 else F.least(*per_input)
        wm = F.when(~missing, lowest - F.lit(self.delay_ms))
        return d.withColumn("_wm", wm).drop(*[f"_m{i}" for i in range(len(names))])

    def _windows(self, d: DataFrame) -> DataFrame:
        step = self.slide_ms or self.size_ms
        n = -(-self.size_ms // step)
        w = d.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
        w = w.withColumn("_ws", window_start_ms(self.ms, self.size_ms, slide_ms=step) - F.col("_k") * F.lit(step))
        return w.where(F.col(self.ms) < F.col("_ws") + F.lit(self.size_ms))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        done, prev = self._status(batch_id)
        if done:
            batch_df.write.format("noop").mode("overwrite").save()
            return
        batch_df = batch_df.persist()
        try:
            self._write(batch_df, batch_id, prev)
        finally:
            batch_df.unpersist()

    def _write(self, batch_df: DataFrame, batch_id: int, prev: int | None) -> None:
        marks = self._marks(prev) if prev is not None else {}

        d = self._with_watermark(batch_df, marks)
        w = self._windows(d).withColumn("_late", is_late(F.col("_ws") + F.lit(self.size_ms), F.col("_wm")))
        late = w.where("_late").select(*self.keys, self.order, self.ms, "_ws", "_wm")
        late.write.mode("overwrite").parquet(f"{self.folder}/late/batch={batch_id}")
        partial = w.where(~F.col("_late")).groupBy(*self.keys, "_ws").agg(
            F.sum(self.value).cast("bigint").alias("total"))

        names = self._inputs()
        src_col = F.col(self.src).cast("string") if self.src else F.lit("all")
        batch_max = batch_df.groupBy(src_col.alias("input")).agg(F.max(self.ms).alias("max_ms"))
        new_marks = {str(r.input): r.max_ms for r in batch_max.collect()}
        merged_marks = {}
        for name in [str(x) for x in names]:
            vals = [v for v in (marks.get(name), new_marks.get(name)) if v is not None]
            merged_marks[name] = max(vals) if vals else None
        self.spark.createDataFrame(list(merged_marks.items()), "input string, max_ms bigint") \
            .write.mode("overwrite").parquet(f"{self.folder}/marks/batch={batch_id}")
        if any(v is None for v in merged_marks.values()):
            after = None
        else:
            after = min(merged_marks.values()) - self.delay_ms

        opened = (self._read(f"{self.folder}/windows/batch={prev}/closed=false")
                  if prev is not None else None)
        if opened is not None:
            partial = partial.unionByName(opened.select(*self.keys, "_ws", "total"))
        merged = partial.groupBy(*self.keys, "_ws").agg(F.sum("total").cast("bigint").alias("total"))
        closed = F.lit(False) if after is None else (F.col("_ws") + F.lit(self.size_ms - 1) <= F.lit(after))
        merged.withColumn("closed", closed).write.mode("overwrite").partitionBy("closed") \
            .parquet(f"{self.folder}/windows/batch={batch_id}")
        self.spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("overwrite") \
            .parquet(f"{self.folder}/ledger/batch={batch_id}")

    # ------------------------------------------------------------------ results

    def _shape(self, df: DataFrame) -> DataFrame:
        return df.select(*self.keys, F.timestamp_millis("_ws").alias("window_start"),
                         F.timestamp_millis(F.col("_ws") + F.lit(self.size_ms)).alias("window_end"),
                         "total")

    def result(self, flush: bool = True) -> DataFrame:
        """Windows emitted so far; with ``flush``, also those still open (end of input)."""
        windows = self._read(f"{self.folder}/windows")
        ledger = self._ledger()
        if windows is None or ledger is None:
            schema = ", ".join([f"{k} string" for k in self.keys] + ["_ws bigint", "total bigint"])
            return self._shape(self.spark.createDataFrame([], schema))
        return self._shape(self._committed_rows(windows, ledger, flush))

    def _committed_rows(self, rows: DataFrame, ledger: DataFrame, flush: bool) -> DataFrame:
        """Closed rows of committed batches, plus the open rows of the last one when flushing."""
        ids = ledger.select(F.col("batch_id").alias("batch")).distinct()
        committed = rows.join(ids, "batch", "left_semi")
        closed = F.col("closed").cast("string") == "true"
        keep = closed
        if flush:
            last = ids.agg(F.max("batch")).first()[0]
            keep = keep | ((F.col("batch") == F.lit(last)) & ~closed)
        return committed.where(keep)

    def late_rows(self) -> DataFrame:
        """Rows left out of a window, with the window start and the watermark that closed it."""
        late = self._read(f"{self.folder}/late")
        ids = self._ledger().select(F.col("batch_id").alias("batch")).distinct()
        return late.join(ids, "batch", "left_semi").drop("batch")


@dataclass
class RowWatermarkSessions(RowWatermarkWindows):
    """Gap sessions per key on a stream, with the per-row watermark rule.

    ``size_ms`` is the gap. A row is late when its own window
    ``[t, t + gap)`` has closed; kept rows join the previous row's session
    when at most one gap later (exactly one gap still joins). A session is
    emitted once no row that is still on time can reach it: when the
    watermark is at least ``last + 2 * gap - 1``. Open sessions are the state
    carried between micro-batches; within a micro-batch they are merged with
    the new rows of their key.
    """

    def _joined_spans(self, spans: DataFrame, by: Sequence[str]) -> DataFrame:
        """Spans of each group joined where the next starts at most one gap after all before it."""
        w = Window.partitionBy(*by).orderBy("_start", "_last")
        reach = F.max("_last").over(w.rowsBetween(Window.unboundedPreceding, -1))
        starts = F.when(reach.isNull() | (F.col("_start") - reach > self.size_ms), 1).otherwise(0)
        numbered = spans.withColumn("_new", starts).withColumn(
            "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy(*by, "_sid").agg(
            F.min("_start").alias("_start"), F.max("_last").alias("_last"),
            F.sum("total").cast("bigint").alias("total")).drop("_sid")

    def _write(self, batch_df: DataFrame, batch_id: int, prev: int | None) -> None:
        gap = self.size_ms
        marks = self._marks(prev) if prev is not None else {}
        d = self._with_watermark(batch_df, marks)
        late = is_late(F.col(self.ms) + F.lit(gap), F.col("_wm"))
        d.where(late).select(*self.keys, self.order, self.ms, F.col(self.ms).alias("_ws"), "_wm") \
            .write.mode("overwrite").parquet(f"{self.folder}/late/batch={batch_id}")
        spans = d.where(~late).select(*self.keys, F.col(self.ms).alias("_start"),
                                      F.col(self.ms).alias("_last"),
                                      F.col(self.value).cast("bigint").alias("total"))
        opened = (self._read(f"{self.folder}/windows/batch={prev}/closed=false")
                  if prev is not None else None)
        if opened is not None:
            spans = spans.unionByName(opened.select(*self.keys, "_start", "_last", "total"))

        # Slices of time first, so that a word with very many rows is spread over tasks.
        slice_ms = F.floor(F.col("_start") / F.lit(SESSION_SLICE_GAPS * gap))
        spans = self._joined_spans(spans.withColumn("_slice", slice_ms), [*self.keys, "_slice"])
        merged = self._joined_spans(spans, self.keys)

        names = self._inputs()
        src_col = F.col(self.src).cast("string") if self.src else F.lit("all")
        batch_max = batch_df.groupBy(src_col.alias("input")).agg(F.max(self.ms).alias("max_ms"))
        new_marks = {str(r.input): r.max_ms for r in batch_max.collect()}
        merged_marks = {}
        for name in [str(x) for x in names]:
            vals = [v for v in (marks.get(name), new_marks.get(name)) if v is not None]
            merged_marks[name] = max(vals) if vals else None
        self.spark.createDataFrame(list(merged_marks.items()), "input string, max_ms bigint") \
            .write.mode("overwrite").parquet(f"{self.folder}/marks/batch={batch_id}")
        after = None if any(v is None for v in merged_marks.values()) else \
            min(merged_marks.values()) - self.delay_ms
        closed = F.lit(False) if after is None else (F.col("_last") + F.lit(2 * gap - 1) <= F.lit(after))
        merged.withColumn("closed", closed).write.mode("overwrite").partitionBy("closed") \
            .parquet(f"{self.folder}/windows/batch={batch_id}")
        self.spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("overwrite") \
            .parquet(f"{self.folder}/ledger/batch={batch_id}")

    def _shape(self, df: DataFrame) -> DataFrame:
        return df.select(*self.keys, F.timestamp_millis("_start").alias("window_start"),
                         F.timestamp_millis(F.col("_last") + F.lit(self.size_ms)).alias("window_end"),
                         "total")

    def result(self, flush: bool = True) -> DataFrame:
        sessions = self._read(f"{self.folder}/windows")
        ledger = self._ledger()
        if sessions is None or ledger is None:
            schema = ", ".join([f"{k} string" for k in self.keys] + ["_start bigint", "_last bigint", "total bigint"])
            return self._shape(self.spark.createDataFrame([], schema))
        return self._shape(self._committed_rows(sessions, ledger, flush))
