"""Live jobs keep their results however the feed is cut, stopped, replayed or delayed."""

import datetime as dt
import threading
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import live
from keyedflow.streaming.carried import CarriedRecords, DistinctRecords, LiveSessions
from keyedflow.streaming.runner import start_continuous, watch_silence

SCHEMA = "seq long, arrival timestamp, line string"
START = dt.datetime(2026, 3, 2)


def feed(spark, folder, lines, cuts):
    """Land ``(second, line)`` rows in parts that end at ``cuts``; after each, give the stream of all parts."""
    rows = [(i, START + dt.timedelta(seconds=s), line) for i, (s, line) in enumerate(lines)]
    for i, (lo, hi) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        spark.createDataFrame(rows[lo:hi], SCHEMA).coalesce(2).write.parquet(f"{folder}/part-{i}")
        yield spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(folder), hi == len(rows)


CUTS = [[], [1], [2, 3, 5]]


@pytest.mark.parametrize("cuts", CUTS)
@pytest.mark.parametrize("chunk_rows", [2, 1 << 20])
def test_refunds_are_paid_from_the_balance_only(spark, scratch, cuts, chunk_rows):
    lines = ["p,c,5", "p,c,-8", "p,c,4", "q,c,-0.5", "broken", "p,c,-4.01", "p,c,1"]
    for stream, _ in feed(spark, f"{scratch}/in", [(0, x) for x in lines], cuts):
        rows = live.order_refund_cover(spark, stream, f"{scratch}/job", chunk_rows)
    assert rows.columns == ["seq", "province", "city", "money", "balance", "uncovered"]
    assert [(r.seq, r.balance, r.uncovered) for r in sorted(rows.collect())] == [
        (0, 5, 0), (1, 0, 3), (2, 4, 3), (3, 0, Decimal("0.5")), (5, 0, Decimal("3.01")), (6, 1, Decimal("3.01"))]


@pytest.mark.parametrize("cuts", CUTS)
def test_monitor_follows_each_word_line_by_line(spark, scratch, cuts):
    lines = ["w,4", "w,8", "x,-3", "w,2", "w,2", "w,1", "x,1"]
    for stream, _ in feed(spark, f"{scratch}/in", [(0, x) for x in lines], cuts):
        rows = live.pair_live_monitor(spark, stream, f"{scratch}/job")
    found = {r.seq: (r.max_so_far, r.level, r.group_total) for r in rows.collect()}
    assert found == {0: (4, 4.0, None), 1: (8, 6.0, None), 2: (-3, -3.0, None), 3: (8, 4.0, None),
                     4: (8, 3.0, None), 5: (8, 2.0, 17), 6: (1, -1.0, None)}


@pytest.mark.parametrize("cuts", CUTS)
def test_sessions_close_in_silence_and_at_the_end(spark, scratch, cuts):
    lines = [(0, "w,1"), (5, "w,2"), (6, "x,7"), (10.5, "w,4"), (11, "x,1"), (30, "y,1"), (31, "w,8")]
    for stream, last in feed(spark, f"{scratch}/in", lines, cuts):
        rows = live.pair_session_live(spark, stream, f"{scratch}/job", ended=last)
    found = sorted((r.word, (r.window_start - START).total_seconds(), (r.window_end - START).total_seconds(), r.total) for r in rows.collect())
    assert found == [("w", 0, 10, 3), ("w", 10.5, 15.5, 4), ("w", 31, 36, 8), ("x", 6, 16, 8), ("y", 30, 35, 1)]


def test_a_stopped_run_gives_closed_sessions_only(spark, scratch):
    for stream, _ in feed(spark, f"{scratch}/in", [(0, "w,1"), (9, "x,1")], []):
        rows = live.pair_session_live(spark, stream, f"{scratch}/job", ended=False)
    assert [(r.word, r.total) for r in rows.collect()] == [("w", 1)]
    rows = live.pair_session_live(spark, stream, f"{scratch}/job")
    assert sorted((r.word, r.total) for r in rows.collect()) == [("w", 1), ("x", 1)]


def test_a_timer_closes_sessions_of_a_silent_feed(spark, scratch):
    spark.createDataFrame([("w", dt.datetime.now(), 3)], "word string, arrival timestamp, num int").write.parquet(f"{scratch}/in/a")
    stream = spark.readStream.schema("word string, arrival timestamp, num int").option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
    job = LiveSessions(spark, f"{scratch}/job", keys=["word"], gap_us=1_000_000)
    query = start_continuous(stream.writeStream.foreachBatch(job.write_batch), f"{scratch}/cp", "500 milliseconds")
    watcher = threading.Thread(target=watch_silence, args=(query, job.close_idle, 0.5, 0.5))
    watcher.start()
    deadline = time.time() + 60
    while time.time() < deadline and len(job.entries) < 2:
        time.sleep(0.5)
    query.stop()
    watcher.join()
    assert [(r.word, r.total) for r in job.result().collect()] == [("w", 3)]


def test_a_replayed_or_broken_attempt_changes_nothing(spark, scratch):
    def step(rows, before):
        return job.attach(rows, before, "struct<n:bigint>").selectExpr(
            "k", "seq", "named_struct('n', coalesce(before.n, 0L) + seq) AS record")

    job = CarriedRecords(spark, f"{scratch}/job", keys=["k"], step=step, full_every=3)
    batches = [spark.createDataFrame([(k, i) for k in keys], "k string, seq long") for i, keys in enumerate(["ab", "a", "b", "ac", "c"], 1)]
    for i, rows in enumerate(batches):
        job.write_batch(rows, i)
        job.write_batch(rows, i)
        # What a run that died before its commit leaves behind.
        rows.selectExpr("k", "seq", "named_struct('n', -1L) AS record").write.parquet(job.path("rows", f"cut{i}"))
        job = CarriedRecords(spark, f"{scratch}/job", keys=["k"], step=step, full_every=3)
    assert sorted((r.k, r.record.n) for r in job.records().collect()) == [("a", 7), ("b", 4), ("c", 9)]
    assert job.read("rows").count() == 7


def test_totals_are_carried_without_reading_the_written_rows_back(spark, scratch):
    def add(rows, before):
        return job.attach(rows, before, "bigint").selectExpr("k", "coalesce(before, 0L) + n AS record")

    # The written rows have no column to order them by, so they could not be read back for a last record.
    job = CarriedRecords(spark, f"{scratch}/job", keys=["k"], full_every=3, order="missing",
                         step=lambda rows, before: add(rows.selectExpr("k", "1L AS n"), before),
                         latest=lambda rows, before: add(rows.groupBy("k").agg(F.count("*").alias("n")), before))
    for i, keys in enumerate([["a", "b", None], ["a", "a"], ["b"], ["a", "c", None], ["c"]]):
        job.write_batch(spark.createDataFrame([(k,) for k in keys], "k string"), i)
    assert {r.k: r.record for r in job.records().collect()} == {"a": 4, "b": 2, "c": 2, None: 2}
    assert job.read("rows").count() == 10


def test_live_windows_follow_the_watermark_of_the_batch_before(spark, scratch):
    # The first part moves the watermark to 18 s, which the third part's rows meet, but not yet the second's.
    lines = [(0, "1000,k,1"), (0, "20000,k,2"), (1, "2000,k,4"), (2, "3000,k,8"), (2, "16000,k,16"), (2, "40000,k,32")]
    for stream, last in feed(spark, f"{scratch}/in", lines, [2, 3]):
        rows = live.tick_tumbling_live(spark, stream, f"{scratch}/job", ended=last)
    assert sorted((r.window_start.second, r.total) for r in rows.collect()) == [(0, 5), (15, 16), (20, 2)]


def test_copies_are_removed_however_late_they_come(spark, scratch):
    job = DistinctRecords(spark, f"{scratch}/job", keys=["topic"], full_every=3)
    offsets = [[0, 1, 1, 32768, 32769], [1, 2, 9], [7, 32769, 65537], [0, 9, 10], [32768, 8], [2, 7, 65537, 15, 16]]
    seen, expected = set(), []
    for i, batch in enumerate(offsets):
        job.write_batch(spark.createDataFrame([("t", o, "x") for o in batch] + [("u", 0, "y")], "topic string, koffset long, value string"), i)
        expected += [o for o in sorted(set(batch)) if o not in seen]
        seen |= set(batch)
        job = DistinctRecords(spark, f"{scratch}/job", keys=["topic"], full_every=3)
    rows = job.read("rows").collect()
    assert sorted(r.koffset for r in rows if r.topic == "t") == sorted(expected) and len(expected) == len(seen)
    assert [r.koffset for r in rows if r.topic == "u"] == [0]
    assert all(len(r.record) == 4096 for r in job.records().collect())


def test_totals_count_each_record_once_across_failures(spark, scratch, monkeypatch):
    from keyedflow.plans.streams import count_into_store
    from keyedflow.sinks.keyed_store import TableKeyedStore

    schema = "topic string, kpartition int, koffset long, k string"
    for i, offsets in enumerate([[1, 2], [2, 3], [1, 4]]):
        spark.createDataFrame([("t", 0, o, "ab"[o % 2]) for o in offsets], schema).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        time.sleep(0.02)
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1").parquet(f"{scratch}/in")
    store = TableKeyedStore(spark, f"{scratch}/store", ["k"], ["n"])
    write, calls = store.write_batch, []

    def failing(rows, batch_id, query_id):
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("injected failure before the store is written")
        return write(rows, batch_id, query_id)

    monkeypatch.setattr(store, "write_batch", failing)
    count_into_store(stream, lambda rows: rows.groupBy("k").count().withColumnRenamed("count", "n"), store, f"{scratch}/job")
    assert calls == [0, 1, 1, 2]
    assert sorted(tuple(r) for r in store.read().collect()) == [("a", 2), ("b", 2)]
