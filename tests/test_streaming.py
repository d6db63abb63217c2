"""Streams cut into several micro-batches, stopped and resumed, give batch results."""

import os

import pytest
from pyspark.sql import functions as F

from keyedflow.plans.files import follow_files
from keyedflow.plans.streams import count_words_live, resumable_word_totals, running_counts, stream_tokens, word_totals_stream
from keyedflow.plans.words import running_word_counts, tokens, word_totals
from keyedflow.sinks.keyed_store import HashClientSink, TableKeyedStore
from keyedflow.streaming.runner import run_available_now
from keyedflow.streaming.state import idle_sessions, running_count_record_state, running_sum_value_state

LINE_SCHEMA = "path string, line_no long, value string"


def _write_chunks(spark, folder, rows, chunks):
    """Write rows as ``chunks`` Parquet files, oldest first, so a stream reads them in order."""
    import time

    size = -(-len(rows) // chunks)
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        spark.createDataFrame(part, LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/c{i:03d}")
        time.sleep(0.02)


def _lines_stream(spark, folder):
    return (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder))


LINES = [("f", i, v) for i, v in enumerate([
    "a b a", "", "b  c", "a", "   ", "c c a-b", "b", "a b c", "x", "a"], start=1)]


def test_running_counts_do_not_depend_on_batch_cuts(spark, scratch):
    _write_chunks(spark, f"{scratch}/in", LINES, 4)
    counted = running_counts(stream_tokens(_lines_stream(spark, f"{scratch}/in")))
    out = f"{scratch}/out"
    run_available_now(lambda: counted.writeStream.format("parquet").option("path", out), f"{scratch}/cp")
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("line_no", "pos", "word", "count").collect())
    batch = running_word_counts(tokens(spark.createDataFrame(LINES, LINE_SCHEMA)), lines_per_chunk=2)
    exp = sorted(tuple(r) for r in batch.select("line_no", "pos", "word", "count").collect())
    assert got == exp


def test_chunked_counts_do_not_depend_on_batch_cuts(spark, scratch):
    _write_chunks(spark, f"{scratch}/in", LINES, 4)
    rows = count_words_live(_lines_stream(spark, f"{scratch}/in"), f"{scratch}/job", lines_per_chunk=2)
    got = sorted(tuple(r) for r in rows.select("line_no", "pos", "word", "count").collect())
    batch = running_word_counts(tokens(spark.createDataFrame(LINES, LINE_SCHEMA)))
    assert got == sorted(tuple(r) for r in batch.select("line_no", "pos", "word", "count").collect())


def test_record_state_survives_restart(spark, scratch):
    _write_chunks(spark, f"{scratch}/in", LINES[:5], 2)
    out, cp = f"{scratch}/out", f"{scratch}/cp"

    def writer():
        df = running_count_record_state(stream_tokens(_lines_stream(spark, f"{scratch}/in")), "word",
                                        ["path", "line_no", "pos"], "count")
        return df.writeStream.format("parquet").option("path", out)

    run_available_now(writer, cp)
    _write_chunks(spark, f"{scratch}/in2", LINES[5:], 2)
    for i in range(2):
        os.rename(f"{scratch}/in2/c{i:03d}", f"{scratch}/in/d{i:03d}")
    run_available_now(writer, cp)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("line_no", "pos", "word", "count").collect())
    exp = sorted(tuple(r) for r in running_word_counts(tokens(spark.createDataFrame(LINES, LINE_SCHEMA)))
                 .select("line_no", "pos", "word", "count").collect())
    assert got == exp


def test_replayed_batch_leaves_store_unchanged(spark, scratch):
    """Fail after the sink write of the second batch; the restart replays it."""
    _write_chunks(spark, f"{scratch}/in", LINES, 3)
    store = TableKeyedStore(spark, f"{scratch}/store", ["word"], ["count"])
    calls = {"n": 0}
    write = store.foreach_batch()

    def flaky(df, batch_id):
        write(df, batch_id)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("injected failure after the sink write")

    totals = word_totals_stream(_lines_stream(spark, f"{scratch}/in"))
    restarts = run_available_now(lambda: totals.writeStream.outputMode("update").foreachBatch(flaky),
                                 f"{scratch}/cp", restart_wait_s=0.1)
    assert restarts == 1
    got = sorted(tuple(r) for r in store.read().collect())
    exp = sorted(tuple(r) for r in word_totals(tokens(spark.createDataFrame(LINES, LINE_SCHEMA))).collect())
    assert got == exp


def test_stopped_word_count_continues_in_its_work_folder(spark, scratch):
    _write_chunks(spark, f"{scratch}/in", LINES, 5)
    lines = _lines_stream(spark, f"{scratch}/in")
    exp = sorted(tuple(r) for r in word_totals(tokens(spark.createDataFrame(LINES, LINE_SCHEMA))).collect())
    part = resumable_word_totals(spark, lines, f"{scratch}/job", stop_after=2)
    assert sum(r["count"] for r in part.collect()) < sum(n for _, n in exp)
    assert sorted(tuple(r) for r in resumable_word_totals(spark, lines, f"{scratch}/job").collect()) == exp
    # Nothing new arrived: a third run changes nothing.
    assert sorted(tuple(r) for r in resumable_word_totals(spark, lines, f"{scratch}/job").collect()) == exp
    commits = spark.read.parquet(f"{scratch}/job/table/ledger")
    assert commits.select("query").distinct().count() == 1 and commits.count() >= 5


def test_new_checkpoint_on_an_old_store_is_applied(spark, scratch):
    store = TableKeyedStore(spark, f"{scratch}/store", ["word"], ["count"])
    for i, rows in enumerate([[("f", 1, "a a b")], [("f", 1, "a")]]):
        _write_chunks(spark, f"{scratch}/in{i}", rows, 1)
        totals = word_totals_stream(_lines_stream(spark, f"{scratch}/in{i}"))
        run_available_now(lambda: totals.writeStream.outputMode("update").foreachBatch(store.foreach_batch()),
                          f"{scratch}/cp{i}")
    assert sorted(tuple(r) for r in store.read().collect()) == [("a", 1), ("b", 1)]


def test_value_state_matches_batch_form(spark):
    rows = [(i, w, n) for i, (w, n) in enumerate([("a", 1), ("b", 5), ("a", -2), ("a", 4), ("b", 1)])]
    df = spark.createDataFrame(rows, "seq long, word string, num int")
    got = sorted(tuple(r) for r in running_sum_value_state(df, ["word"], ["seq"], "num", "value")
                 .select("seq", "value").collect())
    assert got == [(0, 1), (1, 5), (2, -1), (3, 3), (4, 6)]


def test_file_follower_emits_whole_lines_and_resumes(spark, scratch):
    folder = f"{scratch}/tail"
    os.makedirs(folder)
    with open(f"{folder}/0.txt", "w") as f:
        f.write("x\ny")
    cp, out = f"{scratch}/cp", f"{scratch}/out"

    def run():
        return sorted(tuple(r) for r in follow_files(spark, folder, cp, out, split_bytes=3, restarts=0).collect())

    assert run() == [("0", 1, "x")]
    with open(f"{folder}/0.txt", "a") as f:
        f.write("z\nlonger line\n")
    with open(f"{folder}/1.txt", "w") as f:
        f.write("p\n\nq\n")
    assert run() == [("0", 1, "x"), ("0", 2, "yz"), ("0", 3, "longer line"),
                     ("1", 1, "p"), ("1", 2, ""), ("1", 3, "q")]
    with open(f"{folder}/0.txt", "w") as f:
        f.write("short\n")
    with pytest.raises(Exception):
        run()


class _FileHashClient:
    """A made-up key-value client for tests: appends every write to a local file."""

    def __init__(self, path):
        self.path = path

    def hset(self, name, mapping):
        import json

        with open(self.path, "a") as f:
            for k, v in mapping.items():
                f.write(json.dumps([name, k, v]) + "\n")

    def close(self):
        pass


def test_hash_client_sink_last_write_wins(spark, scratch):
    import json

    path = f"{scratch}/kv.jsonl"
    sink = HashClientSink(lambda: _FileHashClient(path), group_size=2)
    rows = spark.createDataFrame([("H", "a", "1", 1), ("H", "a", "3", 3), ("H", "b", "2", 2)],
                                 "hash_name string, field string, value string, seq long")
    sink.write(rows, order="seq")
    got = {}
    for line in open(path):
        h, k, v = json.loads(line)
        got[(h, k)] = v
    assert got == {("H", "a"): "3", ("H", "b"): "2"}


def test_hash_client_sink_survives_a_failed_reconnect():
    sent, opened = [], []

    class Client:
        def hset(self, name, mapping):
            if len(opened) == 1:
                raise ConnectionError("dropped")
            sent.append((name, dict(mapping)))

        def close(self):
            pass

    def connect():
        opened.append(1)
        if len(opened) == 2:
            raise ConnectionError("still down")
        return Client()

    sink = HashClientSink(connect, retry_wait_s=0)
    sink._send_partition([{"hash_name": "H", "field": "a", "value": "1"}])
    assert sent == [("H", {"a": "1"})] and len(opened) == 3


def test_idle_sessions_close_on_timeout(spark, scratch):
    import datetime as dt

    rows = [("w", dt.datetime(2026, 3, 2, 0, 0, s), 1) for s in (0, 3, 20)]
    spark.createDataFrame(rows, "word string, arrival timestamp, num int").write.parquet(f"{scratch}/in/c0")
    src = (spark.readStream.schema("word string, arrival timestamp, num int")
           .option("recursiveFileLookup", "true").parquet(f"{scratch}/in"))
    sess = idle_sessions(src, "word", "arrival", "num", 5)
    q = (sess.writeStream.format("memory").queryName("idle_sessions_t").outputMode("append")
         .option("checkpointLocation", f"{scratch}/cp").trigger(processingTime="1 second").start())
    import time

    deadline = time.time() + 60
    while time.time() < deadline and spark.table("idle_sessions_t").count() < 2:
        time.sleep(1)
    q.stop()
    got = sorted((r.window_start.second, r.window_end.second, r.total) for r in spark.table("idle_sessions_t").collect())
    assert got == [(0, 8, 2), (20, 25, 1)]


def test_spark_watermark_windows_and_slowest_input(spark, scratch):
    """Spark's own watermark: per micro-batch, the least over watermarked inputs."""
    import time

    from keyedflow.streaming.windows import event_time_window_sums, union_watermarked

    schema = "word string, ms long, num int"

    def source(name):
        return (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
                .option("recursiveFileLookup", "true").parquet(f"{scratch}/{name}")
                .withColumn("event_time", F.timestamp_millis("ms")))

    for name, batches in {"a": [[("k", 1000, 1)], [("k", 20000, 1)]],
                          "b": [[("k", 2000, 2)], [("k", 6000, 4)]]}.items():
        for i, rows in enumerate(batches):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/{name}/c{i}")
            time.sleep(0.02)
    both = union_watermarked([source("a"), source("b")], "event_time")
    sums = event_time_window_sums(both, ["word"], "event_time", "num", "5 seconds", delay=None)
    out = f"{scratch}/out"
    run_available_now(lambda: sums.writeStream.outputMode("append").format("parquet").option("path", out),
                      f"{scratch}/cp")
    got = sorted((r.window_start.second, r.total) for r in spark.read.parquet(out).collect())
    assert got == [(0, 3)]


TICK_SCHEMA = "seq long, src int, line string"


def _tick_stream(spark, folder, batches):
    import time

    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, TICK_SCHEMA).coalesce(1).write.parquet(f"{folder}/c{i:03d}")
        time.sleep(0.02)
    from keyedflow.operators.parse import parse_ticks

    raw = (spark.readStream.schema(TICK_SCHEMA).option("maxFilesPerTrigger", "1")
           .option("recursiveFileLookup", "true").parquet(folder))
    return parse_ticks(raw).valid


@pytest.mark.parametrize("delay,expected", [(2000, [(0, 1), (5, 2), (30, 0)]), (0, [(0, 1), (5, 2), (30, 0)])])
def test_row_watermark_stream_follows_the_per_row_rule(spark, scratch, delay, expected):
    from keyedflow.streaming.event_windows import RowWatermarkWindows

    lines = [(0, 0, "1000,k,1"), (1, 0, "7000,k,2"), (2, 0, "2000,k,10"), (3, 0, "3000,k,100"),
             (4, 0, "30000,k,0")]
    rows = _tick_stream(spark, f"{scratch}/in", [[r] for r in lines])
    job = RowWatermarkWindows(spark, f"{scratch}/job", ["word"], "ms", "num", 5000, None, delay)
    restarts = run_available_now(lambda: rows.writeStream.foreachBatch(job.write_batch), f"{scratch}/cp")
    assert restarts == 0
    got = sorted((r.window_start.second, r.total) for r in job.result().collect())
    assert got == expected
    job.write_batch(spark.createDataFrame([], "seq long, src int, ms long, word string, num int"), 0)
    assert sorted((r.window_start.second, r.total) for r in job.result().collect()) == expected


def test_row_watermark_waits_for_the_slowest_input(spark, scratch):
    from keyedflow.streaming.event_windows import RowWatermarkWindows

    batches = [[(0, 0, "1000,k,1")], [(1, 0, "20000,k,1")], [(2, 1, "2000,k,2")], [(3, 1, "6000,k,4")],
               [(4, 0, "3000,k,8")]]
    rows = _tick_stream(spark, f"{scratch}/in", batches)
    job = RowWatermarkWindows(spark, f"{scratch}/job", ["word"], "ms", "num", 5000, None, 0,
                              src="src", inputs=[0, 1])
    run_available_now(lambda: rows.writeStream.foreachBatch(job.write_batch), f"{scratch}/cp")
    emitted = sorted((r.window_start.second, r.total) for r in job.result(flush=False).collect())
    assert emitted == [(0, 3)]
    final = sorted((r.window_start.second, r.total) for r in job.result().collect())
    assert final == [(0, 3), (5, 4), (20, 1)]
    late = [(r.seq, r._wm) for r in job.late_rows().collect()]
    assert late == [(4, 6000)]


def test_row_watermark_sessions_wait_until_nothing_can_join(spark, scratch):
    """k's session may not be emitted at 15 s: the on-time row at 12 s still joins it."""
    from keyedflow.streaming.event_windows import RowWatermarkSessions

    lines = [(0, 0, "10000,k,1"), (1, 0, "15000,x,1"), (2, 0, "12000,k,2"), (3, 0, "9000,k,5"),
             (4, 0, "40000,z,1")]
    rows = _tick_stream(spark, f"{scratch}/in", [[r] for r in lines])
    job = RowWatermarkSessions(spark, f"{scratch}/job", ["word"], "ms", "num", 5000, None, 0)
    run_available_now(lambda: rows.writeStream.foreachBatch(job.write_batch), f"{scratch}/cp")
    got = sorted((r.word, r.window_start.second, r.window_end.second, r.total) for r in job.result().collect())
    assert got == [("k", 10, 17, 3), ("x", 15, 20, 1), ("z", 40, 45, 1)]
    assert [r.seq for r in job.late_rows().collect()] == [3]


def test_later_commit_wins_when_the_clock_steps_back(spark, scratch, monkeypatch):
    import time

    schema = "k string, v string"
    store = TableKeyedStore(spark, f"{scratch}/store", ["k"], ["v"])
    store.initialize(spark.createDataFrame([("a", "0"), ("z", "9")], schema))
    store.write_batch(spark.createDataFrame([("a", "1"), ("b", "1")], schema), 0)
    now = time.time_ns()
    monkeypatch.setattr(time, "time_ns", lambda: now - 10**12)
    again = TableKeyedStore(spark, f"{scratch}/store", ["k"], ["v"])
    again.initialize(spark.createDataFrame([("a", "0")], schema))
    again.write_batch(spark.createDataFrame([("b", "2")], schema), 1)
    assert again.write_batch(spark.createDataFrame([("b", "3")], schema), 1) is False
    again.write_batch(spark.createDataFrame([("a", "4")], schema), 0, "next job")
    assert sorted(tuple(r) for r in again.read().collect()) == [("a", "4"), ("b", "2"), ("z", "9")]


def test_store_ignores_a_batch_without_ledger_row(spark, scratch):
    store = TableKeyedStore(spark, f"{scratch}/store", ["k"], ["v"])
    store.initialize(spark.createDataFrame([("a", "0")], "k string, v string"))
    spark.createDataFrame([("a", "9")], "k string, v string").write.parquet(f"{scratch}/store/log/query=q/batch=0/attempt=cut")
    assert [tuple(r) for r in store.read().collect()] == [("a", "0")]
    store.write_batch(spark.createDataFrame([("a", "1")], "k string, v string"), 0)
    assert [tuple(r) for r in store.read().collect()] == [("a", "1")]


def test_stream_dedupe_keeps_old_records_and_drops_copies(spark, scratch):
    import datetime as dt
    import time

    from keyedflow.sources.topics import LANDED_SCHEMA, distinct_records

    day = dt.datetime(2026, 3, 5)
    first = [("t", 0, 1, day, "u", "a"), ("t", 0, 2, day, "u", "b")]
    # The second drop repeats offset 1 and brings offset 3 with a much older broker time.
    second = [("t", 0, 1, day, "u", "a"), ("t", 0, 3, day - dt.timedelta(days=3), "u", "c")]
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/d{i}")
        time.sleep(0.02)
    src = (spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", "1")
           .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(f"{scratch}/feed"))
    out = f"{scratch}/out"
    recs = distinct_records(src).select("koffset", "value")
    run_available_now(lambda: recs.writeStream.format("parquet").option("path", out), f"{scratch}/cp")
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_registered_jobs_run_again_in_their_work_folder_repeat_nothing(spark, data_root, scratch):
    from keyedflow.plans import streams, ticks

    base = os.path.join(data_root, "sf0.001")
    jobs = [ticks.tick_tumbling_event, ticks.tick_session_event, streams.wordcount_to_hash, streams.line_feed_to_text, streams.line_feed_print]
    for job in jobs:
        first = sorted(map(str, job(spark, base, work=f"{scratch}/{job.__name__}").collect()))
        again = sorted(map(str, job(spark, base, work=f"{scratch}/{job.__name__}").collect()))
        assert first and first == again


def _land_feed_in_two_files(spark, folder):
    """Made-up messages; the second file repeats a record of the first."""
    import datetime as dt

    from keyedflow.sources.topics import LANDED_SCHEMA

    at = dt.datetime(2026, 3, 5)
    rows = [("activity_geo", 0, i, at, None, f"u{i},A{i % 2},2026-03-05 00:00:00,1,10.5,20.5") for i in range(5)]
    for part in (rows[:3], rows[2:]):
        spark.createDataFrame(part, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/activity_feed.parquet")


def test_activity_counts_read_a_feed_landed_as_several_files(spark, scratch):
    from keyedflow.plans import streams

    _land_feed_in_two_files(spark, scratch)
    spark.createDataFrame([("ACT_COUNT", "A0_1_P", "7")], "hash_name string, field string, value string").write.parquet(
        f"{scratch}/kv_store.parquet")
    spark.createDataFrame([("P", 10.0, 11.0, 20.0, 21.0)], "province string, lon_min double, lon_max double, lat_min double, lat_max double"
                          ).write.parquet(f"{scratch}/region_boxes.parquet")
    assert sorted(tuple(r) for r in streams.activity_count_by_type(spark, scratch).collect()) == [("A0", 1, 3), ("A1", 1, 2)]
    assert sorted(tuple(r) for r in streams.activity_count_by_province(spark, scratch).collect()) == [("A0_1_P", "3"), ("A1_1_P", "2")]


def test_topics_are_ingested_from_a_feed_landed_as_several_files(spark, scratch):
    from keyedflow.plans import streams

    _land_feed_in_two_files(spark, scratch)
    assert sorted(r.koffset for r in streams.activity_topics_ingest(spark, scratch).collect()) == [0, 1, 2, 3, 4]


def test_stored_records_go_on_from_earlier_batches(spark):
    toks = spark.createDataFrame([("f", i, 0, w) for i, w in enumerate("aabca")], "path string, line_no long, pos int, word string")
    before = spark.createDataFrame([("a", ("a", 5))], "word string, record struct<key:string,count:bigint>")
    chunk = [F.floor(F.col("line_no") / 2)]
    rows = running_count_record_state(toks, "word", ["path", "line_no", "pos"], "count", before=before, chunk=chunk)
    assert sorted((r["line_no"], *r["record"]) for r in rows.collect()) == [(0, "a", 6), (1, "a", 7), (2, "b", 1), (3, "c", 1), (4, "a", 8)]


def test_stored_sums_go_on_from_earlier_batches(spark):
    rows = spark.createDataFrame([(i, w, n) for i, (w, n) in enumerate([("a", 1), ("b", 5), ("a", -2), ("a", 4)])],
                                 "seq long, word string, num int")
    before = spark.createDataFrame([("a", 10)], "word string, record bigint")
    summed = running_sum_value_state(rows, ["word"], ["seq"], "num", "value", before=before, chunk=[F.floor(F.col("seq") / 2)])
    assert sorted((r["seq"], r["value"]) for r in summed.collect()) == [(0, 11), (1, 5), (2, 9), (3, 13)]


def test_updates_leave_out_what_was_never_committed(spark, scratch):
    from keyedflow.plans.streams import word_updates

    _write_chunks(spark, f"{scratch}/in", LINES[:4], 2)
    lines = _lines_stream(spark, f"{scratch}/in")
    count_words_live(lines, f"{scratch}/job")
    # An attempt cut off before its commit, made up for the test.
    left = spark.createDataFrame([("f", 9, 0, "cut", (1,))], "path string, line_no long, pos int, word string, record struct<count:bigint>")
    left.write.parquet(f"{scratch}/job/counts/rows/attempt=cut")
    updates = word_updates(lines, f"{scratch}/job")
    run_available_now(lambda: updates.writeStream.format("parquet").option("path", f"{scratch}/out"), f"{scratch}/cp")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [("", 1), ("", 2), ("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("c", 1)]


def test_recorded_updates_are_whole_and_not_repeated(spark, scratch, monkeypatch):
    from keyedflow.plans import streams

    # Counting must not hand all rows of a bucket of words to one Python call.
    monkeypatch.setattr(streams, "running_count_bucketed", None)
    spark.createDataFrame(LINES[:4], LINE_SCHEMA).write.parquet(f"{scratch}/text_lines.parquet")
    for _ in range(2):
        rows = streams.wordcount_foreach_sink(spark, scratch, f"{scratch}/job").collect()
        assert sorted((r["word"], r["count"]) for r in rows) == [
            ("", 1), ("", 2), ("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("c", 1)]


def test_landed_rows_are_read_back_without_gathering_them_by_micro_batch(spark, scratch, capsys):
    from keyedflow.streaming.carried import DistinctRecords

    job = DistinctRecords(spark, scratch, keys=["topic"])
    job.write_batch(spark.createDataFrame([("a", 0), ("a", 1), ("a", 1)], "topic string, koffset long"), 0)
    job.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "topic string, koffset long"), 1)
    found = job.read("rows")
    found.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(map(tuple, found.collect())) == [("a", 0), ("a", 1), ("b", 1)]
