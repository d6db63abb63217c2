"""Boundary cases on rows built here, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keyedflow.functions.json import reply_province
from keyedflow.functions.text import split_keep_leading
from keyedflow.operators.enrich import latest_per_key, lookup_name, region_lookup
from keyedflow.operators.parse import parse_numbers, parse_orders, parse_pairs, parse_ticks
from keyedflow.operators.running import Agg, running_aggregate
from keyedflow.operators.windows import (count_window_sums, session_sums, sliding_event_sums,
                                         tumbling_event_sums, with_watermark_log)
from keyedflow.plans.streams import activity_field
from keyedflow.plans.words import tokens


def test_split_rule(spark):
    df = spark.createDataFrame([(0, ""), (1, "  "), (2, "a  b "), (3, " a"), (4, "a\tb"), (5, None)],
                               "k int, v string")
    got = {r.k: r.p for r in df.select("k", split_keep_leading(F.col("v"), " ").alias("p")).collect()}
    assert got == {0: [""], 1: [], 2: ["a", "", "b"], 3: ["", "a"], 4: ["a\tb"], 5: None}


def test_tokens_positions(spark):
    df = spark.createDataFrame([("f", 1, "x  y "), ("f", 2, ""), ("f", 3, "   ")], "path string, line_no long, value string")
    got = sorted((r.line_no, r.pos, r.word) for r in tokens(df).collect())
    assert got == [(1, 0, "x"), (1, 1, ""), (1, 2, "y"), (2, 0, "")]


def test_parse_pairs(spark):
    rows = [(0, "a,1,x"), (1, ",1"), (2, "a"), (3, "a,x"), (4, "a, 1"), (5, "b,+5"), (6, "c,-0"),
            (7, "d,2147483648"), (8, "e,7,,"), (9, None), (10, ",,,"), (11, "f,1\n")]
    p = parse_pairs(spark.createDataFrame(rows, "seq long, line string"))
    assert sorted(tuple(r) for r in p.valid.collect()) == [
        (0, "a", 1), (1, "", 1), (5, "b", 5), (6, "c", 0), (8, "e", 7)]
    assert sorted(r.seq for r in p.invalid.collect()) == [2, 3, 4, 7, 9, 10, 11]


def test_parse_numbers(spark):
    # Made-up lines covering each malformed kind (padding, decimals, hex, non-ASCII digits).
    rows = [(0, "+5"), (1, "-0"), (2, " 7"), (3, "3.0"), (4, "0x1F"), (5, ""), (6, "٣"),
            (7, "-2147483648"), (8, "2147483648"), (9, "12")]
    p = parse_numbers(spark.createDataFrame(rows, "seq long, line string"))
    assert sorted(tuple(r) for r in p.valid.collect()) == [(0, 5), (1, 0), (7, -2147483648), (9, 12)]


def test_parse_orders_money(spark):
    rows = [(0, "P,x,2000"), (1, "P,x,-5.5"), (2, "P,x,1.234"), (3, "P,x,.5"), (4, "P,,1"), (5, "P,x")]
    got = sorted(tuple(r) for r in parse_orders(spark.createDataFrame(rows, "seq long, line string")).valid.collect())
    assert got == [(0, "P", "x", Decimal("2000.00")), (1, "P", "x", Decimal("-5.50")), (4, "P", "", Decimal("1.00"))]


def test_parse_ticks_face_value(spark):
    rows = [(0, 1, "1000,a,1"), (1, 1, "1772409832,a,2"), (2, 1, "x,a,1"), (3, 1, "1000,a")]
    v = parse_ticks(spark.createDataFrame(rows, "seq long, src int, line string")).valid
    got = sorted((r.seq, r.ms, r.event_time) for r in v.collect())
    assert got == [(0, 1000, dt.datetime(1970, 1, 1, 0, 0, 1)), (1, 1772409832, dt.datetime(1970, 1, 21, 12, 20, 9, 832000))]


@pytest.mark.parametrize("chunk", [1, 2, 1 << 20])
def test_running_count_sum_max_first(spark, chunk):
    rows = [(0, "a", 10), (1, "b", 3), (2, "a", 3), (3, None, 1), (4, "a", 12), (5, None, -4), (6, "b", -1)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    from keyedflow.operators.running import ordinal_chunk

    out = running_aggregate(df, ["k"], ["seq"], [
        Agg("n", "count"), Agg("s", "sum", "v"), Agg("m", "max", "v"), Agg("f", "first", "v"),
        Agg("before", "max", "v", inclusive=False)], [ordinal_chunk("seq", chunk)])
    got = {r.seq: (r.n, r.s, r.m, r.f, r.before) for r in out.collect()}
    assert got == {0: (1, 10, 10, 10, None), 1: (1, 3, 3, 3, None), 2: (2, 13, 10, 10, 10),
                   3: (1, 1, 1, 1, None), 4: (3, 25, 12, 10, 10), 5: (2, -3, 1, 1, 1),
                   6: (2, 2, 3, 3, 3)}


def test_two_key_money_and_label_fold(spark):
    rows = [(0, "P", "x", Decimal("1000")), (1, "Q", "y", Decimal("2000")), (2, "Q", "y", Decimal("2000")),
            (3, "Q", "z", Decimal("1000"))]
    df = spark.createDataFrame(rows, "seq long, p string, c string, m decimal(18,2)")
    out = running_aggregate(df, ["p", "c"], ["seq"], [Agg("t", "sum", "m")])
    assert [r.t for r in out.orderBy("seq").collect()] == [1000, 2000, 4000, 1000]
    words = spark.createDataFrame([(0, "a-b"), (1, "a-b")], "seq long, w string")
    lab = running_aggregate(words, ["w"], ["seq"], [Agg("n", "count")]).select(
        F.concat("w", F.lit("-"), F.col("n").cast("string")).alias("l"))
    assert sorted(r.l for r in lab.collect()) == ["a-b-1", "a-b-2"]


@pytest.mark.parametrize("chunk", [2, 1 << 20])
def test_count_window_of_five(spark, chunk):
    df = spark.createDataFrame([(i, i) for i in range(1, 13)], "seq long, v int")
    got = sorted(tuple(r) for r in count_window_sums(df, [], "seq", "v", 5, chunk).collect())
    assert got == [(0, 15), (1, 40)]


def test_name_lookup_latest_wins(spark):
    rows = spark.createDataFrame([(0, "A1"), (1, "A9"), (2, "a1")], "seq long, aid string")
    dim = spark.createDataFrame([("A1", "old", dt.datetime(2020, 1, 1)), ("A1", "new", dt.datetime(2021, 1, 1)),
                                 ("A2", None, dt.datetime(2021, 1, 1)), ("A2", "x", dt.datetime(2021, 1, 1))],
                                "id string, name string, updated_at timestamp")
    got = sorted((r.seq, r.nm) for r in lookup_name(rows, dim, "aid", "id", "name", "updated_at", "nm").collect())
    assert got == [(0, "new"), (1, None), (2, None)]
    ties = {r.id: r.name for r in latest_per_key(dim, "id", "name", "updated_at").collect()}
    assert ties["A2"] == "x"


def test_region_edges(spark):
    boxes = spark.createDataFrame([(1, "P", 100.0, 101.0, 20.0, 21.0), (2, "Q", 101.0, 102.0, 20.0, 21.0),
                                   (3, "R", 100.0, 102.0, 21.0, 23.0)],
                                  "box_id int, province string, lon_min double, lon_max double, lat_min double, lat_max double")
    pts = spark.createDataFrame([(0, 101.0, 20.5), (1, 100.0, 20.0), (2, 102.0, 20.5), (3, 0.0, 0.0),
                                 (4, 101.5, 22.999), (5, 100.5, 23.0)], "id int, longitude double, latitude double")
    got = {r.id: r.province for r in region_lookup(pts, boxes).collect()}
    assert got == {0: "Q", 1: "P", 2: None, 3: None, 4: "R", 5: None}


def test_reply_province(spark):
    # Made-up geocoder replies: a name, an empty regeocode, invalid JSON, an empty array, escapes.
    rows = [(0, 200, '{"regeocode":{"addressComponent":{"province":"P"}}}'), (1, 200, '{"regeocode":{}}'),
            (2, 200, '{"regeocode":{"addressComponent":{"prov'),
            (3, 200, '{"regeocode":{"addressComponent":{"province":[]}}}'),
            (4, 200, '{"regeocode":{"addressComponent":{"province":"\\u00e7a"}}}'),
            (5, 500, '{"regeocode":{"addressComponent":{"province":"P"}}}'), (6, 200, None)]
    df = spark.createDataFrame(rows, "id int, s int, b string")
    got = {r.id: r.p for r in df.select("id", reply_province(F.col("s"), F.col("b")).alias("p")).collect()}
    assert got == {0: "P", 1: None, 2: None, 3: "[]", 4: "ça", 5: None, 6: None}


def test_hash_field_null_province(spark):
    df = spark.createDataFrame([("A1", 2, None)], "aid string, et int, p string")
    assert df.select(activity_field(F.col("aid"), F.col("et"), F.col("p"))).first()[0] == "A1_2_null"


TIMED = [(0, 1000, 1), (1, 4999, 2), (2, 5000, 4), (3, 10000, 8), (4, 15001, 16)]


def _timed(spark):
    return spark.createDataFrame([(s, "k", ms, n) for s, ms, n in TIMED], "seq long, word string, ms long, num int") \
        .withColumn("event_time", F.timestamp_millis("ms"))


def test_time_windows(spark):
    d = _timed(spark)
    tum = {r.window_start.second + 60 * r.window_start.minute: r.total
           for r in tumbling_event_sums(d, ["word"], "ms", "num", 5000).collect()}
    assert tum == {0: 3, 5: 4, 10: 8, 15: 16}
    sl = sorted((int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.total)
                for r in sliding_event_sums(d, ["word"], "ms", "num", 10000, 5000).collect())
    assert sl == [(-5, 3), (0, 7), (5, 12), (10, 24), (15, 16)]
    sl6 = [r.total for r in sliding_event_sums(d, ["word"], "ms", "num", 6000, 2000).orderBy("window_start").collect()]
    assert sl6 == [1, 1, 7, 6, 6, 8, 8, 24, 16, 16]


@pytest.mark.parametrize("chunk_us", [5_000_000, 3_600_000_000])
def test_sessions_merge_at_exactly_one_gap(spark, chunk_us):
    d = _timed(spark)
    got = sorted((r.window_start, r.window_end, r.total)
                 for r in session_sums(d, ["word"], "event_time", "num", 5_000_000, chunk_us).collect())
    assert got == [(dt.datetime(1970, 1, 1, 0, 0, 1), dt.datetime(1970, 1, 1, 0, 0, 15), 15),
                   (dt.datetime(1970, 1, 1, 0, 0, 15, 1000), dt.datetime(1970, 1, 1, 0, 0, 20, 1000), 16)]


def test_watermark_drops_closed_window(spark):
    rows = [(0, "k", 1000, 1), (1, "k", 7000, 2), (2, "k", 2000, 10), (3, "k", 3000, 100), (4, "k", 30000, 0)]
    d = spark.createDataFrame(rows, "seq long, word string, ms long, num int")
    d = with_watermark_log(d, "seq", "ms", 2000, chunk_rows=2, before="wm")
    got = {r.window_start.second: r.total for r in tumbling_event_sums(d, ["word"], "ms", "num", 5000, "wm").collect()}
    assert got == {0: 1, 5: 2, 30: 0}


@pytest.mark.parametrize("associative", [False, True])
def test_running_reduce_in_order_with_small_chunks(spark, associative):
    from keyedflow.operators.running import ordinal_chunk, running_reduce, running_reduce_associative

    def concat(a, b):
        # Associative but not commutative: any reordering shows in the result.
        return {"k": a["k"], "acc": a["acc"] + b["acc"]}

    rows = [(i, "hot" if i % 3 else "cold", str(i)) for i in range(20)]
    df = spark.createDataFrame(rows, "seq long, k string, acc string")
    if associative:
        out = running_reduce_associative(df, ["k"], ["seq"], concat, ["k", "acc"], [ordinal_chunk("seq", 4)])
    else:
        out = running_reduce(df, ["k"], ["seq"], concat, ["k", "acc"])
    got = {r.seq: r.acc for r in out.collect()}
    for k in ("hot", "cold"):
        seen = ""
        for i, kk, v in rows:
            if kk == k:
                seen += v
                assert got[i] == seen


def test_reduce_follows_every_row_and_keeps_large_integers(spark):
    from keyedflow.operators.running import ordinal_chunk, running_reduce, running_reduce_associative

    rows = [(i, "a", v) for i, v in enumerate([1, 2, 3, 4])]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    doubled = running_reduce(df, ["k"], ["seq"], lambda a, b: {**a, "v": 2 * a["v"] + b["v"]}, ["v"])
    assert [r.v for r in doubled.orderBy("seq").collect()] == [1, 4, 11, 26]

    big = spark.createDataFrame([(0, "a", 2**53), (1, "a", 1), (2, "a", 2), (3, None, 5)], df.schema)
    summed = running_reduce_associative(big, ["k"], ["seq"], lambda a, b: {"v": a["v"] + b["v"]}, ["v"],
                                        [ordinal_chunk("seq", 1)])
    assert [r.v for r in summed.orderBy("seq").collect()] == [2**53, 2**53 + 1, 2**53 + 3, 5]


def test_fold_from_a_seed_with_its_own_type(spark):
    from pyspark.sql.types import ArrayType, LongType, StructField

    from keyedflow.operators.running import running_fold

    df = spark.createDataFrame([(0, "a", 3), (1, None, 7), (2, "a", 3), (3, "a", 5)], "seq long, k string, v long")
    out = running_fold(df, ["k"], ["seq"], [0], lambda seen, row: [*seen, row["v"]],
                       StructField("seen", ArrayType(LongType())))
    assert [r.seen for r in out.orderBy("seq").collect()] == [[0, 3], [0, 7], [0, 3, 3], [0, 3, 3, 5]]


@pytest.mark.parametrize("chunk", [1, 2, 100])
def test_first_value_may_be_null(spark, chunk):
    from keyedflow.operators.running import ordinal_chunk

    df = spark.createDataFrame([(0, "a", None), (1, "a", 7), (2, "a", 8)], "seq long, k string, v int")
    out = running_aggregate(df, ["k"], ["seq"], [Agg("f", "first", "v")], [ordinal_chunk("seq", chunk)])
    assert [r.f for r in out.collect()] == [None, None, None]


def test_parse_store_writes_rows_and_quarantine_once(spark, scratch):
    rows = [(0, "1000,a,1"), (1, "x,a,1"), (2, "2000,b,2"), (3, None)]
    p = parse_ticks(spark.createDataFrame(rows, "seq long, line string"), keep=("seq",))
    typed = p.store(f"{scratch}/parsed")
    assert sorted((r.seq, r.ms, r.word, r.num) for r in typed.collect()) == [(0, 1000, "a", 1), (2, 2000, "b", 2)]
    assert "event_time" in typed.columns
    bad = spark.read.parquet(f"{scratch}/parsed/valid=false")
    assert sorted([(r.seq, r.line) for r in bad.select("seq", "line").collect()], key=lambda x: x[0]) == [
        (1, "x,a,1"), (3, None)]


def test_parse_jobs_accept_tables_without_a_valid_line(spark, scratch):
    from keyedflow.plans import lines, ticks

    # deliberately corrupted lines, made up for the test
    bad = spark.createDataFrame([(1, 0, "junk")], "seq long, src int, line string")
    bad.write.parquet(f"{scratch}/num_lines.parquet")
    assert lines.num_parse(spark, scratch).count() == 0
    least = bad.unionByName(spark.createDataFrame([(2, 0, "-9223372036854775808,w,1"), (3, 0, "5,w,1")], bad.schema))
    least.write.parquet(f"{scratch}/tick_lines.parquet")
    assert [r.seq for r in ticks.tick_parse(spark, scratch).collect()] == [3]


def test_text_paths_with_spaces(spark, scratch):
    import os

    from keyedflow.sources.text import read_text_folder

    folder = os.path.join(scratch, "a folder+b")
    os.makedirs(folder)
    with open(os.path.join(folder, "x y.txt"), "w") as f:
        f.write("one\n")
    assert [tuple(r) for r in read_text_folder(spark, folder).collect()] == [("x y.txt", 1, "one")]


def test_a_followed_file_that_is_gone_ends_the_job(scratch):
    import os

    from keyedflow.sources.tail import TailStreamReader

    for name in ("a.txt", "b.txt"):
        with open(os.path.join(scratch, name), "w") as f:
            f.write("one\n")
    saved = TailStreamReader({"path": scratch}).latestOffset()
    os.remove(os.path.join(scratch, "b.txt"))
    restarted = TailStreamReader({"path": scratch})
    with pytest.raises(IOError):
        restarted.partitions(saved, restarted.latestOffset())


def test_times_at_the_edge_of_the_range_are_valid(spark):
    lines = [(1, 0, "9223372036854775,a,1"), (2, 0, "-9223372036854775,a,1"), (3, 0, "9223372036854776,a,1"), (4, 0, "-9223372036854776,a,1")]
    parsed = parse_ticks(spark.createDataFrame(lines, "seq long, src int, line string"))
    assert sorted(r.seq for r in parsed.valid.selectExpr("seq", "unix_micros(event_time) AS t").collect()) == [1, 2]
    assert sorted(r.seq for r in parsed.invalid.collect()) == [3, 4]
