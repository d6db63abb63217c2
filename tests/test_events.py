"""Event jobs: stored table, reach, visits, overlap of users, next words."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyedflow.operators.overlap import common_members, most_similar
from keyedflow.operators.windows import with_session_start
from keyedflow.plans import events, words
from keyedflow.sinks.parts import PartedTable
from keyedflow.sources.topics import LANDED_SCHEMA

DAY = dt.datetime(2026, 3, 2)


def message(topic, offset, text, second=0):
    return (topic, 0, offset, DAY + dt.timedelta(seconds=second), None, text)


@pytest.fixture()
def tables(spark, scratch):
    """Made-up messages: a re-sent one, a landing copy, malformed ones and impossible times."""
    rows = [message("activity_prov", 1, "u1,A1,2026-03-02 10:00:00,1, NORD ", 5), message("activity_prov", 2, "u1,A1,2026-03-02 10:00:00,1, NORD ", 1),
            message("activity_prov", 3, "u1,A2,2026-03-02 10:30:00,1,nowhere"), message("activity_prov", 3, "u1,A2,2026-03-02 10:30:00,1,nowhere"),
            message("activity_prov", 4, "u1,A1,2026-02-30 10:00:00,1,Nord"), message("activity_prov", 5, ""), message("activity_prov", 6, None),
            message("activity_geo", 1, "u1,A1,2026-03-02 11:00:01,2,100.5,20.5"), message("activity_geo", 2, "u2,A1,2026-03-03 00:00:00,2,0,0")]
    spark.createDataFrame(rows, LANDED_SCHEMA).write.parquet(f"{scratch}/activity_feed.parquet")
    spark.createDataFrame([(1, "Nord", 100.0, 101.0, 20.0, 21.0)], "box_id int, province string, lon_min double, lon_max double, lat_min double, lat_max double") \
        .write.parquet(f"{scratch}/region_boxes.parquet")
    spark.createDataFrame([("A1", "Run", DAY)], "id string, name string, updated_at timestamp").write.parquet(f"{scratch}/activities.parquet")
    return scratch


def test_the_event_table_can_be_built_again(spark, tables):
    expected = [("activity_geo", 1, "A1", "Run", "Nord"), ("activity_geo", 2, "A1", "Run", None),
                ("activity_prov", 2, "A1", "Run", "Nord"), ("activity_prov", 3, "A2", None, None)]
    for _ in range(2):
        rows = events.activity_event_table(spark, tables, f"{tables}/target").collect()
        assert sorted((r.topic, r.koffset, r.aid, r.activity_name, r.province) for r in rows) == expected
    days = PartedTable(spark, f"{tables}/target/events", "day").read()
    assert {str(r.day) for r in days.select("day").distinct().collect()} == {"2026-03-02", "2026-03-03"}
    rejected = PartedTable(spark, f"{tables}/target/rejected", "topic").read()
    assert sorted((r.koffset, r.value) for r in rejected.collect()) == [(4, "u1,A1,2026-02-30 10:00:00,1,Nord"), (5, ""), (6, None)]


def test_visits_and_reach_of_a_small_feed(spark, tables):
    visits = sorted((r.uid, r.visit_start.strftime("%d %H:%M:%S"), r.visit_end.strftime("%H:%M:%S"), r.events, r.activities)
                    for r in events.activity_user_visits(spark, tables).collect())
    assert visits == [("u1", "02 10:00:00", "10:30:00", 2, 2), ("u1", "02 11:00:01", "11:00:01", 1, 1), ("u2", "03 00:00:00", "00:00:00", 1, 1)]
    reach = sorted((r.aid, r.day.day, r.events, r.users, r.new_users) for r in events.activity_daily_users(spark, tables).collect())
    assert reach == [("A1", 2, 2, 1, 1), ("A1", 3, 1, 1, 1), ("A2", 2, 1, 1, 1)]


def test_parts_are_replaced_alone_or_with_the_whole_table(spark, scratch):
    table = PartedTable(spark, f"{scratch}/t", "day")
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "day string, n int")
    table.replace(rows)
    table.replace(spark.createDataFrame([("a", 9), ("b", 9)], "day string, n int"), ["a", "c"])
    assert sorted((r.day, r.n) for r in table.read().collect()) == [("a", 9), ("b", 3)]
    # A rebuild that failed before its ledger rows is never seen.
    rows.write.partitionBy("day").parquet(f"{scratch}/t/rows/attempt=cut")
    assert table.read().count() == 2
    table.replace(rows)
    assert sorted((r.day, r.n) for r in table.read().collect()) == [("a", 1), ("a", 2), ("b", 3)]
    table.replace(rows.limit(0))
    assert table.read(rows.schema).count() == 0


def test_first_days_continue_from_an_index(spark):
    rows = [("A", u, DAY + dt.timedelta(days=d)) for u, d in [("u", 0), ("v", 0), ("u", 1), ("w", 1), ("v", 2), ("w", 2), ("x", 2)]]
    table = spark.createDataFrame(rows, "aid string, uid string, event_time timestamp")
    whole = {(r.day, r.users, r.new_users) for r in events.daily_reach(table).collect()}
    early, late = table.where(F.col("event_time") < DAY + dt.timedelta(days=1)), table.where(F.col("event_time") >= DAY + dt.timedelta(days=1))
    known = events.first_days(early.withColumn("day", F.to_date("event_time")))
    assert {(r.day, r.users, r.new_users) for r in events.daily_reach(late, known).collect()} == {r for r in whole if r[0] > DAY.date()}
    assert sum(r[2] for r in whole) == 4


@pytest.mark.parametrize("chunk_us", [10, 1000])
def test_session_starts_do_not_depend_on_chunks(spark, chunk_us):
    rng = random.Random(2)
    rows = [(k, rng.randint(0, 300), i) for i, k in enumerate(rng.choices("aaab", k=150))]
    found = with_session_start(spark.createDataFrame(rows, "k string, t long, id int"), ["k"], "t", ["id"], 4, chunk_us=chunk_us)
    expected, last = {}, {}
    for k, t, i in sorted(rows):
        start = expected[last[k][1]] if k in last and t - last[k][0] <= 4 else t
        expected[i], last[k] = start, (t, i)
    assert {r.id: r.session_start for r in found.collect()} == expected


def test_session_starts_of_rows_without_key_or_time(spark):
    rows = [(None, 9, 0), (None, 11, 1), ("a", None, 2), ("a", 9, 3), ("a", 9, 4), ("a", 12, 5), ("a", 40, 6), ("a", 40, 6)]
    found = with_session_start(spark.createDataFrame(rows, "k string, t long, id int"), ["k"], "t", ["id"], 4, chunk_us=10)
    assert found.columns == ["k", "t", "id", "session_start"]
    assert sorted((r.id, r.k, r.session_start) for r in found.collect()) == [
        (0, None, 9), (1, None, 9), (2, "a", None), (3, "a", 9), (4, "a", 9), (5, "a", 9), (6, "a", 40), (6, "a", 40)]


def test_a_session_can_span_many_chunks(spark):
    rows = spark.range(0, 200, 3).selectExpr("'a' AS k", "id AS t").union(spark.range(300, 330, 5).selectExpr("'a' AS k", "id AS t"))
    for chunk_us in (3, 10, 1000):
        found = with_session_start(rows, ["k"], "t", [], 4, chunk_us=chunk_us)
        assert {(r.t, r.session_start) for r in found.collect()} == {
            *((t, 0) for t in range(0, 200, 3)), *((t, t) for t in range(300, 330, 5))}


@pytest.mark.parametrize("slice_size", [2, 1000])
def test_overlaps_count_every_member_once(spark, slice_size):
    rng = random.Random(9)
    sets = {g: set(rng.sample(range(12), rng.randint(1, 6))) | {99} for g in "abcdefghij"} | {"lone": {500}}
    members = spark.createDataFrame([(g, m) for g, s in sets.items() for m in s], "g string, m int")
    common = {(r.a, r.b): r.common for r in common_members(members, "g", "m", slice_size).collect()}
    assert common == {(a, b): len(sets[a] & sets[b]) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] & sets[b]}
    ranked = defaultdict(list)
    for r in sorted(most_similar(members, "g", "m", 3, slice_size).collect()):
        ranked[r.g].append(r.related)
    for g in "abcdefghij":
        order = sorted((-len(sets[g] & s) / len(sets[g] | s), o) for o, s in sets.items() if o != g and sets[g] & s)
        assert ranked[g] == [o for _, o in order[:3]]
    assert "lone" not in ranked


def test_next_words_keep_repeats_and_order(spark):
    lines = spark.createDataFrame([("a a a",), ("a b",), ("b a",), ("alone",), ("",), ("   ",), (" x",)], "value string")
    found = {(r.word, r.next_word): (r["count"], r.share) for r in words.next_shares(lines).collect()}
    assert found == {("a", "a"): (2, 2 / 3), ("a", "b"): (1, 1 / 3), ("b", "a"): (1, 1.0), ("", "x"): (1, 1.0)}
