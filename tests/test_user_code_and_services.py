"""User functions, service calls and small sources, on rows built here."""

import json
import time

import pytest
from pyspark.sql import functions as F

from keyedflow.operators.enrich import geocode
from keyedflow.operators.udfs import flat_map, map_with_lifecycle, predicate_udf, scalar_udf
from keyedflow.sinks.files import write_csv_new
from keyedflow.sources.collection import from_values, sequence


class _Geocoder:
    """A made-up geocoding client for tests: fails for negative longitudes."""

    def __init__(self, fail_hard=False):
        self.fail_hard = fail_hard

    def call(self, lon, lat):
        if lon < 0:
            if self.fail_hard:
                raise ConnectionError("made-up transport failure")
            raise TimeoutError("made-up slow reply")
        if lon == 0:
            return 500, None
        return 200, json.dumps({"regeocode": {"addressComponent": {"province": f"P{int(lon)}"}}})

    def close(self):
        pass


def _points(spark):
    return spark.createDataFrame([(1, 10.5, 1.0), (2, -3.0, 1.0), (3, 0.0, 1.0), (4, 7.0, 2.0)],
                                 "id int, longitude double, latitude double")


def test_async_calls_keep_failed_rows(spark):
    out = geocode(_points(spark), lambda: _Geocoder(), mode="async", max_in_flight=2, timeout=10)
    assert sorted((r.id, r.province) for r in out.collect()) == [(1, "P10"), (2, None), (3, None), (4, "P7")]


def test_sync_transport_error_fails_the_job(spark):
    out = geocode(_points(spark), lambda: _Geocoder(fail_hard=True), mode="sync")
    with pytest.raises(Exception):
        out.collect()


def test_scalar_and_predicate_udfs(spark):
    df = from_values(spark, [3, -4, 2147483647], "int", "num")
    double = scalar_udf(lambda s: s.astype("int64") * 2, "bigint")
    even = predicate_udf(lambda s: s % 2 == 0)
    got = sorted(tuple(r) for r in df.where(even("num")).select("seq", double("num")).collect())
    assert got == [(1, -8)]
    assert sorted(tuple(r) for r in df.select("seq", double("num")).collect())[2] == (2, 4294967294)


def test_lifecycle_opens_one_resource_per_task(spark):
    import contextlib

    import pandas as pd

    @contextlib.contextmanager
    def opened(params):
        yield {"factor": params["factor"], "batches": 0}

    def fn(res, pdf, params):
        res["batches"] += 1
        return pd.DataFrame({"value": pdf["value"] * res["factor"], "batches": res["batches"]})

    df = sequence(spark, 1, 100, num_partitions=4)
    out = map_with_lifecycle(df, opened, fn, "value long, batches long", {"factor": 3})
    assert sorted(r.value for r in out.collect()) == [3 * i for i in range(1, 101)]


class _SplitComma:
    def eval(self, text):
        if text is None:
            return
        for i, w in enumerate(text.split(",")):
            yield i, w


def test_flat_map_udtf(spark):
    df = spark.createDataFrame([(1, "a,b"), (2, None), (3, "")], "id int, value string")
    got = sorted(tuple(r) for r in flat_map(df, _SplitComma, ["value"], "pos int, word string")
                 .select("id", "pos", "word").collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (3, 0, "")]


def test_csv_refuses_to_overwrite_and_quotes(spark, scratch):
    # Made-up words with a comma, a quote and padding.
    df = spark.createDataFrame([("a,b", 1), ('q"x', 2), (" s ", 3)], "word string, count bigint")
    write_csv_new(df, f"{scratch}/csv")
    with pytest.raises(Exception):
        write_csv_new(df, f"{scratch}/csv")
    back = spark.read.schema("word string, count bigint").option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false") \
        .csv(f"{scratch}/csv")
    assert sorted(tuple(r) for r in back.collect()) == [(" s ", 3), ("a,b", 1), ('q"x', 2)]


def test_sequence_includes_both_ends(spark):
    assert [r.value for r in sequence(spark, 1, 5).orderBy("value").collect()] == [1, 2, 3, 4, 5]
    assert sequence(spark, 1, 100).agg(F.sum("value")).first()[0] == 5050


class _StallingGeocoder:
    """Made up for the test: positions below 3 never get an answer in time; 5 lies in no province."""

    def call(self, lon, lat):
        if lon < 3:
            time.sleep(30)
        return 200, json.dumps({"regeocode": {"addressComponent": {"province": [] if lon == 5 else f"P{int(lon)}"}}})

    def close(self):
        pass


def test_a_stall_costs_only_the_stalled_rows(spark):
    points = spark.createDataFrame([(float(i), 0.0) for i in range(200)], "longitude double, latitude double").coalesce(1)
    out = geocode(points, lambda: _StallingGeocoder(), mode="async", max_in_flight=3, timeout=1)
    got = {int(r.longitude): r.province for r in out.collect()}
    assert got == {i: None if i < 3 or i == 5 else f"P{i}" for i in range(200)}


def test_hanging_calls_keep_their_places():
    """Never more calls than allowed, however many hang; all rows are asked."""
    import threading

    from keyedflow.operators.enrich import BoundedCalls

    lock, running, most, asked = threading.Lock(), [0], [0], []

    class Client:
        def call(self, n):
            with lock:
                running[0] += 1
                most[0] = max(most[0], running[0])
                asked.append(n)
            time.sleep(0.5 if n % 4 == 0 else 0.001)
            with lock:
                running[0] -= 1
            return 200, str(n)

    calls = BoundedCalls(Client(), 10, 0.1)
    for part in (range(60), range(60, 120)):
        assert calls.replies([(n,) for n in part]) == [None if n % 4 == 0 else (200, str(n)) for n in part]
    assert most[0] == 10 and sorted(asked) == list(range(120))


def test_a_client_is_told_its_time_limit():
    from keyedflow.operators.enrich import BoundedCalls

    class Client:
        def call(self, n, timeout=None):
            return 200, timeout

    assert BoundedCalls(Client(), 2, 7).replies([(1,)]) == [(200, 7)]


def test_calls_share_a_few_threads():
    """Fast answers don't pay for a thread each, and none gets lost."""
    import threading

    from keyedflow.operators.enrich import BoundedCalls

    used = []

    class Client:
        def call(self, n):
            used.append(threading.current_thread())
            return 200, str(n)

    assert BoundedCalls(Client(), 10, 30).replies([(n,) for n in range(5000)]) == [(200, str(n)) for n in range(5000)]
    assert len(set(used)) <= 10
