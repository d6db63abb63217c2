"""Physical plans keep the properties the jobs rely on at scale."""

import os

from keyedflow.operators.parse import parse_pairs
from keyedflow.operators.running import Agg, running_aggregate
from keyedflow.operators.windows import session_sums, with_session_start
from keyedflow.plans.activity import GEO_TOPIC, activity_locations
from keyedflow.sources.topics import landed_topics

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_aggregate_stays_on_the_jvm_and_partitioned(spark):
    df = spark.range(1000).selectExpr("id AS seq", "CAST(id % 7 AS STRING) AS k", "id AS v")
    plan = _plan(running_aggregate(df, ["k"], ["seq"], [Agg("s", "sum", "v")]))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "SinglePartition" not in plan
    assert "hashpartitioning(_key" in plan


def test_sessions_never_use_one_partition(spark):
    df = spark.range(100).selectExpr("CAST(id % 3 AS STRING) AS k", "timestamp_seconds(id) AS t", "id AS v")
    plan = _plan(session_sums(df, ["k"], "t", "v", 5_000_000))
    assert "SinglePartition" not in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_session_starts_move_whole_rows_once(spark):
    df = spark.range(100).selectExpr("CAST(id % 3 AS STRING) AS k", "id AS t", "id", "id AS note")
    shuffles = _plan(with_session_start(df, ["k"], "t", ["id"], 4)).split("Exchange hashpartitioning")[1:]
    # Rows, their times, the sessions near borders, and those that go on in another chunk.
    assert len(shuffles) <= 4


def test_parse_splits_each_line_once(spark):
    df = spark.createDataFrame([(0, "a,1")], "seq long, line string")
    plan = _plan(parse_pairs(df).valid)
    assert plan.count("regexp_replace") == 1
    assert "Generate" in plan


def test_topic_filter_reaches_the_scan(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    df = landed_topics(spark, f"{base}/activity_feed.parquet", [GEO_TOPIC]).select("value")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,activity_geo)]" in plan
    assert "ReadSchema: struct<topic:string,value:string>" in plan


def test_region_join_is_an_equi_join(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(activity_locations(spark, base))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_partition_by_word_keeps_each_word_in_one_partition(spark, data_root):
    from pyspark.sql import functions as F

    from keyedflow.plans.lines import pair_partition_by_word

    df = pair_partition_by_word(spark, os.path.join(data_root, "sf0.01"), num_partitions=8)
    spread = df.withColumn("_p", F.spark_partition_id()).groupBy("word").agg(
        F.countDistinct("_p").alias("parts"))
    assert spread.where("parts > 1").count() == 0
