"""Text folders read in many splits, and the statements of the database sink."""

import os

from keyedflow.sinks.jdbc import JdbcUpsertSink
from keyedflow.sources.text import read_text_folder


def test_line_numbers_survive_small_splits(spark, scratch):
    folder = os.path.join(scratch, "texts")
    os.makedirs(os.path.join(folder, "tail"))
    expected = {}
    for i in range(2):
        lines = [f"line {n} of file {i}" + (" x" * (n % 7)) for n in range(1, 400)] + ["", "  ", "a\rb"]
        with open(os.path.join(folder, "tail", f"{i}.txt"), "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
        for n, line in enumerate(lines, start=1):
            expected[(f"tail/{i}.txt", n)] = line
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        splits = spark.read.option("lineSep", "\n").text(os.path.join(folder, "tail")).rdd.getNumPartitions()
        assert splits > 4
        df = read_text_folder(spark, folder)
        got = {(r.path, r.line_no): r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def test_merge_statement_names_keys_and_values(spark):
    sink = JdbcUpsertSink(spark, "jdbc:example://db", "t_activity_counts", ["aid", "event_type"], ["counts"],
                          ledger_table="t_batches")
    staging = sink.staging("first job")
    assert staging.startswith("t_activity_counts_staging_") and staging != sink.staging("second job")
    sql = sink.default_merge_sql(staging)
    assert sql.startswith(f"MERGE INTO t_activity_counts t USING {staging} s")
    assert "ON (t.aid = s.aid AND t.event_type = s.event_type)" in sql
    assert "WHEN MATCHED THEN UPDATE SET counts = s.counts" in sql
    assert "INSERT (aid, event_type, counts) VALUES (s.aid, s.event_type, s.counts)" in sql


def test_database_jobs_keep_their_own_ledger(spark, scratch):
    """Two jobs with the same batch numbers, and a replay, on a database inside this process."""
    spark.sparkContext._jvm.java.lang.System.setProperty("derby.stream.error.file", os.path.join(scratch, "derby.log"))
    url = f"jdbc:derby:memory:{os.path.basename(scratch)};create=true"
    sink = JdbcUpsertSink(spark, url, "TOTALS", ["W"], ["N"], {"createTableColumnTypes": "W VARCHAR(64)"}, ledger_table="DONE")
    with_statement = sink._connection()
    for sql in ("CREATE TABLE TOTALS (W VARCHAR(64) PRIMARY KEY, N BIGINT)", "CREATE TABLE DONE (query_id VARCHAR(64), batch_id BIGINT)"):
        with_statement.createStatement().executeUpdate(sql)
    with_statement.close()
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "W string, N long")
    assert sink.write_batch(rows, 0, "first")
    assert not sink.write_batch(rows.selectExpr("W", "N * 100 AS N"), 0, "first")
    assert sink.write_batch(spark.createDataFrame([("b", 7), ("c", 3)], "W string, N long"), 0, "second")
    found = spark.read.format("jdbc").option("url", url).option("dbtable", "TOTALS").load()
    assert sorted(tuple(r) for r in found.collect()) == [("a", 1), ("b", 7), ("c", 3)]
