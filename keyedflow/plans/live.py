"""Live jobs over line feeds: refund cover, word monitor, sessions and event-time windows.

Each job takes a stream of raw lines and a ``work`` folder. It reads what has
arrived, in one or several micro-batches, and returns its rows so far. Called
again with the same folder it goes on with the records, open sessions or open
windows that it had, and results don't depend on where it was cut.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from keyedflow.operators.parse import parse_orders, parse_pairs, parse_ticks
from keyedflow.operators.running import DEFAULT_CHUNK_ROWS, Agg, ordinal_chunk, running_aggregate, running_fold
from keyedflow.streaming.carried import CarriedRecords, LiveSessions
from keyedflow.streaming.runner import run_available_now
from keyedflow.streaming.windows import event_time_window_sums

COVER = "struct<balance:decimal(28,2),uncovered:decimal(28,2)>"
MONITOR = StructType([StructField("max_so_far", IntegerType()), StructField("level", DoubleType()),
                      StructField("lines", LongType()), StructField("group_sum", LongType())])


# --------------------------------------------------------------------------- refunds

def order_refund_cover(spark: SparkSession, lines: DataFrame, work: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per order line, its city's balance for refunds, never below zero, and the refund money not covered so far.

    Taking money that isn't there raises the whole course of the balance just
    enough to touch zero. So the uncovered money after a line is how far the plain
    sums ever fell below zero, and both amounts follow from a running sum and
    its running minimum, which can be computed in chunks: a city with very
    many orders is spread over tasks.
    """

    def step(rows: DataFrame, before: DataFrame | None) -> DataFrame:
        chunk = [ordinal_chunk("seq", chunk_rows)]
        summed = running_aggregate(rows, job.keys, ["seq"], [Agg("_sum", "sum", "money")], chunk)
        lowest = running_aggregate(summed, job.keys, ["seq"], [Agg("_low", "min", "_sum")], chunk, summary_from_local=True)
        held = job.attach(lowest, before, COVER)
        zero = F.lit(0).cast("decimal(28,2)")
        balance, uncovered = (F.coalesce(F.col(f"before.{c}"), zero) for c in ("balance", "uncovered"))
        missing = F.greatest(zero, -(balance + F.col("_low")))
        record = F.struct((balance + F.col("_sum") + missing).cast("decimal(28,2)").alias("balance"),
                          (uncovered + missing).cast("decimal(28,2)").alias("uncovered"))
        return held.select(*rows.columns, record.alias("record"))

    job = CarriedRecords(spark, f"{work}/cover", keys=["province", "city"], step=step)
    orders = parse_orders(lines).valid
    run_available_now(lambda: orders.writeStream.foreachBatch(job.write_batch), f"{work}/checkpoint")
    return job.read("rows").select("seq", "province", "city", "money", "record.balance", "record.uncovered")


# --------------------------------------------------------------------------- words

def halfway(level: float, num: int) -> float:
    """The smoothing of :func:`pair_live_monitor`: halfway from the level before to the new number."""
    return (level + num) / 2


def pair_live_monitor(spark: SparkSession, lines: DataFrame, work: str, smooth: Callable[[float, int], float] = halfway,
                      group: int = 5) -> DataFrame:
    """Per line, its word's greatest number, a level that ``smooth`` moves with every line, and each full group's sum.

    ``smooth(level, num)`` may be any function of the level before and the new
    number; a word's first number is its first level. It must see a word's
    lines one by one, so one task follows each word, in sorted batches that
    never hold the word whole. ``group_total`` is null except at the last line of a group.
    """

    def follow(record: dict | None, row: dict) -> dict:
        num = row["num"]
        if record is None:
            return {"max_so_far": num, "level": float(num), "lines": 1, "group_sum": num}
        opens = record["lines"] % group == 0
        return {"max_so_far": max(record["max_so_far"], num), "level": smooth(record["level"], num),
                "lines": record["lines"] + 1, "group_sum": num + (0 if opens else record["group_sum"])}

    def step(rows: DataFrame, before: DataFrame | None) -> DataFrame:
        held = job.attach(rows, before, MONITOR.simpleString())
        return running_fold(held, ["word"], ["seq"], None, follow, StructField("record", MONITOR), start="before").drop("before")

    job = CarriedRecords(spark, f"{work}/monitor", keys=["word"], step=step)
    pairs = parse_pairs(lines).valid
    run_available_now(lambda: pairs.writeStream.foreachBatch(job.write_batch), f"{work}/checkpoint")
    full = F.when(F.col("record.lines") % group == 0, F.col("record.group_sum"))
    return job.read("rows").select("seq", "word", "num", "record.max_so_far", "record.level", full.alias("group_total"))


def pair_session_live(spark: SparkSession, lines: DataFrame, work: str, gap_seconds: int = 5, ended: bool = True) -> DataFrame:
    """Per word, sums over sessions of arrival time that close after ``gap_seconds`` without a line of the word.

    With ``ended`` the input counts as finished, so the sessions still open
    close too. Otherwise they are kept for the next run.
    """
    job = LiveSessions(spark, f"{work}/sessions", keys=["word"], gap_us=gap_seconds * 1_000_000)
    pairs = parse_pairs(lines, keep=("seq", "arrival")).valid
    run_available_now(lambda: pairs.writeStream.foreachBatch(job.write_batch), f"{work}/checkpoint")
    if ended:
        job.close_all()
    return job.result()


# --------------------------------------------------------------------------- timed lines

def tick_tumbling_live(spark: SparkSession, lines: DataFrame, work: str, size: str = "5 seconds", delay: str = "2 seconds",
                       ended: bool = True) -> DataFrame:
    """Per word, sums over event-time windows under Spark's own watermark, which moves between micro-batches.

    Rows count until their window had closed by the micro-batch before. Windows
    are written once, in the micro-batch after the one that closed them. The
    ``ended`` run adds a micro-batch without rows for the last ones; while more
    lines are to come, there must be none, since it would count as a micro-batch before.
    """
    ticks = parse_ticks(lines, keep=("seq",)).valid
    sums = event_time_window_sums(ticks, ["word"], "event_time", "num", size, delay=delay)
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(ended).lower())
    try:
        run_available_now(lambda: sums.writeStream.outputMode("append").format("parquet").option("path", f"{work}/out"),
                          f"{work}/checkpoint")
    finally:
        spark.conf.set(setting, usual)
    return spark.read.schema(sums.schema).parquet(f"{work}/out")
