"""Jobs over line feeds: numbers, ``word,num`` pairs and orders.

Each feed is a table of lines with a unique arrival order ``seq`` and an
``arrival`` time (the processing-time clock). Lines are parsed strictly; the
running jobs follow ``seq`` order per key and use the two-level prefix scan,
so a hot word never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.text import INT_PATTERN, DOUBLE_PATTERN
from keyedflow.operators.parse import Parsed, parse_numbers, parse_orders, parse_pairs
from keyedflow.operators.running import (Agg, ordinal_chunk, running_aggregate, running_reduce)
from keyedflow.operators.windows import count_window_sums, session_sums, time_window_sums
from keyedflow.session import read_table, work_dir

DEFAULT_CHUNK_ROWS = 1 << 20


def _stored(spark: SparkSession, parsed: Parsed, quarantine: str | None, name: str) -> DataFrame:
    """Typed rows of a parse job; with a folder, rows and quarantine are written in one pass."""
    if quarantine == "auto":
        quarantine = work_dir(spark, f"parsed-{name}")
    if quarantine:
        return parsed.store(quarantine)
    return parsed.valid


# --------------------------------------------------------------------------- numbers

def numbers(spark: SparkSession, base: str) -> DataFrame:
    """Valid number lines: ``seq, arrival, num``."""
    return parse_numbers(read_table(spark, base, "num_lines"), keep=("seq", "arrival")).valid


def num_parse(spark: SparkSession, base: str, quarantine: str | None = "auto") -> DataFrame:
    """Lines that are exactly one signed 32-bit integer; others are quarantined."""
    p = parse_numbers(read_table(spark, base, "num_lines"))
    return _stored(spark, p, quarantine, "num_lines").select("seq", "num")


def num_double(spark: SparkSession, base: str) -> DataFrame:
    """Every valid number doubled, as a 64-bit integer so it cannot wrap."""
    return numbers(spark, base).select("seq", "num", (F.col("num").cast("bigint") * 2).alias("doubled"))


def num_even(spark: SparkSession, base: str) -> DataFrame:
    """Even numbers (0 and negative even numbers included)."""
    return numbers(spark, base).where(F.col("num") % 2 == 0).select("seq", "num")


def num_odd(spark: SparkSession, base: str) -> DataFrame:
    """Odd numbers; ``-3 % 2`` is ``-1``, so the test is ``!= 0``."""
    return numbers(spark, base).where(F.col("num") % 2 != 0).select("seq", "num")


def num_at_least_five(spark: SparkSession, base: str) -> DataFrame:
    """Numbers that are at least 5."""
    return numbers(spark, base).where(F.col("num") >= 5).select("seq", "num")


def number_casts(lines: DataFrame) -> DataFrame:
    """Each line as 32-bit, 64-bit and floating value and back to text; null where it fails."""
    line = F.col("line")
    as_long = F.when(line.rlike(INT_PATTERN), line.try_cast("bigint"))
    return lines.select(
        "seq",
        F.when(line.rlike(INT_PATTERN), line.try_cast("int")).alias("as_int"),
        as_long.alias("as_long"),
        F.when(line.rlike(DOUBLE_PATTERN), line.try_cast("double")).alias("as_double"),
        as_long.cast("string").alias("as_text"),
    )


def num_cast(spark: SparkSession, base: str) -> DataFrame:
    return number_casts(read_table(spark, base, "num_lines"))


def num_tumbling_proc_all(spark: SparkSession, base: str) -> DataFrame:
    """Sum of all numbers per 5-second window of arrival time."""
    return time_window_sums(numbers(spark, base), [], "arrival", "num", "5 seconds")


def num_sliding_proc_all(spark: SparkSession, base: str) -> DataFrame:
    """Sum of all numbers per 10-second window of arrival time, sliding every 5 seconds."""
    return time_window_sums(numbers(spark, base), [], "arrival", "num", "10 seconds", "5 seconds")


def num_count_window_all(spark: SparkSession, base: str,
                         chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Sum of every 5 consecutive valid numbers in arrival order, complete groups only."""
    return count_window_sums(numbers(spark, base), [], "seq", "num", 5, chunk_rows)


# --------------------------------------------------------------------------- pairs

def pairs(spark: SparkSession, base: str) -> DataFrame:
    """Valid ``word,num`` lines: ``seq, arrival, word, num``."""
    return parse_pairs(read_table(spark, base, "pair_lines"), keep=("seq", "arrival")).valid


def pair_parse(spark: SparkSession, base: str, quarantine: str | None = "auto") -> DataFrame:
    """``word,num`` lines parsed; malformed lines are quarantined."""
    p = parse_pairs(read_table(spark, base, "pair_lines"))
    return _stored(spark, p, quarantine, "pair_lines").select("seq", "word", "num")


def pair_group_sum(spark: SparkSession, base: str) -> DataFrame:
    """Final sum and line count per word."""
    return pairs(spark, base).groupBy("word").agg(
        F.sum("num").cast("bigint").alias("total"), F.count(F.lit(1)).alias("lines"))


def _running(df: DataFrame, how: str, name: str, chunk_rows: int) -> DataFrame:
    return running_aggregate(df, ["word"], ["seq"], [Agg(name, how, "num")],
                             [ordinal_chunk("seq", chunk_rows)])


def pair_running_sum(spark: SparkSession, base: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per line, the sum of its word's numbers so far in arrival order."""
    out = _running(pairs(spark, base).select("seq", "word", "num"), "sum", "total", chunk_rows)
    return out.select("seq", "word", "num", F.col("total").cast("bigint").alias("total"))


def pair_running_max(spark: SparkSession, base: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per line, the largest number of its word so far (emitted even when unchanged)."""
    out = _running(pairs(spark, base).select("seq", "word", "num"), "max", "max_so_far", chunk_rows)
    return out.select("seq", "word", "num", F.col("max_so_far").cast("int").alias("max_so_far"))


def pair_running_fold(spark: SparkSession, base: str, seed: int = 1000,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per line, a fold from ``seed`` adding each number: ``seed + running sum``."""
    out = _running(pairs(spark, base).select("seq", "word", "num"), "sum", "_s", chunk_rows)
    return out.select("seq", "word", "num", (F.lit(seed) + F.col("_s")).cast("bigint").alias("value"))


def add_num(previous: dict, line: dict) -> dict:
    """The word-sum reduce: the previous result with the next line's number added."""
    return {**previous, "value": previous["value"] + line["num"]}


def pair_running_reduce(spark: SparkSession, base: str, reduce_fn=add_num) -> DataFrame:
    """Per line, the running result of a user reduce function, called in seq order.

    The first line of a word seeds the result with its own word and number.
    The function need not be associative, so one task reduces each word from
    start to end, in batches; for plain sums use :func:`pair_running_sum`.
    """
    rows = pairs(spark, base).select("seq", "word", "num", F.col("num").cast("bigint").alias("value"))
    return running_reduce(rows, ["word"], ["seq"], reduce_fn, ["word", "value"])


def pair_partition_by_word(spark: SparkSession, base: str, num_partitions: int | None = None) -> DataFrame:
    """Rows unchanged, redistributed so that all rows of a word share a partition."""
    rows = pairs(spark, base).select("seq", "word", "num")
    return rows.repartition(num_partitions, "word") if num_partitions else rows.repartition("word")


def pair_tumbling_proc(spark: SparkSession, base: str) -> DataFrame:
    """Per word, sums in 5-second windows of arrival time."""
    return time_window_sums(pairs(spark, base), ["word"], "arrival", "num", "5 seconds")


def pair_sliding_proc(spark: SparkSession, base: str) -> DataFrame:
    """Per word, sums in 10-second windows of arrival time sliding every 5 seconds."""
    return time_window_sums(pairs(spark, base), ["word"], "arrival", "num", "10 seconds", "5 seconds")


def pair_session_proc(spark: SparkSession, base: str, gap_seconds: int = 5) -> DataFrame:
    """Per word, sums over arrival-time sessions closed by ``gap_seconds`` without lines."""
    return session_sums(pairs(spark, base), ["word"], "arrival", "num", gap_seconds * 1_000_000)


def pair_count_window(spark: SparkSession, base: str, size: int = 5,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per word, sums of consecutive groups of ``size`` lines; incomplete groups wait."""
    return count_window_sums(pairs(spark, base), ["word"], "seq", "num", size, chunk_rows)


# --------------------------------------------------------------------------- orders

def orders(spark: SparkSession, base: str) -> DataFrame:
    return parse_orders(read_table(spark, base, "order_lines")).valid


def order_parse(spark: SparkSession, base: str, quarantine: str | None = "auto") -> DataFrame:
    """``province,city,money`` lines with exact money; malformed lines are quarantined."""
    p = parse_orders(read_table(spark, base, "order_lines"))
    return _stored(spark, p, quarantine, "order_lines").select("seq", "province", "city", "money")


def order_money_running(spark: SparkSession, base: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per order, the exact money total so far of its province and city."""
    out = running_aggregate(orders(spark, base), ["province", "city"], ["seq"],
                            [Agg("total", "sum", "money")], [ordinal_chunk("seq", chunk_rows)])
    return out.select("seq", "province", "city", "money",
                      F.col("total").cast("decimal(18,2)").alias("total"))


def order_money_totals(spark: SparkSession, base: str) -> DataFrame:
    """Exact money total and order count per province and city."""
    return orders(spark, base).groupBy("province", "city").agg(
        F.sum("money").cast("decimal(18,2)").alias("total"), F.count(F.lit(1)).alias("orders"))
