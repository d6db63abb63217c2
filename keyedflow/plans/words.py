"""Word jobs over lines of text.

The word rule: a line is cut on the single space character only; leading and
inner empty tokens are kept, trailing empty tokens are dropped, an empty line
gives one empty token and a line of only spaces gives none. Tabs, punctuation,
case and Unicode stay inside tokens, and the empty token is a word like any
other. Token order is ``(path, line_no, pos)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.text import split_keep_leading
from keyedflow.operators.running import Agg, ordinal_chunk, running_aggregate
from keyedflow.operators.udfs import flat_map
from keyedflow.session import read_table

DEFAULT_CHUNK_LINES = 1 << 16


def tokens(lines: DataFrame, text: str = "value", keep=("path", "line_no")) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return lines.select(*keep, F.posexplode(split_keep_leading(F.col(text), " ")).alias("pos", "word"))


def text_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every line of the text table."""
    return tokens(read_table(spark, base, "text_lines")).select(
        "path", "line_no", F.col("pos").cast("int").alias("pos"), "word")


def word_totals(toks: DataFrame) -> DataFrame:
    """Occurrences per word (partial counts are combined before the shuffle)."""
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def totals_as_text(totals: DataFrame) -> Column:
    """A total as the text line ``(word,count)``."""
    return F.format_string("(%s,%d)", F.col("word"), F.col("count"))


def write_totals_text(totals: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one ``(word,count)`` line per word as text files."""
    totals.select(totals_as_text(totals).alias("value")).write.mode(mode).text(path)


def line_chunk(path: str = "path", line_no: str = "line_no",
               lines_per_chunk: int = DEFAULT_CHUNK_LINES) -> list[Column]:
    """Coarse order of a token: its file, then a block of line numbers."""
    return [F.col(path), ordinal_chunk(line_no, lines_per_chunk)]


def running_word_counts(toks: DataFrame, lines_per_chunk: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per token, the number of occurrences of its word so far in token order."""
    out = running_aggregate(toks, ["word"], ["path", "line_no", "pos"], [Agg("count", "count")],
                            line_chunk(lines_per_chunk=lines_per_chunk))
    return out.withColumn("count", F.col("count").cast("bigint"))


def word_fold_label(spark: SparkSession, base: str,
                    lines_per_chunk: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per token, the label ``word-count`` with the word's running count.

    The count is kept as a number and formatted on output, so words that
    contain a hyphen stay whole.
    """
    counted = running_word_counts(tokens(read_table(spark, base, "text_lines")), lines_per_chunk)
    return counted.select("path", "line_no", F.col("pos").cast("int").alias("pos"),
                          F.concat(F.col("word"), F.lit("-"), F.col("count").cast("string")).alias("label"))


def wordcount_table(spark: SparkSession, base: str) -> DataFrame:
    """Word totals straight from the text table."""
    return word_totals(tokens(read_table(spark, base, "text_lines")))


class NextWords:
    """User function: every word of a line with the word right after it."""

    def eval(self, words: list[str]):
        yield from zip(words, words[1:])


def next_shares(lines: DataFrame, user_function: type = NextWords) -> DataFrame:
    """How often each word follows another in the same line, and its share among the words that follow that one.

    ``user_function`` emits none to many ``(word, next_word)`` pairs for a line's
    words. Pairs are counted before they are shuffled, and a word's total is joined
    to its pairs, so a word that most others follow doesn't fill a task.
    """
    words = lines.select(split_keep_leading(F.col("value"), " ").alias("words"))
    pairs = flat_map(words, user_function, ["words"], "word string, next_word string")
    counts = pairs.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("word").agg(F.sum("count").alias("_total"))
    return counts.join(totals, "word").select("word", "next_word", "count", (F.col("count") / F.col("_total")).alias("share"))


def word_next_shares(spark: SparkSession, base: str) -> DataFrame:
    """Which word follows which in the text table."""
    return next_shares(read_table(spark, base, "text_lines"))
